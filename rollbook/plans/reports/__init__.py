"""Tabular and text reports on courses, exams and students."""
