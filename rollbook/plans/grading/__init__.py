"""Letter grading and score corrections."""
