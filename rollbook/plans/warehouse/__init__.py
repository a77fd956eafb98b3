"""Warehouse table setup and maintenance."""
