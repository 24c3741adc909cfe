"""Readers for landing tables, data roots, JSON files, ZIP archives and grid files."""
