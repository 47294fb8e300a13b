"""Readers and writers for declared tables, saved pages, CSV and JSON files, databases and versioned tables."""
