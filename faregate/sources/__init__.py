"""Readers and writers for source files, tables, databases and JSON records."""
