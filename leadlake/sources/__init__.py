"""Readers: landed tables, Bronze CSV runs, delivered feed lines, JDBC sources."""
