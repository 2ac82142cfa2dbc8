"""Data sources and sinks: table definitions, landed files, the table store and scratch storage."""
