"""Readers for tables, files and streams, and writers with exactly-once semantics."""
