"""Readers and writers: operational extracts, JDBC scans, lake tables, events."""
