"""Readers and writers: stored tables, the raw feed, CSV exports and report sinks."""
