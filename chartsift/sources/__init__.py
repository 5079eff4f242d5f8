"""Readers and writers for the data directory, files, databases and tables that support upserts."""
