"""Readers and writers for input tables, file directories, topics and stored results."""
