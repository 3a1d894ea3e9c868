"""Readers and writers. All paths and connections are supplied by the caller."""
