"""Readers and writers: input tables, message topics, the archive and stored results."""
