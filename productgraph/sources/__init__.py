"""Readers and writers: staged tables, catalog dumps, edge lists, CSV staging and the stored graph."""
