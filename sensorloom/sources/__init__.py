"""Readers and writers: files, catalog tables, versioned results and scratch space."""
