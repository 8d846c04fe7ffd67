"""Readers and writers for input tables, archive folders and versioned output tables."""
