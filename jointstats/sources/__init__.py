"""Readers and writers for source tables, versioned datasets and JSON Lines files."""
