"""Readers and writers for the store, its versioned tables and their source files."""
