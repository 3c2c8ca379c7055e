"""Readers and writers for input tables, zones, published folders and versioned tables."""
