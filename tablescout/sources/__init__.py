"""Readers and writers for input tables, live catalogs, payload files, the store and its index."""
