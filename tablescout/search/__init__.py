"""Distributed vector search: exact joins, inverted lists, clustering and compression."""
