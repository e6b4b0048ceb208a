"""Embedding models, answer models, and models trained on data from the store."""
