"""Readers and writers for layers, feeds, published files and persisted tables."""
