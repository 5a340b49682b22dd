"""Relational building blocks: deduplication, metric reports, key alignment and merges."""
