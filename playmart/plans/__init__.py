"""Batch loads and maintenance for the lake, warehouse, keyed star schema and history tables."""
