"""Readers and writers for tables, CSV feeds and small files."""
