"""Readers and writers for input tables, JSON files, append-only logs and keyed tables."""
