"""Readers and writers for tables, raw files, models, metrics and scratch data."""
