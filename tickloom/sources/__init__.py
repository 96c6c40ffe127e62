"""Schemas, readers and writers for tables and raw server responses."""
