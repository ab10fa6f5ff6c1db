"""Readers and writers for input tables, fetched pages, CSV files, snapshots and stored tables."""
