"""Idempotent batch entry points that maintain tables in the given directories."""
