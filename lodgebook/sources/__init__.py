"""Readers and writers for tables, JSON envelopes, catalogs, CSV exports and intermediate results."""
