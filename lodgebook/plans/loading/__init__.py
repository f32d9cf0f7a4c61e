"""Ingest documents into the store and keep derived tables up to date."""
