"""Ingestion, cleaning and snapshot maintenance for rental listings."""
