"""Ingestion of CSV exports into the raw zone: full loads and incremental merges."""
