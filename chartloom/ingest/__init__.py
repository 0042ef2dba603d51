"""Ingestion of exported bundles and landed NDJSON into staging and the patients table."""
