"""Ingestion jobs for tables with no predefined schema."""
