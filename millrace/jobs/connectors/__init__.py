"""Ingestion and export jobs for payload formats, brokers, files, databases and services."""
