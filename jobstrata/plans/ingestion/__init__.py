"""Ingestion of job postings from the search API, topic messages and raw files."""
