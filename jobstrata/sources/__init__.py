"""Data sources: feed tables, message topics, the search API and raw file directories."""
