"""Data lake management: the SQL catalog, Silver maintenance and recovery from raw data."""
