"""Output storage: shared directories, versioned Parquet tables, the catalog and databases."""
