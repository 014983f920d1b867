"""I/O for schema-validated Parquet tables, restartable stages, snapshots and models."""
