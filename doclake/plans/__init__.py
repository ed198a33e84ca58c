"""Layer jobs that write tables: bronze ingest, silver, export and their incremental forms."""
