"""Read-only metadata, profiling and data quality reports for any table."""
