"""Data sinks: Parquet tables in the Spark catalog and relational database tables."""
