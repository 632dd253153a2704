"""Output sinks for Parquet tables and keyed topics."""
