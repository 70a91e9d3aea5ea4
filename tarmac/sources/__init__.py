"""Sources and sinks: Parquet tables, header CSV ingest and table writes."""
