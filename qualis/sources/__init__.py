"""Sources and sinks: Parquet tables, CSV files, zip archives and catalog tables."""
