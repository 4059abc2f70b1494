"""Data sources and sinks: raw input files, Parquet tables and the table store."""
