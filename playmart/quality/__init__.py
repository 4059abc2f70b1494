"""Data quality checks for the sources and the stored star schema."""
