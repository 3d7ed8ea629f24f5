"""Input data sources: Parquet tables, folders of CSV files and synthetic payments."""
