"""Table scans (Parquet, the spreadsheet export) and table sinks."""
