"""I/O for CSV exports and the shop's Parquet tables, plus the event schema."""
