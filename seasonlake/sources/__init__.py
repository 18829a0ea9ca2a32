"""Data sources: files, season folders, tables and raw line-delimited feeds."""
