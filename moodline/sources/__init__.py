"""I/O for tables, raw CSV files, feeds, output directories and scratch space."""
