"""I/O for CSV files, cached tables, stored tables and scratch space."""
