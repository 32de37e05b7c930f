"""I/O for tables, the text feed and intermediate results."""
