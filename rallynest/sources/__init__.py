"""I/O for input, output and intermediate tables."""
