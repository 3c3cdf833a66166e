"""Table readers and input validation."""
