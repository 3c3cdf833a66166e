"""Column functions (native Spark expressions) and the HTML tree helper."""
