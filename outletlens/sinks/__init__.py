"""CSV exports of directories."""
