"""End-to-end jobs: directories per profile, reports and their table-reading entry points."""
