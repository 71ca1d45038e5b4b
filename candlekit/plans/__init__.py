"""End-to-end jobs: each reads a folder of tables and runs one analysis or maintenance
job, returning the result as a DataFrame."""
