"""Data quality checks for rejected records, orphaned keys, join fan-out and outlier readings."""
