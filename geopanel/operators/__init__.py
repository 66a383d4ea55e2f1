"""Table-level operators the DataFrame API lacks: grid spatial joins, latest
version per key, first non-null value in a given order and day expansion."""
