"""Schema definitions, input table readers and result table writers."""
