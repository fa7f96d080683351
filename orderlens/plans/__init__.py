"""Read-only business queries that return DataFrames."""
