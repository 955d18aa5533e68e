"""Library operators: pure, lazy functions from a table bundle to DataFrames."""
