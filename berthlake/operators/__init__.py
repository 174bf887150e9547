"""DataFrame operators: each takes and returns DataFrames and touches no storage."""
