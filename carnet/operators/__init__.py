"""Table operators: joins, id assignment, windows and aggregates over DataFrames."""
