"""Table-level operators: features, corpus statistics, model, scoring,
evaluation and data quality. Each takes and returns DataFrames."""
