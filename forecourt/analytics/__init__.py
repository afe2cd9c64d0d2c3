"""Reports over the ODS and the price history. Each takes and returns DataFrames."""
