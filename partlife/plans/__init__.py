"""Domain jobs grouped by stage; each function maps DataFrames to DataFrames."""
