"""The staging views as DataFrames."""
