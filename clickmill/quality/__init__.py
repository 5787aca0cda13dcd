"""Data quality: metrics as DataFrames, checks that gate a stage, and audits of the stored layers."""
