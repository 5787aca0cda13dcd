"""I/O for Parquet tables, CSV exports, published datasets and shared scratch space."""
