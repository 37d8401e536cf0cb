"""Readers for landed Parquet feeds, CSV files and uploaded CSV text."""
