"""Sinks with row count reconciliation: Parquet tables, relational tables and sorted exports."""
