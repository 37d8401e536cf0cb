"""Batch jobs that load source data into the warehouse."""
