"""Idempotent batch jobs that take DataFrames and write their outputs to a store."""
