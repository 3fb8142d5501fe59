"""Batch jobs that write tables or reports. Every job is safe to rerun after an interruption.

The `query_*` functions run a job on a directory of Parquet tables and write its outputs to scratch space.
"""
