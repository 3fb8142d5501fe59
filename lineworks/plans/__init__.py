"""Reports over the plant's tables, implemented as DataFrame transformations.

Each module ends with `query_*` functions that run its reports on a directory of Parquet tables.
"""
