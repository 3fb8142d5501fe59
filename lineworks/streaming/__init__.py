"""Structured Streaming jobs that update tables as records and corrections arrive.

Records can arrive weeks late, and some have 1970 timestamps from clock resets. No job sets a watermark,
as it would silently drop those records. Results are independent of arrival order, batching and restarts.
"""
