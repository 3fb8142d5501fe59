"""Load, audit and compute metrics for a factory's machine-state log on Apache Spark."""

__version__ = "0.1.0"
