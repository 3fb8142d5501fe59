"""Normalize machine and product names. Only U+0020 counts as padding; tabs and no-break spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(column: str) -> Column:
    """Trim leading and trailing spaces, keeping the column name."""
    return F.trim(column).alias(column)


def is_padded(column: str) -> Column:
    return F.col(column).startswith(" ") | F.col(column).endswith(" ")


def normalize_name(column: str) -> Column:
    """Lowercase the column and trim leading and trailing spaces."""
    return F.lower(F.trim(column))


def normalize_for_comparison(column: str) -> Column:
    """Lowercase and trim trailing spaces, matching how many relational databases compare strings."""
    return F.lower(F.rtrim(column))


def with_collation(column: Column, collation: str | None) -> Column:
    """Apply a Spark collation such as `UTF8_LCASE_RTRIM`, or return `column` unchanged if none is given."""
    return F.collate(column, collation) if collation else column
