"""Aggregate and ratio expressions shared by the reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineworks.functions.states import is_down, is_planned
from lineworks.schema import GOOD, TOTAL


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [F.sum(name).alias(name) for name in columns]


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 instead of null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def sum_minutes_in_state(condition: Column) -> Column:
    """Sum the minutes of records matching `condition`. Others add 0, so the sum is null only if every term is."""
    return F.sum(F.when(condition, F.col("duration")).otherwise(0.0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide if the denominator is positive, else return null. Chain `.otherwise` to set another default."""
    return F.when(denominator > 0, numerator / denominator)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range [`low`, `high`]. Null becomes `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def speed() -> Column:
    """Return a record's speed in units per hour, or null if its duration is zero."""
    return F.try_divide(60.0 * F.col(TOTAL), F.col("duration"))


def reject_rate() -> Column:
    """Return the fraction of a group's units that were rejected."""
    return 1 - F.sum(GOOD) / F.sum(TOTAL)


def additive_measures() -> dict[str, Column]:
    """Return the aggregates that can be rolled up to a coarser grain by summing."""
    return {
        "record_count": F.count("*"),
        "planned_min": sum_or_zero("duration", is_planned()),
        "downtime_min": sum_or_zero("duration", is_down()),
        "total_output": sum_or_zero(TOTAL),
        "good_output": sum_or_zero(GOOD),
    }
