"""Row-level validation rules. A comparison with null does not count as a violation."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineworks.schema import END, FACT_COLUMNS, GOOD, START, TOTAL


def all_not_null(*columns: str) -> Column:
    """Return true if none of `columns` is null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def has_missing_value() -> Column:
    return ~all_not_null(*FACT_COLUMNS)


def end_before_start() -> Column:
    return F.col(END) < F.col(START)


def non_positive_duration() -> Column:
    return F.col("duration") <= 0


def negative_output() -> Column:
    return (F.col(TOTAL) < 0) | (F.col(GOOD) < 0)


def good_exceeds_total() -> Column:
    return F.col(GOOD) > F.col(TOTAL)


def logic_rules() -> dict[str, Column]:
    """Return the predicates that flag invalid values, keyed by rule name, most basic first."""
    return {
        "end_before_start": end_before_start(),
        "non_positive_duration": non_positive_duration(),
        "negative_output": negative_output(),
        "good_exceeds_total": good_exceeds_total(),
    }


def violates_logic_rules() -> Column:
    """Return true if any logic rule is violated. The result is never null."""
    return F.coalesce(reduce(operator.or_, logic_rules().values()), F.lit(False))


def has_valid_counts() -> Column:
    """Return true if total output is positive and good output is between zero and the total."""
    return (F.col(TOTAL) > 0) & F.col(GOOD).between(0, F.col(TOTAL))


def has_machine_and_valid_interval() -> Column:
    """Return true if the machine is not null and the start time is before the end time."""
    return all_not_null("machine") & (F.col(START) < F.col(END))
