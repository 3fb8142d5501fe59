"""Predicates that classify machine states for the time-based measures.

Labels are matched exactly. Running has no label of its own: it is any state that is planned and not down.
Every predicate returns null for a null state, which `where` and `when` treat as false.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineworks.schema import STATE

# State labels written by the plant's data loggers.
CHANGEOVER = "CC (Changeover Cleaning)"
MAINTENANCE = "PM (Maintenance)"
NO_ORDER = "NO (No Order)"
UNCLASSIFIED = "0"


def in_state(*labels: str) -> Column:
    return F.col(STATE).isin(*labels)


def is_planned() -> Column:
    return ~in_state(NO_ORDER, UNCLASSIFIED)


def is_down() -> Column:
    return in_state(CHANGEOVER, MAINTENANCE)


def is_running() -> Column:
    return is_planned() & ~is_down()
