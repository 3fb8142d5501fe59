"""Compare time-sliced operators with plain Python references. Narrow slices make every case cross a slice boundary."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lineworks.operators.frames import create_small_dataframe
from lineworks.operators.intervals import merge_intervals, compute_overlap_profile
from lineworks.operators.sequences import (
    find_consecutive_runs,
    lookup_marks_asof,
    with_running_totals,
)
from tests.comparison import assert_same_rows

PARAMETRIZE_WIDTHS = pytest.mark.parametrize("width", [1, 7, 10_000])


def generate_intervals(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    starts = [rng.randrange(-150, 150) for _ in range(120)]
    return [
        (
            rng.choice(["a", "b", None]),
            start,
            start + rng.choice([1, 2, 3, 7, 30]),
            rng.choice([5, None]),
        )
        for start in starts
    ]


@PARAMETRIZE_WIDTHS
def test_merge_intervals(spark, width):
    intervals = generate_intervals(width)
    expected = []
    for key, start, end, amount in sorted(
        intervals, key=lambda row: (str(row[0]), row[1])
    ):
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + (
                amount or 0
            )
        else:
            expected.append([key, start, end, amount or 0])
    df = create_small_dataframe(
        spark, intervals, "key string, begin bigint, finish bigint, amount bigint"
    )
    assert_same_rows(merge_intervals(df, ["key"], ["amount"], width), expected)


@PARAMETRIZE_WIDTHS
def test_overlap_profile(spark, width):
    intervals = generate_intervals(width)
    df = create_small_dataframe(
        spark, intervals, "key string, begin bigint, finish bigint, amount bigint"
    )
    segments = compute_overlap_profile(df, ["key"], width).collect()
    depths = {
        (segment.key, segment.at + second): segment.depth
        for segment in segments
        if segment.depth
        for second in range(segment.length)
    }
    assert depths == Counter(
        (key, second)
        for key, start, end, _ in intervals
        for second in range(start, end)
    )
    assert sum(segment.opened for segment in segments) == len(intervals)


@PARAMETRIZE_WIDTHS
@pytest.mark.parametrize("inclusive", [False, True])
def test_lookup_marks_asof(spark, width, inclusive):
    rng = random.Random(width)
    events = [
        (rng.choice("ab"), rng.randrange(-60, 60), rng.choice(["x", "y", *[None] * 9]))
        for _ in range(250)
    ]
    events += [("a", 5, "y"), ("a", 5, "x"), ("unmarked", 0, None)]

    def find_nearest_mark(key, timestamp, direction):
        candidates = [
            ((event_time - timestamp) * direction, mark)
            for event_key, event_time, mark in events
            if event_key == key and mark
        ]
        return min(
            (
                candidate
                for candidate in candidates
                if candidate[0] >= (0 if inclusive else 1)
            ),
            default=(0, None),
        )[1]

    event_counts = Counter(event[:2] for event in events)
    expected = [
        (
            *key_time,
            count,
            find_nearest_mark(*key_time, -1),
            find_nearest_mark(*key_time, 1),
        )
        for key_time, count in event_counts.items()
    ]
    df = create_small_dataframe(spark, events, "key string, at bigint, mark string")
    assert_same_rows(
        lookup_marks_asof(df, ["key"], {"events": F.count("*")}, inclusive, width),
        expected,
    )


@PARAMETRIZE_WIDTHS
def test_consecutive_runs(spark, width):
    rng = random.Random(width)
    events = [
        (
            rng.choice("ab"),
            rng.randrange(-60, 60),
            rng.choice("xxxxxy"),
            rng.randrange(9),
        )
        for _ in range(200)
    ]
    expected = [
        (key, run_no, value, sum(event[3] for event in run))
        for key, key_events in itertools.groupby(
            sorted(events), key=lambda event: event[0]
        )
        for run_no, (value, run) in enumerate(
            itertools.groupby(key_events, key=lambda event: event[2]), start=1
        )
    ]
    df = create_small_dataframe(
        spark, events, "key string, at bigint, value string, amount bigint"
    )
    assert_same_rows(
        find_consecutive_runs(df, ["key"], "value", {"amount": "sum"}, width), expected
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals(spark, many_partitions, keys):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), position, rng.randrange(9)) for position in range(300)
    ]

    def compute_total(key, min_position):
        return sum(
            amount
            for row_key, position, amount in rows
            if position >= min_position and (row_key == key or not keys)
        )

    totals_df = with_running_totals(
        create_small_dataframe(spark, rows, "key string, place int, n bigint"),
        keys,
        F.desc("place"),
        ["n"],
    )
    expected = [
        (key, position, compute_total(key, position), compute_total(key, 0))
        for key, position, _ in rows
    ]
    assert_same_rows(totals_df.select("key", "place", "running_n", "all_n"), expected)
