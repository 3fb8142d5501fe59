"""Check queries against hand-calculated results for twelve records that cover every data quality defect."""

from datetime import datetime

import pytest

from lineworks.functions.states import CHANGEOVER, MAINTENANCE, NO_ORDER
from lineworks.operators import checks
from lineworks.plans import cleaning, defects, measures, profiling, scorecard
from lineworks.plans.effectiveness import downtime_pareto
from lineworks.plans.speeds import compute_demonstrated_speed
from lineworks.schema import FACT, MACHINES, PRODUCTS, TARGETS
from tests.comparison import assert_same_rows, to_tuples
from tests.samples import RUNNING, create_table_df, record

LENIENT_COLLATION = "UTF8_LCASE_RTRIM"


def at(time_of_day: str, day: int = 1) -> datetime:
    return datetime.fromisoformat(f"2021-07-{day:02} {time_of_day}")


RECORDS = [
    *[("Mixer ", at("08:00"), at("09:00"), 60.0, 540, 500, RUNNING, "Wafer")] * 3,
    ("Mixer ", at("09:00"), at("09:30"), 30.0, 0, 0, CHANGEOVER, "Cookie"),
    ("Mixer ", at("09:30"), at("10:30"), 60.0, 60, 60, NO_ORDER, "Cookie"),
    (" Oven", at("08:00"), at("08:10"), 10.0, 0, 0, MAINTENANCE, "Wafer"),
    TOO_GOOD := ("Oven", at("08:10"), at("08:40"), 30.5, 300, 320, RUNNING, "Wafer "),
    ("Oven ", at("09:00"), at("09:00"), 0.0, 0, 0, "0", "Ring"),
    BACKWARDS := ("Oven ", at("11:00"), at("10:55"), -5.0, -10, 0, RUNNING, "Cookie"),
    ("Ghost", at("23:50"), at("00:10", day=2), 20.0, 100, 90, RUNNING, "Scone"),
    ("Boxer ", None, at("12:00"), 15.0, 50, 40, None, "Cookie"),
    (None, at("13:00"), at("13:05"), None, None, None, RUNNING, "Wafer"),
]


@pytest.fixture(scope="module")
def fact(spark):
    return create_table_df(spark, FACT, RECORDS)


@pytest.fixture(scope="module")
def machines(spark):
    return create_table_df(
        spark,
        MACHINES,
        [
            ("Mixer ", "Mixing"),
            ("Oven ", "Heating"),
            ("Boxer ", "Boxing"),
            ("Boxer ", None),
        ],
    )


@pytest.fixture(scope="module")
def products(spark):
    return create_table_df(
        spark,
        PRODUCTS,
        [
            (name, 2400, 4, 24, 100)
            for name in ("Wafer", "Cookie", "cookie", "Ring", "Ring")
        ],
    )


@pytest.fixture(scope="module")
def targets(spark):
    target_speeds = [
        ("Mixer ", "Wafer", 600),
        ("Mixer ", "Cookie", 1200),
        ("Oven ", "Wafer", 600),
    ]
    return cleaning.clean_target_speeds(create_table_df(spark, TARGETS, target_speeds))


def test_lists_and_counts_rule_violations(fact):
    assert_same_rows(defects.invalid_time_rows(fact), [BACKWARDS])
    assert_same_rows(defects.good_exceeds_total_rows(fact), [TOO_GOOD, BACKWARDS])
    assert_same_rows(defects.negative_output_rows(fact), [BACKWARDS])
    assert_same_rows(defects.count_logic_errors(fact), [(1, 2, 2, 1)])


def test_profiles_return_expected_rows_in_order(fact):
    assert to_tuples(profiling.fact_overview(fact)) == [
        (12, at("08:00"), at("00:10", day=2), 1)
    ]
    assert to_tuples(checks.count_nulls(fact)) == [(1, 1, 0, 1, 1, 1, 1, 0)]
    assert to_tuples(profiling.machine_activity(fact)) == [
        ("Mixer", 5, 270, 4.5),
        ("Oven", 4, 35.5, 0.59),
        ("Ghost", 1, 20, 0.33),
        ("Boxer", 1, 15, 0.25),
        (None, 1, None, None),
    ]
    assert to_tuples(profiling.product_quality(fact)) == [
        ("Ring", 0, 0, 0, None),
        ("Scone", 100, 90, 10, 90),
        ("Wafer", 1920, 1820, 100, 94.79),
        ("Cookie", 100, 100, 0, 100),
    ]


def test_detects_duplicates_casing_variants_and_orphans(fact, machines, products):
    assert_same_rows(defects.duplicate_rows(fact), [(*RECORDS[0], 3)])
    assert_same_rows(defects.duplicate_group_count(fact), [(1,)])
    assert_same_rows(defects.duplicate_machine_keys(machines), [("Boxer ", 2)])
    assert_same_rows(defects.duplicate_product_keys(products), [("Ring", 2)])
    assert_same_rows(
        defects.casing_variants(products), [("cookie", 2, "Cookie, cookie")]
    )
    assert_same_rows(defects.orphan_machines(fact, machines), [("Ghost",), (None,)])
    assert_same_rows(defects.orphan_products(fact, products), [("Scone",)])


def test_scorecard_counts_errors_per_check(fact, machines, products):
    rows = scorecard.quality_scorecard(fact, machines, products).collect()
    assert [row.error_count for row in rows] == [2, 2, 2, 2, 14, 4, 2]
    assert {row.status for row in rows} == {"ERROR"}


def test_lenient_collation_ignores_case_and_trailing_spaces(fact, machines, products):
    rows = scorecard.quality_scorecard(
        fact, machines, products, LENIENT_COLLATION
    ).collect()
    assert [row.error_count for row in rows] == [2, 2, 2, 2, 14, 3, 1]
    assert (
        scorecard.check_machine_fk(fact, machines, LENIENT_COLLATION)
        .first()
        .error_count
        == 3
    )
    assert (
        scorecard.check_product_fk(fact, products, LENIENT_COLLATION)
        .first()
        .error_count
        == 1
    )
    assert (
        scorecard.check_duplicate_rows(fact, LENIENT_COLLATION).first().error_count == 2
    )
    assert defects.duplicate_product_keys(products, LENIENT_COLLATION).count() == 2
    assert defects.orphan_machines(fact, machines, LENIENT_COLLATION).count() == 2


def test_valid_tables_pass_every_check_and_tabs_are_not_padding(spark):
    fact_df = create_table_df(spark, FACT, [record("Oven\t")])
    dimension_dfs = create_table_df(
        spark, MACHINES, [("Oven\t", "Baking")]
    ), create_table_df(spark, PRODUCTS, [("Wafer", 8, 2, 4, 2)])
    assert [
        row.status
        for row in scorecard.quality_scorecard(fact_df, *dimension_dfs).collect()
    ] == ["OK"] * 7


def test_measures_match_expected_values(fact, targets):
    cleaned_df = cleaning.clean_fact(fact)
    assert_same_rows(
        measures.oee_totals(cleaned_df), [(265.5, 40.0, 225.5, 2120, 2010)]
    )
    assert_same_rows(
        measures.downtime_breakdown(cleaned_df), [(30.0, 10.0, 40 / 60, 0.75, 0.25)]
    )
    assert to_tuples(measures.machine_performance(cleaned_df, targets)) == [
        ("Oven", 35.5, 10, 290, 320, 405, 290 / 405),
        ("Mixer", 210, 30, 1680, 1560, 2400, 0.7),
        (None, None, 0, None, None, None, 0),
        ("Boxer", 0, 0, 50, 40, 0, 0),
        ("Ghost", 20, 0, 100, 90, 0, 0),
    ]
    expected = [600.0] * 4 + [100.0, 305.0, None] + [0.0] * 5
    assert_same_rows(
        measures.attach_target_speed(cleaned_df, targets).select("expected_output"),
        zip(expected),
    )


def test_downtime_shares_are_null_without_downtime(spark):
    assert to_tuples(
        measures.downtime_breakdown(create_table_df(spark, FACT, [record()]))
    ) == [(0, 0, 0, None, None)]


@pytest.mark.parametrize(
    "drop_duplicates, drop_invalid, rows",
    [(False, False, 12), (True, False, 10), (False, True, 9), (True, True, 7)],
)
def test_clean_fact_respects_drop_flags_and_is_idempotent(
    fact, drop_duplicates, drop_invalid, rows
):
    cleaned_df = cleaning.clean_fact(fact, drop_duplicates, drop_invalid)
    assert cleaned_df.count() == rows
    assert_same_rows(
        cleaning.clean_fact(cleaned_df, drop_duplicates, drop_invalid), cleaned_df
    )


def test_floating_point_error_in_durations_does_not_affect_ranks_or_percentiles(
    spark, targets
):
    stops = [("Oven", 0.1), ("Oven", 0.2), ("Mixer", 0.3)]
    fact_df = create_table_df(
        spark,
        FACT,
        [
            record(machine, minutes=minutes, state=MAINTENANCE)
            for machine, minutes in stops
        ],
    )
    assert_same_rows(
        downtime_pareto(fact_df).select("downtime_rank", "cumulative_share"),
        [(1, 1.0)] * 2,
    )
    fact_df = create_table_df(
        spark,
        FACT,
        [
            record(minutes=minutes, total=total)
            for minutes, total in [(0.3, 3), (0.1, 2), (0.2, 6)]
        ],
    )
    assert compute_demonstrated_speed(fact_df, targets).first().speed_p50 == 600
