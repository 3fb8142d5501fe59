"""Tests for physical plan properties that determine whether a report scales."""

import re
from types import SimpleNamespace

import pytest

from lineworks.operators import typos
from lineworks.queries import all_queries
from lineworks.sources.jdbc import get_jdbc_url
from lineworks.workspace import new_scratch_path

QUERIES = all_queries()
REPORTS = sorted(
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith("lineworks.plans")
)


@pytest.fixture
def plan_of(spark, small_plant, capsys):
    def explain(name: str, mode: str = "formatted") -> str:
        QUERIES[name](spark, small_plant).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def steps_of(spark, small_plant, capsys, monkeypatch):
    """Return a function that captures the plans of a query's intermediate writes, followed by its result plan."""

    def explain(name: str, mode: str = "formatted") -> list[str]:
        written_dfs = []
        plans = []
        dataframe_cls = type(spark.range(0))
        get_writer = dataframe_cls.write.fget
        monkeypatch.setattr(
            dataframe_cls,
            "write",
            property(lambda df: written_dfs.append(df) or get_writer(df)),
        )
        result_df = QUERIES[name](spark, small_plant)
        for df in [*written_dfs, result_df]:
            df.explain(mode)
            plans.append(capsys.readouterr().out)
        return plans

    return explain


@pytest.mark.parametrize(
    "name, scans",
    [("profiling_report_run", 5), ("changeover_matrix", 1), ("state_episodes", 1)],
)
def test_job_has_no_redundant_fact_table_scans(steps_of, name, scans):
    assert "".join(steps_of(name)).count("fact_oee.parquet") == scans


def test_episodes_are_sorted_once_per_slice(steps_of):
    assert (
        len(
            re.findall(
                r"Sort \[.*slice_begin", "".join(steps_of("state_episodes", "simple"))
            )
        )
        == 1
    )


def test_audit_sample_shuffles_full_rows_only_from_sampled_buckets(steps_of):
    count_plan, sample_plan = steps_of("audit_sample", "simple")
    assert not re.search(r"hashpartitioning\(.*duration", count_plan)
    assert re.search(
        r"hashpartitioning\([^\n]*duration.*BroadcastHashJoin \[_bucket[^\n]*LeftSemi",
        sample_plan,
        re.DOTALL,
    )


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udfs_cross_joins_or_unpartitioned_windows(steps_of, name):
    plans = steps_of(name)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plans[-1]
    )


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_impact",
        "machine_performance",
        "oee_machine_day",
        "measure_rollup",
        "timeline_coverage",
    ]
    + ["null_profile", "distinct_profile_approx", "frequent_values_approx"],
)
def test_fact_table_is_scanned_once(plan_of, name):
    assert plan_of(name).count("fact_oee.parquet") == 1


@pytest.mark.parametrize("name", ["quality_scorecard", "daily_quality_trend"])
def test_scorecard_scans_and_shuffles_full_rows_once(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("fact_oee.parquet") == 3
        and len(re.findall("ReadSchema:.*duration", plan)) == 1
    )
    assert len(re.findall(r"hashpartitioning\(machine.*product", plan)) == 1


def test_exploded_name_variants_are_never_broadcast(plan_of, monkeypatch):
    monkeypatch.setattr(typos, "PARTNERS_PER_SQUARED_LENGTH", 0)
    plan = plan_of("orphan_name_suggestions", "simple")
    assert set(re.findall(r"(\w+)Join \[(remnant|piece)\S+ \S+ (\w+)", plan)) == {
        ("SortMerge", "remnant", "Inner"),
        ("SortMerge", "piece", "Inner"),
        # These two joins broadcast the list of skewed `piece` keys, whose size has already been measured.
        ("BroadcastHash", "piece", "LeftAnti"),
        ("BroadcastHash", "piece", "LeftSemi"),
    }


def test_performance_prunes_timestamp_columns_and_aggregates_before_join(plan_of):
    assert "datetime" not in plan_of("machine_performance")
    assert (
        "partial_sum(totalbiscuitsmade"
        in plan_of("machine_performance", "simple").split("Join")[1]
    )


def test_filters_are_pushed_down_to_scan(plan_of, steps_of):
    assert "Or(LessThan(totalbiscuitsmade,0),LessThan(goodmadebiscuits,0))" in plan_of(
        "negative_output_rows"
    )
    assert (
        "EqualTo(oee_category,PM (Maintenance))" in steps_of("concurrent_stops_peak")[0]
    )


@pytest.mark.parametrize(
    "name",
    ["state_episodes", "timeline_coverage", "longest_stops", "concurrent_stops_peak"],
)
def test_records_are_aggregated_and_sliced_before_first_window(steps_of, name):
    first_window_subplan = steps_of(name, "simple")[0].rpartition("Window [")[2]
    window_node, *upstream_nodes = first_window_subplan.splitlines()
    assert "slice_begin" in window_node and any(
        "partial_" in node for node in upstream_nodes
    )


@pytest.mark.parametrize("name", ["longest_stops", "audit_sample"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name, "simple"))


@pytest.mark.parametrize(
    "name",
    ["machine_performance", "quality_scorecard", "oee_machine_day", "measure_rollup"],
)
def test_unbounded_lookup_tables_have_no_broadcast_hint(plan_of, many_partitions, name):
    assert "Broadcast" not in plan_of(name)


def test_cluster_never_falls_back_to_local_storage():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "step"
    ).startswith("hdfs:///shared/l")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "step")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        get_jdbc_url(make_cluster_session({}))
