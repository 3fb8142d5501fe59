"""Compare each query with its reference SQL on realistic, edge-case and empty tables."""

import pytest

from lineworks.queries import all_queries
from lineworks.specs import spec_files, render_spec_sql
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SPECS = sorted(QUERIES.keys() & spec_files().keys())
QUERIES_WITHOUT_SPECS = sorted(QUERIES.keys() - spec_files().keys())


@pytest.mark.parametrize("plant", ["small_plant", "awkward_plant", "empty_plant"])
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_spec(spark, request, name, plant):
    data_dir = request.getfixturevalue(plant)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, render_spec_sql(name))


@pytest.mark.parametrize(
    "name",
    [
        "attach_target_speed",
        "downtime_pareto",
        "fact_validate_quarantine",
        "fact_merge_changes",
    ]
    + ["daily_summary_incremental", "stream_correction_deltas"],
)
def test_query_matches_sql_spec_without_broadcasts(
    spark, awkward_plant, many_partitions, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_plant), awkward_plant, render_spec_sql(name)
    )
