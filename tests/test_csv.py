"""Tests for parsing CSV exports. The malformed cells are synthetic."""

import pytest
from pyspark.sql import functions as F
from lineworks.operators.frames import create_small_dataframe
from lineworks.plans import exports
from lineworks.schema import END, START
from lineworks.specs import render_spec_sql
from tests.comparison import assert_same_rows, run_sql, to_tuples


def parse_cells(spark, parser, raw_values) -> dict:
    return dict(
        to_tuples(
            create_small_dataframe(spark, zip(raw_values), "cell string").select(
                "cell", parser(F.col("cell"))
            )
        )
    )


def test_individual_steps_match_full_parse(spark, awkward_plant):
    expected = run_sql(awkward_plant, render_spec_sql("fact_csv_parse"))
    assert (
        exports.query_normalize_column_names(spark, awkward_plant).columns[-2]
        == "OEE_Category"
    )
    assert_same_rows(
        exports.query_parse_timestamps(spark, awkward_plant).select(START, END),
        expected.select([START, END]),
    )


def test_scan_without_schema_uses_inferred_types(spark, medium_plant):
    inferred_schema_df = exports.query_csv_schema_inference(spark, medium_plant).filter(
        "sheet = 'target_speeds'"
    )
    assert_same_rows(
        exports.query_csv_scan(spark, medium_plant).dtypes[1:],
        inferred_schema_df.select("column_name", "data_type"),
    )
