"""Test benchmark decontamination against the SQL spec and hand-written cases."""

import pyarrow as pa
from pyspark.sql import Row

from lineworks.llm import decontamination
from lineworks.llm.corpus import read_table
from lineworks.operators.frames import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_matches_spec,
    documents,
    text,
    with_conflicting_columns,
)


def test_benchmark_overlap_matches_sql_spec(spark, any_corpus):
    assert_matches_spec(
        decontamination.query_benchmark_overlap(spark, any_corpus),
        any_corpus,
        "benchmark_overlap",
    )


def test_sharded_benchmark_matches_single_broadcast(spark, awkward):
    tables = read_table(spark, awkward, "documents"), read_table(
        spark, awkward, "benchmark"
    )
    unsharded_df, sharded_df = (
        decontamination.find_contamination(*tables, shard_bytes=size)
        for size in (10**6, 100)
    )
    assert (
        sharded_df.orderBy("doc.doc_id").collect()
        == unsharded_df.orderBy("doc.doc_id").collect()
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    original_window_hashes = decontamination.window_hashes
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda *args: original_window_hashes(*args) * 0,
    )
    index = decontamination._BenchmarkIndex(
        [Row(item_id="x", text=b"a b c"), Row(item_id="y", text=b"c a b")], 2
    )
    empty_spans = pa.array(
        [[]] * 3, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    )
    results = decontamination._scan_for_contamination(
        Row(value=index), pa.array(["c b a", "b z a b", "c"]), empty_spans
    ).to_pylist()
    assert [(row["n_hit"], row["items"]) for row in results] == [
        (0, []),
        (2, ["x", "y"]),
        (0, []),
    ]


def test_removes_contaminated_spans_or_documents(spark):
    long_text = text(1, 400_000)
    rows = [
        (1, "Keep THIS. Two plus two? Keep that"),
        (None, f"{long_text} two-plus-two"),
    ]
    rows += [(2, None), (3, "two"), (3, "two")]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = create_small_dataframe(
        spark, [(None, "two plus two")], "item_id string, text string"
    )
    redacted_df = decontamination.cut_contamination(docs, benchmark)
    filtered_df = decontamination.drop_contaminated(docs, benchmark)
    assert redacted_df.dtypes == filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(1, "Keep THIS. Keep that"), (None, f"{long_text} "), *rows[2:]],
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[2:])
