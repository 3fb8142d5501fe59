"""Tests for shuffle volume and rows aggregated per task on a large fact table. Records and changes are synthetic."""

import random
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lineworks.jobs import incremental
from lineworks.plans.exports import diff_export_against_table
from lineworks.queries import all_queries
from lineworks.schema import CHANGES, FACT, MACHINES, PRODUCTS
from lineworks.sources.tables import ParquetSource
from lineworks.specs import render_spec_sql
from lineworks.streaming import corrections, ingest
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import create_table_df, record, write_tables

QUERIES = all_queries()
RECORDS = 20_000
NAME_BYTES = 500


@pytest.fixture(scope="module")
def long_log(tmp_path_factory) -> str:
    records = [
        record(f"Oven {n % 20}", f"2024-03-0{1 + n % 3} 08:00", minutes=1 + n)
        for n in range(RECORDS)
    ]
    changes = [
        (n, records[n][2], "upsert", *records[n]) for n in range(0, RECORDS, 199)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"), **{FACT: records, CHANGES: changes}
    )


@pytest.fixture(scope="module")
def wide_log(tmp_path_factory) -> str:
    """Write tables with long, incompressible machine names and a few duplicate, padded, conflicting and all-null rows."""
    names = [random.Random(n).randbytes(NAME_BYTES // 2).hex() for n in range(100)]
    records = [record(names[n % 100], minutes=n) for n in range(RECORDS)]
    duplicates = records[::301] + records[::602] + [(None,) * 8] * 3
    padded_rows = [(f" {machine}", *values) for machine, *values in records[::903]]
    conflicts = [(*values, "Rusk") for *values, _ in records[::701]]
    dimensions = {
        MACHINES: [(name, "Oven") for name in names[:90]],
        PRODUCTS: [("Wafer",)],
    }
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        **{FACT: records + duplicates + padded_rows + conflicts},
        **dimensions,
    )


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(
        "lineworks.operators.skew.GROUPED_PER_TASK", RECORDS // 20, raising=False
    )


@pytest.fixture
def small_files(monkeypatch):
    monkeypatch.setattr("lineworks.sources.partitioned.MIN_FILE_ROWS", RECORDS // 200)


@contextmanager
def measured(spark):
    """Collect metrics for the Spark stages run inside the block.

    On exit, the yielded object holds the total rows `read`, `shuffled` and `written`, the total
    `shuffled_bytes`, and the maximum number of completed `tasks` in any stage.
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    stages = [
        sc.statusStore().lastStageAttempt(n)
        for n in range(first_stage_id, sc.dagScheduler().nextStageId())
    ]
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)
    metrics.tasks = max(stage.numCompleteTasks() for stage in stages)


def test_summary_refresh_does_not_shuffle_fact_table(spark, long_log, many_partitions):
    with measured(spark) as metrics:
        summary = incremental.query_daily_summary_incremental(spark, long_log).toArrow()
    assert_matches_sql(summary, long_log, render_spec_sql("daily_summary_incremental"))
    assert metrics.shuffled < RECORDS / 5


def test_merge_does_not_shuffle_unchanged_records(
    spark, long_log, many_partitions, tmp_path
):
    source = ParquetSource(spark, long_log)
    fact_table = incremental.store_fact(source.fact, str(tmp_path / "log"))
    with measured(spark) as metrics:
        incremental.merge_changes(
            fact_table, source.changes, str(tmp_path / "quarantine")
        )
    assert_matches_sql(
        fact_table.read(), long_log, render_spec_sql("fact_merge_changes")
    )
    assert metrics.shuffled < RECORDS / 5


@pytest.mark.parametrize("broadcasts", [True, False])
def test_each_merge_scans_fact_table_once(
    spark, request, long_log, tmp_path, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("many_partitions")
    source = ParquetSource(spark, long_log)
    fact_table = incremental.store_fact(source.fact, str(tmp_path / "log"))
    for batch_id in range(3):
        with measured(spark) as metrics:
            changes_df = source.changes.filter(F.col("change_id") % 7 % 3 == batch_id)
            incremental.merge_changes(
                fact_table, changes_df, str(tmp_path / "quarantine")
            )
        assert metrics.read < 1.2 * RECORDS
    assert_matches_sql(
        fact_table.read(), long_log, render_spec_sql("fact_merge_changes")
    )


def test_merge_with_compaction_leaves_one_file_per_day(
    spark, long_log, tmp_path, monkeypatch
):
    monkeypatch.setattr("lineworks.sources.partitioned.COMPACT_EVERY", 1)
    source = ParquetSource(spark, long_log)
    fact_table = incremental.store_fact(source.fact, str(tmp_path / "log"))
    incremental.merge_changes(fact_table, source.changes, str(tmp_path / "quarantine"))
    assert_matches_sql(
        fact_table.read(), long_log, render_spec_sql("fact_merge_changes")
    )
    assert len(fact_table.read().inputFiles()) == 3


@pytest.mark.parametrize(
    "name",
    [
        "stream_dedup_records",
        "fact_validate_quarantine",
        "conflicting_records",
        "check_duplicate_rows",
        "duplicate_group_count",
        "duplicate_rows",
        "quality_audit_report",
        "quality_scorecard",
        "scorecard_loose_match",
        "cleaning_impact",
        "primary_key_candidates",
    ],
)
def test_full_rows_are_shuffled_once_into_bounded_partitions(
    spark, long_log, small_parts, name
):
    with measured(spark) as metrics:
        result = QUERIES[name](spark, long_log).toArrow()
    assert_matches_sql(result, long_log, render_spec_sql(name))
    assert metrics.shuffled < 1.3 * RECORDS and metrics.tasks >= 20


@pytest.mark.parametrize(
    "name",
    [
        "fact_validate_quarantine",
        "conflicting_records",
        "check_duplicate_rows",
        "duplicate_group_count",
        "duplicate_rows",
        "profiling_report_run",
        "quality_audit_report",
        "quality_scorecard",
        "cleaning_impact",
        "primary_key_candidates",
    ],
)
def test_unique_records_are_not_shuffled(spark, wide_log, small_parts, name):
    with measured(spark) as metrics:
        result = QUERIES[name](spark, wide_log).toArrow()
    assert_matches_sql(result, wide_log, render_spec_sql(name))
    assert metrics.shuffled_bytes < RECORDS * NAME_BYTES / 4


def test_profiling_counts_duplicates_and_keys_in_bounded_partitions(
    spark, long_log, small_parts
):
    with measured(spark) as metrics:
        result = QUERIES["profiling_report_run"](spark, long_log).toArrow()
    assert_matches_sql(result, long_log, render_spec_sql("profiling_report_run"))
    assert metrics.tasks >= 20


def test_matching_corrections_shuffles_uncorrected_records_once(
    spark, long_log, small_parts, many_partitions
):
    with measured(spark) as metrics:
        result = QUERIES["stream_correction_deltas"](spark, long_log).toArrow()
    assert_matches_sql(result, long_log, render_spec_sql("stream_correction_deltas"))
    assert metrics.shuffled < 1.3 * RECORDS and metrics.tasks >= 20


def test_full_load_clustered_by_date_is_written_without_shuffle(
    spark, long_log, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "lineworks.sources.partitioned.MIN_FILE_ROWS", RECORDS // 20, raising=False
    )
    fact_df = ParquetSource(spark, long_log).fact
    with measured(spark) as metrics:
        fact_table = incremental.store_fact(fact_df, str(tmp_path / "log"))
    assert_same_rows(fact_table.read().drop("change_id"), fact_df)
    assert metrics.shuffled < RECORDS / 100


@pytest.mark.parametrize("open_files, file_rows", [(2, 1), (100, RECORDS // 4)])
def test_unclustered_full_load_is_repartitioned_by_date(
    spark, long_log, tmp_path, monkeypatch, open_files, file_rows
):
    monkeypatch.setattr("lineworks.sources.partitioned.OPEN_FILES", open_files)
    monkeypatch.setattr(
        "lineworks.sources.partitioned.MIN_FILE_ROWS", file_rows, raising=False
    )
    fact_df = ParquetSource(spark, long_log).fact
    fact_table = incremental.store_fact(fact_df.repartition(4), str(tmp_path / "log"))
    assert_same_rows(fact_table.read().drop("change_id"), fact_df)
    assert len(fact_table.read().inputFiles()) == 3


def machines_by_file(folder) -> list[list[str]]:
    return [
        pq.ParquetFile(path).read(["machine"])["machine"].to_pylist()
        for path in folder.rglob("*.parquet")
    ]


def test_deduplication_writes_each_record_once_sorted_by_machine(
    spark, long_log, small_parts, tmp_path
):
    with measured(spark) as metrics:
        deduplicated_df = ingest.deduplicate_records(
            ParquetSource(spark, long_log).stream(FACT), str(tmp_path)
        ).result()
    assert_matches_sql(
        deduplicated_df, long_log, render_spec_sql("stream_dedup_records")
    )
    assert metrics.written == RECORDS
    assert all(
        machines == sorted(machines)
        for machines in machines_by_file(tmp_path / "table")
    )


def test_arrival_files_are_clustered_by_machine(spark, long_log, small_parts, tmp_path):
    source = ParquetSource(spark, long_log)
    corrections.match_corrections(
        source.stream(FACT), source.stream(CHANGES), str(tmp_path)
    ).result()
    assert (
        max(len(set(machines)) for machines in machines_by_file(tmp_path / "arrivals"))
        <= 3
    )


def test_summary_refresh_does_not_shuffle_unchanged_machine_days(
    spark, many_partitions, tmp_path
):
    records = [record(f"Oven {n}") for n in range(RECORDS)] + [record(None)]
    summary_table = incremental.store_summary(
        create_table_df(spark, FACT, records), str(tmp_path / "summary")
    )
    changes_df = create_table_df(
        spark, CHANGES, [(n, records[n][2], "delete", *records[n]) for n in range(100)]
    )
    remaining_df = create_table_df(spark, FACT, records[100:])
    with measured(spark) as metrics:
        incremental.refresh_summary(summary_table, lambda _: remaining_df, changes_df)
    assert_same_rows(
        summary_table.read(),
        incremental.store_summary(remaining_df, str(tmp_path / "fresh")).read(),
    )
    assert metrics.shuffled < RECORDS / 10


def test_high_cardinality_machine_column_is_dictionary_encoded(spark, tmp_path):
    num_machines = 40_000
    rows_per_machine = 5
    name_bytes = 64
    names_df = spark.range(num_machines * rows_per_machine, numPartitions=1).select(
        F.sha2((F.col("id") % num_machines).cast("string"), 256)
    )
    values_df = F.broadcast(create_table_df(spark, FACT, [record()]).drop("machine"))
    fact_table = incremental.store_fact(
        names_df.toDF("machine").crossJoin(values_df), str(tmp_path / "log")
    )
    changes_df = create_table_df(
        spark, CHANGES, [(1, record()[2], "upsert", *record())]
    )
    incremental.merge_changes(fact_table, changes_df, str(tmp_path / "quarantine"))
    machine_counts_df = (
        fact_table.read().groupBy("machine").agg(F.count("*").alias("records"))
    )
    assert_same_rows(
        machine_counts_df.groupBy("records").count(),
        [(rows_per_machine, num_machines), (1, 1)],
    )
    assert (
        max(path.stat().st_size for path in (tmp_path / "log").rglob("*.parquet"))
        < 1.5 * num_machines * name_bytes
    )


def test_deduplication_shuffles_only_candidate_duplicates(
    spark, small_parts, small_files, tmp_path
):
    records = [
        record(random.Random(n).randbytes(NAME_BYTES // 2).hex())
        for n in range(RECORDS)
    ]
    padded_rows = [(f" {machine}", *values) for machine, *values in records[::903]]
    data_dir = write_tables(
        tmp_path, **{FACT: records + records[::301] + padded_rows + [(None,) * 8] * 3}
    )
    with measured(spark) as metrics:
        result = QUERIES["stream_dedup_records"](spark, data_dir).toArrow()
    assert_matches_sql(result, data_dir, render_spec_sql("stream_dedup_records"))
    assert metrics.shuffled_bytes < RECORDS * NAME_BYTES / 4


@pytest.mark.parametrize("file_rows, passes", [(RECORDS // 200, 4), (RECORDS, 3)])
def test_deduplication_collects_batch_stats_in_one_pass(
    spark, long_log, tmp_path, monkeypatch, file_rows, passes
):
    monkeypatch.setattr("lineworks.operators.skew.GROUPED_PER_TASK", RECORDS // 2)
    monkeypatch.setattr("lineworks.sources.partitioned.MIN_FILE_ROWS", file_rows)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with measured(spark) as metrics:
        deduplicated_df = ingest.deduplicate_records(
            ParquetSource(spark, long_log).stream(FACT), str(tmp_path)
        ).result()
    assert_matches_sql(
        deduplicated_df, long_log, render_spec_sql("stream_dedup_records")
    )
    assert metrics.read < (passes + 0.5) * RECORDS
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize("file_rows", [RECORDS // 200, RECORDS])
def test_deduplication_preaggregates_hot_keys_and_all_null_rows(
    spark, small_parts, tmp_path, monkeypatch, file_rows
):
    monkeypatch.setattr("lineworks.sources.partitioned.MIN_FILE_ROWS", file_rows)
    unique_rows = [record(minutes=n) for n in range(6000)] + [
        record(None),
        record(start=None),
        record(""),
    ]
    data_dir = write_tables(
        tmp_path,
        **{FACT: unique_rows + [record("Mixer"), record(" Mixer"), (None,) * 8] * 1500},
    )
    with measured(spark) as metrics:
        result = QUERIES["stream_dedup_records"](spark, data_dir).toArrow()
    assert_same_rows(result, [*unique_rows, record("Mixer"), (None,) * 8])
    assert metrics.shuffled < 1.5 * len(unique_rows)


@pytest.mark.parametrize("repeated", [100, 1900])
def test_large_batch_is_deduplicated_against_earlier_batches(
    spark, small_parts, small_files, tmp_path, repeated
):
    records = [record(f"Oven {n % 20}", minutes=n) for n in range(3000)]
    source = ParquetSource(spark, tmp_path)
    for batch in (records[:2000], records[2000 - repeated :] + records[-5:]):
        create_table_df(spark, FACT, [*batch, (None,) * 8]).coalesce(1).write.mode(
            "append"
        ).parquet(source.path(FACT))
        deduplicated_df = ingest.deduplicate_records(
            source.stream(FACT), str(tmp_path / "job")
        ).result()
    assert_same_rows(deduplicated_df, [*records, (None,) * 8])


@pytest.mark.parametrize("name", ["stream_dedup_records", "stream_correction_deltas"])
def test_stream_that_sorts_batches_uses_small_input_splits(
    spark, long_log, monkeypatch, name
):
    fact_bytes = Path(ParquetSource(spark, long_log).path(FACT)).stat().st_size
    monkeypatch.setattr(
        "lineworks.sources.streams.SMALL_SPLIT_BYTES", fact_bytes // 50, raising=False
    )
    with measured(spark) as metrics:
        result = QUERIES[name](spark, long_log).toArrow()
    assert_matches_sql(result, long_log, render_spec_sql(name))
    assert (
        metrics.tasks >= 50
        and spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    )


@pytest.fixture
def large_batches(monkeypatch, small_files):
    monkeypatch.setattr(
        "lineworks.streaming.corrections.LARGE_BATCH_ROWS", RECORDS // 20, raising=False
    )


def test_large_batch_clustered_by_week_is_matched_without_shuffle(
    spark, long_log, large_batches
):
    with measured(spark) as metrics:
        result = QUERIES["stream_correction_deltas"](spark, long_log).toArrow()
    assert_matches_sql(result, long_log, render_spec_sql("stream_correction_deltas"))
    assert metrics.shuffled < RECORDS / 10


def test_large_batches_match_each_duplicate_once_in_any_arrival_order(
    spark, large_batches, many_partitions, tmp_path
):
    early_record = record("Mixer")
    late_record = record("Cutter")
    source = ParquetSource(spark, tmp_path)
    unmatched_records = [record(minutes=n) for n in range(1000)]
    change_for_early = (1, early_record[2], "upsert", *early_record)
    change_for_late = (2, late_record[2], "upsert", *late_record)
    batches = [
        ([early_record] * 3, [change_for_late] * 2),
        ([late_record] * 2, [change_for_early, change_for_late]),
        ([early_record], [change_for_early]),
    ]
    for records, changes in batches:
        for table, rows in ((FACT, records + unmatched_records), (CHANGES, changes)):
            create_table_df(spark, table, rows).coalesce(1).write.mode(
                "append"
            ).parquet(source.path(table))
        job = corrections.match_corrections(
            source.stream(FACT), source.stream(CHANGES), str(tmp_path / "job")
        )
        deltas_df = job.result()
    assert_same_rows(
        deltas_df.select("change_id", "machine"),
        [(1, "Mixer")] * 4 + [(2, "Cutter")] * 2,
    )


def test_export_diff_compares_only_overlapping_dates(spark, long_log):
    fact_df = ParquetSource(spark, long_log).fact
    export_df = create_table_df(
        spark,
        FACT,
        [
            record("Oven 0", minutes=1),
            record("Mixer"),
            record(start="2024-03-04 08:00"),
        ],
    )
    with measured(spark) as metrics:
        result = diff_export_against_table(fact_df, export_df).toArrow()
    expected_counts = [(1, 1, 6666), (0, 0, 6667), (0, 0, 6666), (0, 1, 0)]
    assert_same_rows(
        result,
        [
            (date(2024, 3, day), *counts)
            for day, counts in enumerate(expected_counts, start=1)
        ],
    )
    assert metrics.shuffled < RECORDS / 2


def test_full_export_diff_uses_bounded_partitions_and_preaggregates_hot_key(
    spark, long_log, small_parts
):
    fact_df = ParquetSource(spark, long_log).fact
    duplicates_df = create_table_df(
        spark, FACT, [record("Oven 0", minutes=1)] * RECORDS
    )
    with measured(spark) as metrics:
        result = diff_export_against_table(
            fact_df.union(duplicates_df.coalesce(1)), fact_df
        ).toArrow()
    assert_same_rows(
        result.drop("start_date"), [(6667, 0, RECORDS), (6667, 0, 0), (6666, 0, 0)]
    )
    assert metrics.tasks >= 40 and metrics.shuffled < 2.5 * RECORDS


@pytest.mark.parametrize("part_rows", [4, 1000])
def test_export_diff_is_null_safe_and_counts_duplicates(spark, monkeypatch, part_rows):
    monkeypatch.setattr("lineworks.operators.skew.GROUPED_PER_TASK", part_rows)
    day = date(2024, 3, 1)
    null_row = (None,) * 8
    zero_duration_row = record(minutes=0)
    # Hashing skips nulls, so the two distinct records with a null total or good count have the same hash.
    stored = (
        [record()] * 3
        + [null_row] * 2
        + [record(start=None), record(total=None, good=5), zero_duration_row]
    )
    exported = [
        record(),
        record("Oven "),
        record(total=5, good=None),
        (*zero_duration_row[:3], -0.0, *zero_duration_row[4:]),
    ] + [null_row] * 3
    for before, after, expected in [
        (stored, exported, [(day, 2, 2, 3), (None, 2, 1, 1)]),
        (stored, [null_row], [(day, 0, 0, 5), (None, 1, 0, 2)]),
        (stored, [record()], [(day, 1, 0, 4), (None, 0, 0, 3)]),
        (stored, [], [(day, 0, 0, 5), (None, 0, 0, 3)]),
        ([], exported, [(day, 0, 4, 0), (None, 0, 3, 0)]),
    ]:
        assert_same_rows(
            diff_export_against_table(
                create_table_df(spark, FACT, before),
                create_table_df(spark, FACT, after),
            ),
            expected,
        )
