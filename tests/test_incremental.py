"""Incremental table updates: only affected partitions are written, and interrupted jobs can be rerun."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lineworks.functions.clock import start_date
from lineworks.jobs import incremental
from lineworks.jobs.history import HistoryTable
from lineworks.schema import CHANGES, FACT
from lineworks.sources import files
from lineworks.sources.partitioned import PartitionedTable, read_stored_table
from lineworks.sources.tables import ParquetSource
from lineworks.specs import render_spec_sql
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples
from tests.samples import create_table_df, record

FIRST, SECOND, THIRD = (record(start=f"2024-03-0{day} 08:00") for day in (1, 2, 3))
NULL_START_RECORD = record(start=None)
RECEIVED_AT = datetime(2024, 3, 9)


def get_partition_files(
    table: PartitionedTable | incremental.FactTable, day: str
) -> set[str]:
    return set(table.read([day]).inputFiles())


def create_change_batches(spark, data_dir: str, seed: int) -> list:
    """Randomly split the changes into three batches, with later batches replaying parts of earlier ones."""
    changes = to_tuples(ParquetSource(spark, data_dir).changes)
    random.Random(seed).shuffle(changes)
    return [
        create_table_df(spark, CHANGES, batch)
        for batch in (changes[:100], changes[70:200], changes[170:] + changes[:30])
    ]


def test_merge_writes_only_changed_partitions(spark, tmp_path):
    fact_table = incremental.store_fact(
        create_table_df(spark, FACT, [FIRST, SECOND, SECOND, THIRD, NULL_START_RECORD]),
        str(tmp_path / "log"),
    )
    original_files = get_partition_files(fact_table, "2024-03-01")
    corrected = record(" Oven ", "2024-03-02 08:00", good=1)
    changes = [
        (1, RECEIVED_AT, "upsert", *corrected),
        (2, RECEIVED_AT, "delete", *THIRD),
        (3, RECEIVED_AT, "delete", *NULL_START_RECORD),
    ]
    incremental.merge_changes(
        fact_table,
        create_table_df(spark, CHANGES, changes),
        str(tmp_path / "quarantine"),
    )
    assert_same_rows(
        fact_table.read(), [(*FIRST, None), (*corrected, 1), (*NULL_START_RECORD, None)]
    )
    # Four partitions from the initial load, plus a second write for two of them.
    assert len(list(Path(tmp_path, "log").rglob("*.parquet"))) == 6
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), changes[2:])
    assert (
        original_files
        and get_partition_files(fact_table, "2024-03-01") == original_files
    )


def test_quarantine_retains_rows_from_earlier_merges(spark, tmp_path):
    fact_table = incremental.store_fact(
        create_table_df(spark, FACT, [FIRST]), str(tmp_path / "log")
    )
    for change_ids in ([1, 1], [2], [2, 3]):
        changes_df = create_table_df(
            spark,
            CHANGES,
            [
                (change_id, RECEIVED_AT, "upsert", *NULL_START_RECORD)
                for change_id in change_ids
            ],
        )
        incremental.merge_changes(fact_table, changes_df, str(tmp_path / "quarantine"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("change_id"),
        [(1,), (2,), (3,)],
    )


def test_store_fact_raises_if_table_exists(spark, tmp_path):
    incremental.store_fact(create_table_df(spark, FACT, [FIRST]), str(tmp_path))
    with pytest.raises(FileExistsError):
        incremental.store_fact(create_table_df(spark, FACT, [SECOND]), str(tmp_path))


def test_failed_rewrite_leaves_table_unchanged(spark, tmp_path):
    fact_table = incremental.store_fact(
        create_table_df(spark, FACT, [FIRST, SECOND]), str(tmp_path / "log")
    )
    with pytest.raises(Exception, match="stopped"):
        fact_table.table.rewrite(
            ["2024-03-01"],
            lambda df: df.filter(F.raise_error(F.lit("stopped")).isNull()),
        )
    assert_same_rows(fact_table.read(), [(*FIRST, None), (*SECOND, None)])


def test_merge_interrupted_before_commit_is_atomic_and_retryable(
    spark, awkward_plant, tmp_path, monkeypatch
):
    source = ParquetSource(spark, awkward_plant)
    quarantine_path = str(tmp_path / "quarantine")
    fact_table = incremental.store_fact(source.fact, str(tmp_path / "log"))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "rename", raise_interrupted)
        incremental.merge_changes(fact_table, source.changes, quarantine_path)
    assert_same_rows(fact_table.read().drop("change_id"), source.fact)
    for _ in range(2):
        incremental.merge_changes(fact_table, source.changes, quarantine_path)
        assert_matches_sql(
            fact_table.read(), awkward_plant, render_spec_sql("fact_merge_changes")
        )


def test_merge_interrupted_between_writes_is_atomic_and_retryable(
    spark, tmp_path, monkeypatch
):
    other_record = record("Mixer")
    quarantine_path = str(tmp_path / "quarantine")
    fact_table = incremental.store_fact(
        create_table_df(spark, FACT, [FIRST, other_record]), str(tmp_path / "log")
    )
    first_batch_df, second_batch_df = (
        create_table_df(spark, CHANGES, [(n, RECEIVED_AT, "upsert", *record(good=n))])
        for n in (1, 2)
    )
    incremental.merge_changes(fact_table, first_batch_df, quarantine_path)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(incremental, "without_changed", raise_interrupted)
        incremental.merge_changes(fact_table, second_batch_df, quarantine_path)
    assert_same_rows(fact_table.read(), [(*record(good=1), 1), (*other_record, None)])
    incremental.merge_changes(fact_table, second_batch_df, quarantine_path)
    assert_same_rows(fact_table.read(), [(*record(good=2), 2), (*other_record, None)])
    assert_same_rows(
        read_stored_table(spark, fact_table.table.path), fact_table.table.read()
    )
    assert not list(tmp_path.rglob("partition=suspects-*"))


@pytest.mark.parametrize("compact_every", [3, 10])
def test_merge_preserves_missing_key_and_duplicate_records(
    spark, tmp_path, monkeypatch, compact_every
):
    monkeypatch.setattr("lineworks.sources.partitioned.COMPACT_EVERY", compact_every)
    edge_case_records = [
        record(None),
        record(""),
        record("Mixer"),
        NULL_START_RECORD,
        (None,) * 8,
    ] * 2
    fact_table = incremental.store_fact(
        create_table_df(spark, FACT, [FIRST, FIRST, *edge_case_records]),
        str(tmp_path / "log"),
    )
    late_upsert = (1, RECEIVED_AT, "upsert", *SECOND)
    null_key_delete = (2, RECEIVED_AT, "delete", *record(None))
    nulled_record = (*FIRST[:3], *[None] * 5)
    for changes in (
        [],
        [null_key_delete],
        [late_upsert, late_upsert],
        [late_upsert, null_key_delete, (3, RECEIVED_AT, "upsert", *nulled_record)],
        [late_upsert],
    ):
        incremental.merge_changes(
            fact_table,
            create_table_df(spark, CHANGES, changes),
            str(tmp_path / "quarantine"),
        )
    assert_same_rows(
        fact_table.read(),
        [
            (*SECOND, 1),
            (*nulled_record, 3),
            *((*row, None) for row in edge_case_records),
        ],
    )


def test_reload_clears_days_missing_from_export_and_quarantines_out_of_range_rows(
    spark, tmp_path
):
    fact_table = incremental.store_fact(
        create_table_df(spark, FACT, [FIRST, SECOND, THIRD, NULL_START_RECORD]),
        str(tmp_path / "log"),
    )
    original_files = get_partition_files(fact_table, "2024-03-01")
    corrected = record(start="2024-03-02 23:59", total=7)
    out_of_range = record(start="2024-03-04 00:00")
    export_df = create_table_df(
        spark, FACT, [corrected, corrected, out_of_range, NULL_START_RECORD]
    )
    for _ in range(2):
        incremental.reload_days(
            fact_table,
            export_df,
            date(2024, 3, 2),
            date(2024, 3, 3),
            str(tmp_path / "quarantine"),
        )
        assert_same_rows(
            fact_table.read().drop("change_id"),
            [FIRST, corrected, corrected, NULL_START_RECORD],
        )
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "quarantine")).drop("period"),
            [out_of_range, NULL_START_RECORD],
        )
    assert (
        original_files
        and get_partition_files(fact_table, "2024-03-01") == original_files
    )


def test_summary_refresh_upserts_and_deletes_only_affected_days(spark, tmp_path):
    fact_df = create_table_df(
        spark, FACT, [FIRST, SECOND, record("Mixer", "2024-03-02 08:00"), THIRD]
    )
    fact_table = incremental.store_fact(fact_df, str(tmp_path / "log"))
    summary = incremental.store_summary(fact_df, str(tmp_path / "summary"))
    original_files = get_partition_files(summary, "2024-03-01")
    changes = [
        (1, RECEIVED_AT, "upsert", *record(start="2024-03-02 12:00")),
        (2, RECEIVED_AT, "delete", *THIRD),
        (3, RECEIVED_AT, "upsert", *record(start="2024-03-04 12:00")),
    ]
    for _ in range(2):
        incremental.merge_changes(
            fact_table,
            create_table_df(spark, CHANGES, changes),
            str(tmp_path / "quarantine"),
        )
        incremental.refresh_summary(
            summary, fact_table.read, create_table_df(spark, CHANGES, changes)
        )
        assert_same_rows(
            summary.read().select(
                "machine", F.day("start_date"), "record_count", "refreshed"
            ),
            [
                ("Oven", 1, 1, False),
                ("Oven", 2, 2, True),
                ("Mixer", 2, 1, False),
                ("Oven", 4, 1, True),
            ],
        )
    assert (
        original_files and get_partition_files(summary, "2024-03-01") == original_files
    )


def test_replayed_stale_changes_do_not_revert_upserts_deletes_or_reloads(
    spark, tmp_path
):
    fact_table = incremental.store_fact(
        create_table_df(spark, FACT, [FIRST, SECOND]), str(tmp_path / "log")
    )
    corrected = record(good=2)
    reloaded = record(good=3)
    older_changes = [
        (7, datetime(2024, 3, 5), "upsert", *record(good=1)),
        (8, datetime(2024, 3, 5), "upsert", *SECOND),
    ]
    newer_changes = [
        (1, RECEIVED_AT, "upsert", *corrected),
        (2, RECEIVED_AT, "delete", *SECOND),
    ]
    for batch in (older_changes + newer_changes, older_changes):
        incremental.merge_changes(
            fact_table,
            create_table_df(spark, CHANGES, batch),
            str(tmp_path / "keyless"),
        )
        assert_same_rows(fact_table.read(), [(*corrected, 1)])
    day = date(2024, 3, 1)
    incremental.reload_days(
        fact_table,
        create_table_df(spark, FACT, [reloaded]),
        day,
        day,
        str(tmp_path / "strays"),
    )
    incremental.merge_changes(
        fact_table,
        create_table_df(spark, CHANGES, older_changes + newer_changes),
        str(tmp_path / "keyless"),
    )
    assert_same_rows(fact_table.read(), [(*reloaded, None)])


def test_out_of_order_batches_match_single_batch_fact_and_summary(
    spark, awkward_plant, tmp_path
):
    fact_df = ParquetSource(spark, awkward_plant).fact
    fact_table = incremental.store_fact(fact_df, str(tmp_path / "log"))
    summary = incremental.store_summary(fact_df, str(tmp_path / "summary"))
    for changes_df in create_change_batches(spark, awkward_plant, seed=1):
        incremental.merge_changes(fact_table, changes_df, str(tmp_path / "quarantine"))
        incremental.refresh_summary(summary, fact_table.read, changes_df)
    assert_matches_sql(
        fact_table.read(), awkward_plant, render_spec_sql("fact_merge_changes")
    )
    assert_matches_sql(
        read_stored_table(spark, summary.path),
        awkward_plant,
        render_spec_sql("daily_summary_incremental"),
    )


def test_history_is_independent_of_batching_and_reproduces_past_snapshots(
    spark, awkward_plant, tmp_path
):
    history = HistoryTable(spark, str(tmp_path / "history"))
    history.start(ParquetSource(spark, awkward_plant).fact)
    for changes_df in create_change_batches(spark, awkward_plant, seed=2):
        history.add(changes_df, str(tmp_path / "quarantine"))
    assert_matches_sql(
        history.versions(), awkward_plant, render_spec_sql("fact_version_history")
    )
    for timestamp in (
        datetime(1960, 1, 1),
        datetime(2024, 3, 25),
        datetime(2024, 4, 2),
    ):
        as_of_cte = f"WITH sent AS (FROM fact_changes), fact_changes AS (FROM sent WHERE received_at <= '{timestamp}')"
        assert_matches_sql(
            history.as_of(timestamp),
            awkward_plant,
            f"{as_of_cte} FROM ({render_spec_sql('fact_merge_changes')})",
        )


def test_change_batch_closes_initial_versions_without_rewriting_files(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"))
    other_record = record("Mixer")
    history.start(create_table_df(spark, FACT, [FIRST, FIRST, other_record]))
    original_files = set(history.table.read().inputFiles())
    corrected = record("Oven ", good=1)
    history.add(
        create_table_df(spark, CHANGES, [(1, RECEIVED_AT, "upsert", *corrected)]),
        str(tmp_path / "quarantine"),
    )
    closed_version = (*FIRST, None, None, RECEIVED_AT)
    assert_same_rows(
        history.versions(),
        [
            closed_version,
            closed_version,
            (*other_record, None, None, None),
            (*corrected, 1, RECEIVED_AT, None),
        ],
    )
    assert original_files < set(history.table.read().inputFiles())


def test_history_preserves_initial_records_partitioned_by_date(spark, tmp_path):
    history_by_date, history = (
        HistoryTable(spark, str(tmp_path / "history")) for _ in range(2)
    )
    history_by_date.table = PartitionedTable(
        spark, history.table.path, history.table.schema, start_date()
    )
    history_by_date.start(create_table_df(spark, FACT, [FIRST, SECOND, THIRD]))
    for change in [
        (1, RECEIVED_AT, "delete", *FIRST),
        (2, RECEIVED_AT, "delete", *SECOND),
    ]:
        history.add(
            create_table_df(spark, CHANGES, [change]), str(tmp_path / "quarantine")
        )
    closed_versions = [
        (*deleted, None, None, RECEIVED_AT) for deleted in (FIRST, SECOND)
    ]
    assert_same_rows(history.versions(), [*closed_versions, (*THIRD, None, None, None)])
