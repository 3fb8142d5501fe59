"""Arrival order, batching, restarts and replayed batches must not change a stream's final output."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lineworks.functions.states import CHANGEOVER, MAINTENANCE
from lineworks.schema import CHANGES, FACT, GOOD, TOTAL
from lineworks.sources.partitioned import PartitionedTable
from lineworks.sources.tables import ParquetSource
from lineworks.specs import render_spec_sql
from lineworks.streaming import alerts, boards, corrections, ingest
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import HEADERS, create_arrow_table, record, write_sheet

NUM_BATCHES = 3
JOBS = {
    "stream_dedup_records": lambda inbox, _, job_dir: ingest.deduplicate_records(
        inbox.stream(FACT), job_dir
    ),
    "stream_hourly_output": lambda inbox, _, job_dir: boards.track_hourly_output(
        inbox.stream(FACT), job_dir
    ),
    "stream_current_state": lambda inbox, _, job_dir: boards.track_current_state(
        inbox.stream(FACT), job_dir
    ),
    "stream_machine_performance": lambda inbox, targets, job_dir: boards.track_machine_performance(
        inbox.stream(FACT), targets, job_dir
    ),
    "stream_quality_monitor": lambda inbox, _, job_dir: alerts.monitor_quality(
        inbox.stream(FACT), job_dir
    ),
    "stream_long_stop_alerts": lambda inbox, _, job_dir: alerts.alert_on_long_stops(
        inbox.stream(FACT), job_dir
    ),
    "stream_apply_changes": lambda inbox, _, job_dir: corrections.track_changed_records(
        inbox.stream(CHANGES), job_dir
    ),
    "stream_correction_deltas": lambda inbox, _, job_dir: corrections.match_corrections(
        inbox.stream(FACT), inbox.stream(CHANGES), job_dir
    ),
}
APPEND_MODE_JOBS = {"stream_dedup_records", "stream_correction_deltas"}


def write_inbox_file(
    inbox: ParquetSource, table_name: str, arrow_table, batch_index: int
) -> None:
    """Write a Parquet file to the inbox, with an mtime a year before the previous file's to mimic a restored backup."""
    path = Path(inbox.path(table_name), f"arrival-{batch_index}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, path)
    os.utime(path, (1.7e9 - batch_index * 3.2e7,) * 2)


def delete_last_checkpoint_commit(job_dir: Path) -> None:
    """Delete the last commit to simulate a crash just after the output was written, forcing a batch replay."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_spec_after_out_of_order_data_restarts_and_crash(
    spark, awkward_plant, tmp_path, monkeypatch, name
):
    full_source = ParquetSource(spark, awkward_plant)
    inbox = ParquetSource(spark, tmp_path / "inbox")
    original_rewrite = PartitionedTable.rewrite

    def run_job():
        return JOBS[name](inbox, full_source.targets, str(tmp_path / "job")).result()

    def crash_before_batch_commit(*args):
        original_rewrite(*args)
        raise InterruptedError

    for batch_index in range(NUM_BATCHES):
        for table_name in (FACT, CHANGES):
            arrow_table = pq.read_table(full_source.path(table_name))
            shuffled_indices = random.Random(name).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            write_inbox_file(
                inbox,
                table_name,
                arrow_table.take(shuffled_indices[batch_index::NUM_BATCHES]),
                batch_index,
            )
        if batch_index == 1 and name not in APPEND_MODE_JOBS:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(PartitionedTable, "rewrite", crash_before_batch_commit)
                run_job()
        else:
            run_job()
            delete_last_checkpoint_commit(tmp_path / "job")
    assert_matches_sql(run_job(), awkward_plant, render_spec_sql(name))

    if name == "stream_apply_changes":
        null_key_sql = "FROM fact_changes WHERE machine IS NULL OR startdatetime IS NULL OR enddatetime IS NULL"
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "job/quarantine/table")),
            awkward_plant,
            null_key_sql,
        )


def test_late_record_merges_alerts_across_week_boundary_in_running_job(spark, tmp_path):
    inbox = ParquetSource(spark, tmp_path / "inbox")
    sunday_stop = record(start="2024-03-03 21:00", minutes=120, state=MAINTENANCE)
    monday_stop = record(start="2024-03-04 01:00", minutes=180, state=MAINTENANCE)
    write_inbox_file(
        inbox, FACT, create_arrow_table(FACT, [sunday_stop, monday_stop]), 0
    )
    job = alerts.alert_on_long_stops(
        inbox.stream(FACT), str(tmp_path / "job"), every="100 milliseconds"
    )
    try:
        job.queries[0].processAllAvailable()
        assert_same_rows(
            job.read().select("stop_min", "record_count"), [(120.0, 1), (180.0, 1)]
        )
        pq.write_table(
            create_arrow_table(
                FACT, [record(start="2024-03-03 23:00", minutes=120, state=CHANGEOVER)]
            ),
            tmp_path / "late",
        )
        (tmp_path / "late").rename(Path(inbox.path(FACT), "late.parquet"))
        job.queries[0].processAllAvailable()
        assert_same_rows(job.read().select("stop_min", "record_count"), [(420.0, 3)])
    finally:
        job.stop()


def test_each_csv_file_is_ingested_once_across_restarts(spark, tmp_path):
    for day in range(1, 4):
        inbox = write_sheet(
            tmp_path, "fact", *["Oven ,3/1/24 8:00,,60,5"] * day, name=f"day {day}.csv"
        )
        records_df = ingest.ingest_csv_files(
            spark, inbox, str(tmp_path / "job")
        ).result()
        delete_last_checkpoint_commit(tmp_path / "job")
    counts_df = ingest.summarize_ingested_files(records_df).select(
        "file_name", "row_count", "total_output"
    )
    assert_same_rows(
        counts_df, [(f"day {day}.csv", day, 5 * day) for day in range(1, 4)]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_csv_files_are_parsed_by_their_own_headers_or_quarantined(spark, tmp_path):
    inbox = Path(write_sheet(tmp_path, "fact", "Oven,,,60,540,500"))
    swapped_header = HEADERS["fact"].replace(
        "TotalBiscuitsMade,GoodMadeBiscuits", "GoodMadeBiscuits,TotalBiscuitsMade"
    )
    (inbox / "swapped [2].csv").write_text(f"{swapped_header}\nOven,,,60,500,540")
    (inbox / "machines.csv").write_text(f"{HEADERS['machine']}\nOven,Baking")
    (inbox / "empty.csv").touch()
    records_df = ingest.ingest_csv_files(
        spark, str(inbox), str(tmp_path / "job")
    ).result()
    assert_same_rows(records_df.select(TOTAL, GOOD), [(540, 500)] * 2)
    (quarantined_file,) = spark.read.parquet(str(tmp_path / "job/quarantine")).collect()
    assert (
        quarantined_file.path.endswith("machines.csv")
        and "lacks" in quarantined_file.reason
    )


def test_deduplication_is_stateless_and_reads_only_affected_partitions(spark, tmp_path):
    inbox = ParquetSource(spark, tmp_path / "inbox")
    job_dir = tmp_path / "job"
    write_inbox_file(
        inbox,
        FACT,
        create_arrow_table(FACT, [record(start="2024-02-01 08:00"), record()]),
        0,
    )
    ingest.deduplicate_records(inbox.stream(FACT), str(job_dir)).result()
    (february_file,) = job_dir.glob("table/day=2024-02-01/*/*.parquet")
    original_bytes = february_file.read_bytes()
    # Corrupt the file so that any read of this partition fails.
    february_file.write_bytes(bytes(len(original_bytes)))
    write_inbox_file(
        inbox, FACT, create_arrow_table(FACT, [record("Oven "), record("Mixer")]), 1
    )
    deduplicated_df = ingest.deduplicate_records(
        inbox.stream(FACT), str(job_dir)
    ).result()
    february_file.write_bytes(original_bytes)
    assert (
        deduplicated_df.count() == 3 and not (job_dir / "checkpoint" / "state").exists()
    )
