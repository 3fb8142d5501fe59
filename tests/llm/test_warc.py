"""Tests for WARC round trips and recovery from corrupted archives. All pages are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from lineworks.llm import warc
from lineworks.llm.warc_records import (
    Gap,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
)
from lineworks.operators.frames import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_matches_spec, text

BLOCKS = [
    f"{i} WARC/1.0\r\n\x1f\x8b\x08 {text(i, 40 * i**2)}".encode("latin-1")
    for i in range(12)
]
RECORDS = [
    serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:x:{i}>",
            "WARC-Date": "2024",
        },
        block,
    )
    for i, block in enumerate(BLOCKS)
]
PARAMETRIZE_COMPRESSION = pytest.mark.parametrize(
    "units", [RECORDS, list(map(gzip_member, RECORDS))], ids=["plain", "gzip"]
)


def read(data: bytes, **limits) -> tuple[list[bytes], list[Gap]]:
    entries = list(recover_records(io.BytesIO(data), **limits))
    return [entry.block for entry in entries if isinstance(entry, Record)], [
        entry for entry in entries if isinstance(entry, Gap)
    ]


def test_query_matches_reference_sql(spark, any_corpus):
    assert_matches_spec(
        warc.query_archived_pages(spark, any_corpus), any_corpus, "archived_pages"
    )


@PARAMETRIZE_COMPRESSION
@pytest.mark.parametrize("harm", ["flip", "cut end", "cut start", "zeros"])
def test_recovery_skips_only_corrupted_record(units, harm):
    rng = random.Random(harm)
    for i, record in enumerate(units):
        offset = len(record) - rng.randrange(10, 18)
        corrupted = {
            "flip": record[:offset]
            + bytes([record[offset] ^ 0xFF])
            + record[offset + 1 :],
            "cut end": record[: rng.randrange(1, len(record))],
            "cut start": record[rng.randrange(1, 10) :],
            "zeros": bytes(20_000),
        }[harm]
        blocks, gaps = read(b"".join([*units[:i], corrupted, *units[i + 1 :]]))
        assert blocks == BLOCKS[:i] + BLOCKS[i + 1 :]
        assert [(gap.offset, gap.length) for gap in gaps] == [
            (sum(map(len, units[:i])), len(corrupted))
        ]


@PARAMETRIZE_COMPRESSION
def test_recovers_record_after_invalid_prefix_of_varying_length(units):
    for prefix_length in range(8180, 8200):
        assert read(b"?" * prefix_length + units[1]) == (
            [BLOCKS[1]],
            [Gap(0, prefix_length, "no version line")],
        )


def test_handles_format_variants_and_enforces_record_size_limit():
    folded_header_record = RECORDS[1].replace(
        b"WARC/1.1\r\nWARC-Type: ", b"WARC/1.0\r\nwarc-type:\r\n "
    )
    assert read(folded_header_record) == ([BLOCKS[1]], []) and read(b"") == ([], [])
    assert read(gzip.compress(b"".join(RECORDS))) == (BLOCKS, [])
    assert (
        read(gzip_member(RECORDS[5]), max_record_bytes=100)[1][0].reason
        == "record too large"
    )


@pytest.mark.parametrize("stream", [True, False])
def test_written_archives_are_valid_gzip_and_recoverable_after_corruption(
    spark, tmp_path, stream
):
    output_dir = tmp_path / "crawl 100%"
    rows = [
        (1, "a", "é"),
        (2, "b", "é"),
        (2, "b", "é"),
        (None, None, "é"),
        (3, "c", "x" * 2**24),
        (4, "d", "last"),
    ]
    warc.write_archives(
        create_small_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).coalesce(1),
        str(output_dir),
    )
    (archive,) = output_dir.glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == 6
    pages = warc.archived_pages(
        warc.read_archives(spark, str(output_dir), stream=stream)
    ).drop("payload_digest")
    responses = [
        (page_id, size, "response", None)
        for page_id, size in ((2, 2), (2, 2), (3, 2**24), (4, 4))
    ]
    assert_same_rows(pages, [(1, 2, "revisit", 2), (None, 2, "revisit", 2), *responses])

    (tmp_path / "torn").mkdir()
    (tmp_path / "torn" / archive.name).write_bytes(archive.read_bytes()[5:])
    entries = warc.read_archives(spark, str(tmp_path / "torn"), stream=stream)
    gap_and_last_record = entries.filter("record_type = 'gap' OR url = 'd'").select(
        "reason", F.col("payload").cast("string")
    )
    assert_same_rows(gap_and_last_record, [("no version line", None), (None, "last")])
