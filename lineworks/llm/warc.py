"""Write pages to WARC archives and read archives back, tolerating corruption."""

import io
import logging
import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lineworks.llm.corpus import attach, read_table, stored
from lineworks.llm.tasks import CHUNK_BYTES, map_batches, make_text_udf
from lineworks.llm.warc_records import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
    sha1_base32,
)
from lineworks.sources import files
from lineworks.workspace import new_scratch_path

log = logging.getLogger(__name__)

# The `record_type` of rows that represent a quarantined byte range.
GAP = "gap"
ENTRY_SCHEMA = (
    "file string, offset long, length long, record_type string, reason string, record_id string, refers_to string, "
    "url string, payload_digest string, fields map<string, string>, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per `page_id, url, html` row to `.warc.gz` files in `output_dir`, which must not exist yet.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the largest `page_id` gets the response record, and the other pages get
    revisit records that refer to it. Null ids sort lowest. Duplicate rows are each written with the same record id.
    A null URL becomes `about:blank`.

    Files are written through Spark's output committer, so failed or duplicate task attempts leave no partial archive.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    records = records.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicate_payloads = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    records = attach(
        records,
        stored(duplicate_payloads.drop("pages")),
        ["content"],
        "left",
        rows_per_task=20_000,
    )
    members = make_text_udf(partial(_build_gzip_members, captured_at), "binary")(
        "payload", "page_id", "url", "original"
    )
    # The text writer passes bytes through unchanged, and its line separator restores each member's final zero byte.
    records.select(members.cast("string")).write.options(
        lineSep="\0", compression="none"
    ).text(output_dir)
    for name in files.list_names(pages.sparkSession, output_dir):
        if name.startswith("part-"):
            files.rename(
                pages.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def _build_gzip_members(captured_at: str, *columns: pa.Array) -> pa.Array:
    """Build a gzip member for each page, omitting the final zero byte."""
    members = (
        gzip_member(_build_page_record(captured_at, *page))
        for page in zip(*(column.to_pylist() for column in columns))
    )
    # A member ends with the most significant byte of its uncompressed size, so only very large members need an empty
    # member appended to end in zero.
    return pa.array(
        [
            (member + gzip_member(b"") if member[-1] else member)[:-1]
            for member in members
        ],
        pa.binary(),
    )


def _build_page_record(
    captured_at: str,
    payload: bytes,
    page_id: int | None,
    url: str | None,
    original_id: int | None,
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = original_id not in (None, page_id)

    def make_record_id(target_page_id):
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{captured_at}/{target_page_id}/{digest}')}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return serialize_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def read_archives(
    spark: SparkSession,
    input_dir: str,
    *,
    stream: bool | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in `input_dir` into one `ENTRY_SCHEMA` row per valid record or gap.

    Corruption never fails the read. The byte range from a validation failure to the next valid record is logged and
    returned with `record_type` 'gap' and a `reason`. `payload_digest` is the unprefixed Base32 SHA-1 of the payload
    as read. Revisit records have no payload, so the digest declared in their header is used instead.

    With `stream`, tasks open the files through PyArrow and hold one record at a time. This is the default on mounted
    file systems, where PyArrow needs no configuration. Otherwise Spark passes each task one whole file at a time.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    if stream is None:
        stream = files.qualify_path(spark, input_dir).startswith("file:")
    read_partition = partial(
        _read_files, to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA)), max_record_bytes
    )
    return map_batches(
        archives.select("path") if stream else archives.select("path", "content"),
        read_partition,
        ENTRY_SCHEMA,
    )


def _read_files(
    schema: pa.Schema, max_record_bytes: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    entries, buffered_bytes = [], 0
    for archive in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        with _open(**archive) as file:
            for item in recover_records(file, max_record_bytes):
                entries.append(_to_entry(archive["path"], item))
                buffered_bytes += 1000 + len(entries[-1].get("payload", b""))
                if buffered_bytes > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(entries, schema)
                    entries, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(entries, schema)


def _open(path: str, content: bytes | None = None):
    if content is not None:
        return io.BytesIO(content)
    file_system, location = pyarrow.fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(file_system.open_input_file(location), CHUNK_BYTES)


def _to_entry(path: str, item: Record | Gap) -> dict:
    location = {"file": path, "offset": item.offset, "length": item.length}
    if isinstance(item, Gap):
        log.warning(
            "Quarantined %d bytes at %d of %s: %s",
            item.length,
            item.offset,
            path,
            item.reason,
        )
        return {**location, "record_type": GAP, "reason": item.reason}
    fields, payload = item.fields, item.payload
    declared_digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    return {
        **location,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "payload_digest": (
            declared_digest
            if fields["warc-type"] == "revisit"
            else sha1_base32(payload)
        ),
        "fields": list(fields.items()),
        "payload": payload,
    }


def archived_pages(entries: DataFrame) -> DataFrame:
    """Return `page_id, payload_bytes, payload_digest, record_type, refers_to` for each response and revisit record.

    For a revisit, `payload_bytes` and `refers_to` are the payload size and page id of the original response. Both
    are null if that response is missing.
    """
    response_id = F.when(
        F.col("record_type") == "response", F.col("record_id")
    ).otherwise(F.col("refers_to"))
    records = stored(
        entries.where(F.col("record_type").isin("response", "revisit")).select(
            F.try_element_at("fields", F.lit("page-id"))
            .try_cast("long")
            .alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            response_id.alias("holder"),
        )
    )
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced_responses = attach(
        responses, revisits.select("holder").distinct(), ["holder"], "left_semi"
    )
    originals = referenced_responses.groupBy("holder").agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    resolved_revisits = attach(
        revisits.drop("payload_bytes"), stored(originals), ["holder"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "holder"
    )


def query_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return archived_pages(read_archives(spark, archive_dir))
