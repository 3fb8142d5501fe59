"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each document and computes its offset within its partition. Prefix sums over the partition
totals convert these to global offsets, from which the second pass derives the sequence boundaries. Computing the
segments requires no sort or shuffle of tokens, and only the final sequence can be short.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.corpus import read_table, stored
from lineworks.llm.tasks import map_batches, text_chunks
from lineworks.llm.tokenizing import ID_TYPE, Encoder, resolve_tokenizer_path
from lineworks.llm.words import sizes_to_offsets
from lineworks.operators.frames import create_small_dataframe

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
VOCABULARY_FILE = "word_bpe_49k.json"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Split tokenized documents at sequence boundaries and return one row per segment.

    Each document is encoded as its token ids followed by `end_id`, for a total of `doc_tokens` tokens. A segment
    covers `length` tokens from `start`, stores them in `ids` as little-endian unsigned 32-bit integers, and is
    located at `offset` in sequence `sequence_id`.

    Null or empty text is encoded as just `end_id`. All rows are packed, including duplicates and rows with a null
    `doc_id`. Invalid UTF-8 is replaced with U+FFFD. Document order is preserved within each partition of `docs`.
    """
    spark = docs.sparkSession
    encode = partial(
        _encode_partition, spark.sparkContext.broadcast(Encoder(tokenizer_path)), end_id
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    # Materialize so that a retried task, which may receive different rows, cannot invalidate the partition totals.
    tokens = stored(
        map_batches(
            texts,
            encode,
            "doc_id long, part int, before long, doc_tokens long, ids binary",
        )
    )

    totals = sorted(tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    base_offsets = zip(
        (part for part, _ in totals),
        accumulate((total for _, total in totals), initial=0),
    )
    with_offsets = tokens.join(
        F.broadcast(create_small_dataframe(spark, base_offsets, "part int, base long")),
        "part",
    )
    with_offsets = with_offsets.withColumn("first", F.col("base") + F.col("before"))
    with_offsets = with_offsets.withColumn("stop", F.col("first") + F.col("doc_tokens"))

    sequence_ids = F.sequence(
        F.expr(f"first div {sequence_length}"),
        F.expr(f"(stop - 1) div {sequence_length}"),
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest("first", sequence_start)
    start = segment_start - F.col("first")
    length = F.least("stop", sequence_start + sequence_length) - segment_start
    ids = F.col("ids").substr(
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        ids.alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into sequences and return `sequence_id, n_tokens, boundaries, ids`.

    Each sequence is padded to `sequence_length` unless its length is a power of two.
    """
    sorted_segments = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, segment: F.concat(acc, segment["ids"])
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padded = F.rpad(
        ids,
        (padded_length * ID_TYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    boundaries = F.transform("pieces", lambda segment: segment.dropFields("ids"))
    return sequences.select(
        "sequence_id", "n_tokens", boundaries.alias("boundaries"), padded.alias("ids")
    )


def _encode_partition(
    encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    for chunk in text_chunks(batches):
        ids = pc.binary_join_element_wise(
            encoder.value.encode(chunk["text"]), eos_bytes, b""
        )
        offsets = token_offset + sizes_to_offsets(
            pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize
        )
        columns = [
            chunk["doc_id"],
            np.full(len(chunk), partition_id, np.int32),
            offsets[:-1],
            np.diff(offsets),
            ids,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "part", "before", "doc_tokens", "ids"]
        )
        token_offset = offsets[-1]


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment, with a checksum of its token ids."""
    segments = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(VOCABULARY_FILE),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
