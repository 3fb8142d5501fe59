"""Tests for sequence packing: reassembled pieces must match the tokenizer's token IDs."""

import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lineworks.llm import packing
from lineworks.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    REQUIRES_TOKENIZERS,
    documents,
    text,
    with_conflicting_columns,
)

pytestmark = REQUIRES_TOKENIZERS

FRAGMENTS = [
    *"aZ9 .,!?'\t\n\x0b\x1c\x00\x85\xa0 ̸́éΣİ中🙂<",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
]


def encode_token_ids(
    tokenizer: Tokenizer, doc_text: str | None, *suffix_ids: int
) -> bytes:
    return np.array(
        [*tokenizer.encode(doc_text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(packing.VOCABULARY_FILE))


@pytest.fixture(scope="module", params=[packing.VOCABULARY_FILE, "byte_bpe_50k.json"])
def encoder(request):
    return Encoder(resolve_tokenizer_path(request.param), cached_words=200)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        max_size=5,
    )
)
def test_word_cache_preserves_token_ids(encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_token_ids(encoder.tokenizer, t) for t in texts
    ]
    assert len(encoder.known) <= 200


def test_word_cache_has_low_memory_overhead():
    encoder = Encoder(resolve_tokenizer_path(packing.VOCABULARY_FILE))
    words = [f"w{i}" for i in range(20_000)]
    texts = pa.array([" ".join(words)])
    encoder.encode(pa.array(["first"]))
    tracemalloc.start()
    try:
        baseline_bytes = pa.total_allocated_bytes()
        content_bytes = texts.nbytes + encoder.encode(texts).nbytes
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert len(encoder.known) == len(
        words
    ) + 1 and retained_bytes < content_bytes + 20 * len(words)


def test_query_packs_every_token_once_without_gaps(spark, any_corpus, tokenizer):
    docs = pq.read_table(f"{any_corpus}/documents.parquet").to_pylist()
    token_ids = {
        doc["doc_id"]: encode_token_ids(tokenizer, doc["text"], 2) for doc in docs
    }
    packed_counts = defaultdict(int)
    position = 0
    for piece in (
        packing.query_packed_pieces(spark, any_corpus)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 4096
        ) and 0 < piece.length <= 4096 - piece.offset
        assert piece.start == packed_counts[
            piece.doc_id
        ] and 4 * piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {
        doc_id: len(id_bytes) // 4 for doc_id, id_bytes in token_ids.items()
    }


def test_documents_can_be_reconstructed_from_sequence_boundaries(spark, tokenizer):
    rows = [
        (1, text(1, 40)),
        (1, text(1, 40)),
        (None, "no id"),
        (2, None),
        (3, ""),
        (4, text(4, 9)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(packing.VOCABULARY_FILE), sequence_length=16
    )
    rebuilt = defaultdict(bytes)
    expected = defaultdict(bytes)
    for sequence in (
        packing.assemble_sequences(pieces, 16, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    ):
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 16 - sequence.n_tokens
        assert (
            list(np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :])
            == [7] * padding
        )
        for piece in sequence.boundaries:
            rebuilt[piece.doc_id] += sequence.ids[
                4 * piece.offset : 4 * (piece.offset + piece.length)
            ]
    for doc_id, doc_text in rows:
        expected[doc_id] += encode_token_ids(tokenizer, doc_text, 2)
    assert rebuilt == expected
