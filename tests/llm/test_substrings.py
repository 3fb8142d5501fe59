"""Tests for substring deduplication against SQL and brute-force sliding-window references."""

import random

import pytest

from lineworks.llm import substrings
from lineworks.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_matches_spec,
    documents,
    generate_words,
    text,
    with_conflicting_columns,
)


def brute_force_deduplicate_substrings(rows, window: int):
    seen = set()
    for doc_id, doc_text in sorted(rows):
        words, removed = doc_text.split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        yield doc_id, len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def test_query_matches_reference_sql(spark, any_corpus):
    assert_matches_spec(
        substrings.query_repeated_passages(spark, any_corpus),
        any_corpus,
        "repeated_passages",
    )


def test_matching_statistics_agree_with_string_search():
    rng = random.Random(0)
    for limit in [1, 3, 6, 100] * 20:
        passages = ["".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(3)]
        automaton = SuffixAutomaton(
            (key, 0, " ".join(passage).encode()) for key, passage in enumerate(passages)
        )
        query, reference = "".join(rng.choices("aaabbbc", k=40)), "|".join(passages)
        match_lengths, first_ends = automaton.matching_statistics(
            [char.encode() for char in query], limit
        )
        for stop, (match_length, first_end) in enumerate(
            zip(match_lengths, first_ends), 1
        ):
            assert match_length == max(
                size
                for size in range(min(limit, stop) + 1)
                if query[stop - size : stop] in reference
            )
            assert (
                not match_length
                or first_end
                == reference.index(query[stop - match_length : stop]) + match_length - 1
            )


@pytest.mark.parametrize("window, broadcast_text_bytes", [(1, 0), (7, 10**9), (20, 0)])
def test_handles_skewed_and_periodic_passages_across_shards(
    spark, many_partitions, window, broadcast_text_bytes
):
    rng = random.Random(window)
    shared_words = generate_words("stock", 300)

    def sample_segment() -> list[str]:
        start = rng.randrange(300)
        periodic = generate_words(rng.random(), rng.randint(1, 4)) * rng.randrange(25)
        return rng.choice(
            [
                shared_words[:40],
                shared_words[start : start + rng.randrange(45)],
                periodic,
                rng.choices("ab", k=40),
            ]
        )

    rows = [
        (
            rng.getrandbits(62) - 2**61,
            " ".join(sample_segment() + sample_segment() + sample_segment()),
        )
        for _ in range(150)
    ]
    rows += [
        (0, text("long", 10_000)),
        (1, " ".join(generate_words("long", 10_000)[3000:] + shared_words)),
    ]
    size_options = {
        "shard_words": 700,
        "words_per_task": 500,
        "broadcast_text_bytes": broadcast_text_bytes,
    }
    result = substrings.find_repeats(
        documents(spark, rows), window, **size_options
    ).collect()
    assert_same_rows(
        [(row.doc.doc_id, row.n_removed, row.text.strip()) for row in result],
        brute_force_deduplicate_substrings(rows, window),
    )


def test_removal_preserves_whitespace_with_duplicate_and_null_ids(spark):
    passage, long_text = text(1, 20), text(2, 400_000)
    rows = [(1, passage), (1, passage), (None, f"A\n\nb {passage}\n c\td")]
    rows += [(2, None), (3, " "), (4, f"{long_text} {passage}")]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    result = substrings.remove_repeats(docs)
    assert result.dtypes == docs.dtypes
    expected = [
        (1, passage),
        (None, "A\n\nb c\td"),
        (2, None),
        (3, " "),
        (4, f"{long_text} "),
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_chars"),
        [(*row, row[1] and len(row[1])) for row in expected],
    )
