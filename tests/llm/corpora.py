"""Small test corpora. All text is synthetic, including the toxic and corrupted samples."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.operators.frames import create_small_dataframe
from lineworks.specs import render_spec_sql
from tests.comparison import assert_same_rows

REQUIRES_TOKENIZERS = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set."
)
SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key doc score spans first label fold row start ids part origin n_words left content payload".split()


def generate_words(seed, num_words: int) -> list[str]:
    """Generate seeded pseudo-words. Sequences from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(["ba", "ne", "ri", "so", "lu", "mé", "ka", "vo"], k=3))
        for _ in range(num_words)
    ]


def text(seed, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def write_corpus(folder: Path, **rows_by_table) -> str:
    """Write all five tables to `folder`. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])],
            schema,
        )
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column_name, pa.array([column_name] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def awkward_corpus() -> dict[str, list[tuple]]:
    passage = text("passage", 60)
    benchmark_text = text("item", 25)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "\x00 \x1c \xa0  İ ß 🙂",
        "a " * 21,
        "a b " * 500,
        "x" * 70_000,
    ]
    texts += [
        passage,
        passage,
        f"{text(1, 30)}\n\n{passage}\t{text(2, 5)} ",
        passage.upper(),
        f"{passage} {passage}",
    ]
    texts += [" ".join(passage.split()[:num_words]) for num_words in (19, 20)]
    texts += [
        benchmark_text,
        f"{text(3, 9)} {benchmark_text.title().replace(' ', ', ')}!",
        "Short, ITEM",
        "short items",
        "<|endoftext|>.",
    ]
    texts += [text(i, 15 * i) for i in range(10, 40)]
    rng = random.Random(0)
    vectors = [
        [rng.choice([-0.5, 0.0, 0.25, 0.2501]) for _ in range(3)] for _ in range(700)
    ]
    vectors[100:107] = [
        None,
        [1.0, None, 1.0],
        [float("nan")] * 3,
        [float("inf"), 0, 0],
        [],
        [9.0],
        [-1e-9] * 3,
    ]
    html_pages = [
        None,
        "",
        "<p>Same</p>",
        "<p>Same</p>",
        "<p>Same</p>",
        "\r\n\r\nWARC/1.1\r\n\x00é",
        f"<p>{text(4, 9000)}",
    ]
    urls = [None, "http://a.example/ b\r\nX: y"]
    return {
        "documents": [(7 * i - 20, doc_text) for i, doc_text in enumerate(texts)][::-1],
        "embeddings": [(i - 200, vector) for i, vector in enumerate(vectors)],
        "pages": [(i - 3, urls[i % 2], html) for i, html in enumerate(html_pages)],
        "benchmark": [
            (9, benchmark_text),
            (10, benchmark_text),
            (10, benchmark_text),
            (11, "short item"),
            (12, None),
            (13, "?!"),
        ],
        "labels": [
            (7 * i - 20, rng.choice([0, 1, None]), rng.choice([0, 0, None]))
            for i in range(60)
        ],
    }


def assert_matches_spec(result: DataFrame, folder: str, spec_name: str) -> None:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = connection.sql(render_spec_sql(spec_name)).to_arrow_table()
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
