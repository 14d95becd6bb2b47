"""Synthetic documents for testing the corpus operators."""

import random
import re
from collections.abc import Iterable
from importlib import resources

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.sources.workspace import local_table

# Column names that the operators use internally.
CLASHING_NAMES = [
    "id",
    "digest",
    "data",
    "row",
    "score",
    "host",
    "node",
    "shard",
    "kept",
    "size",
    "starts",
    "a.b",
]


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create documents in three partitions, with extra columns that collide with the operators' internal names."""
    return with_clashing_columns(
        local_table(spark, records, "doc_id bigint, text string").repartition(3)
    )


def make_pages_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None, str | None]]
) -> DataFrame:
    return with_clashing_columns(
        local_table(
            spark, records, "page_id bigint, url string, html string"
        ).repartition(3)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return records covering nulls, blank, non-ASCII and very long texts, a duplicate row and a duplicate id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "Ünï cödé ▁ 漢字かな 😀 \x00 nul"),
        (9005, random_text(9005, 30_000)),
        (9006, "x" * 3000),
        (9007, random_text(9007, 60)),
        (9007, random_text(9007, 60)),
        (9008, random_text(9008, 60)),
        (9008, random_text(9009, 60)),
        (None, random_text(9010, 60)),
        (None, None),
        (-5, "one"),
    ]


def sorted_tuples(records: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, records), key=repr)


def assert_matches_sql(result: DataFrame, folder: str, query_name: str) -> None:
    """Assert that `result` matches a query in `folioscope/llm/sql` on that query's columns. The first is the key."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(
            (
                resources.files("folioscope.llm") / "sql" / f"{query_name}.sql"
            ).read_text()
        )
        actual = sorted(map(tuple, result.select(*expected.columns).collect()))
        assert actual == [
            pytest.approx(row, abs=1e-6) for row in sorted(expected.fetchall())
        ]
