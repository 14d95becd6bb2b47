"""Shared helpers for reading and identifying documents.

`doc_id` may be null or duplicated, so results are joined back to their rows on a composite key of the id and a hash
of the text. Rows with the same key are indistinguishable and get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["id", "digest"]

# Placeholder for a null `doc_id`. Sorts after all other ids.
NULL_ID_SENTINEL = 2**63 - 1


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8, mapping null to empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key(documents: DataFrame) -> list[Column]:
    """Return the column expressions that make up `ROW_KEY`."""
    return [
        F.coalesce(documents["doc_id"].cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(
            "id"
        ),
        F.xxhash64(encode_utf8(documents["text"])).alias("digest"),
    ]


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the row key and nest all input columns in a `row` struct to avoid column name collisions."""
    return documents.select(*row_key(documents), F.struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds` uniform folds. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )
