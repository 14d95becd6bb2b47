"""Helpers for running NumPy code over a DataFrame's Arrow batches and staging an operator's intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folioscope.sources.workspace import scratch_scope

Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Keep batches small: the arrays derived from a batch of text use many times its size in memory.
BATCH_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the user has already configured a size."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch. It yields zero or more output batches, each as columns in schema order."""
    return map_partitions(
        df,
        lambda batches: (result for batch in batches for result in func(batch)),
        schema,
    )


def map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like `map_batches`, but apply `func` to each row. Intended for rows that hold packed arrays of many documents."""
    return map_batches(
        df,
        lambda batch: (result for row in records(batch) for result in func(row)),
        schema,
    )


def records(batch: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    """Iterate over rows as dictionaries, converting one at a time because rows can be large."""
    return (batch.slice(index, 1).to_pylist()[0] for index in range(batch.num_rows))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but pass `func` an iterator over the batches of each partition."""
    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(_wrap_arrow_function(func, schema), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_partitions`, but group by `key` and pass `func` the batches of each group."""
    configure_arrow_batch_size(df.sparkSession)
    return df.groupBy(key).applyInArrow(_wrap_arrow_function(func, schema), schema)


def _wrap_arrow_function(func: Callable, schema: str) -> Callable:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return wrapper


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a numeric list column."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def build_list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and row offsets. Inverse of `flatten_list_column`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def bucket_count(spark: SparkSession, num_items: int, items_per_bucket: int) -> int:
    """Return the number of buckets needed to stay within `items_per_bucket`, and at least one per shuffle partition."""
    return max(
        -(-num_items // items_per_bucket),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def staged(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` that deletes each step's shuffle files as soon as its output is materialized.

    The output is written to shared storage, so later steps never need the shuffle files, even after executor loss.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark) as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
