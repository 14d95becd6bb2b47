"""Distributed ranking and row numbering that avoid sending a whole table or group to a single task.

A ranking window sends each group to a single task. Here the rows are evenly range-partitioned instead, so a large
group spans many partitions. Rows are numbered within each partition, and only the partition sizes are combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.sources.workspace import local_table, materialize

SortOrder = Sequence[Column | str]

_PARTITION_ID_COL = "_slice"
_ROW_POSITION_COL = "_place"


def add_row_numbers(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a column of consecutive row numbers, starting at 1, in the given order."""
    numbered, _ = _number_and_count_rows(df, order, output_col)
    return numbered.drop(_PARTITION_ID_COL)


def rank_with_ties(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Add `rank` (1 plus the number of rows with a smaller non-null `value_col`) and `population` (the row count).

    `key_col` must be unique. It avoids skew by spreading a frequent value across partitions.
    """
    numbered, population = _number_and_count_rows(df, [value_col, key_col], "_number")
    partition_ranks = numbered.groupBy(value_col, _PARTITION_ID_COL).agg(
        F.min("_number").alias("rank")
    )
    ranks = partition_ranks.withColumn(
        "rank", F.min("rank").over(Window.partitionBy(value_col))
    )
    return numbered.join(ranks, [value_col, _PARTITION_ID_COL]).select(
        *df.columns, "rank", F.lit(population).cast("bigint").alias("population")
    )


def rank_in_groups(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add `rank_no`, the 1-based row number within each group. Supports groups of any size."""
    partitioned = _range_partition_and_sort(df, [*keys, *order]).withColumn(
        "_group", F.struct(*keys)
    )
    stats = _partition_stats(partitioned, "_group", _PARTITION_ID_COL)
    rows_before = F.sum("size").over(
        Window.partitionBy("_group").orderBy(_PARTITION_ID_COL)
    ) - F.col("size")
    offsets = stats.select(
        "_group",
        _PARTITION_ID_COL,
        (rows_before + 1 - F.col("first_place")).alias("_shift"),
    )
    return partitioned.join(offsets, ["_group", _PARTITION_ID_COL]).select(
        *df.columns, F.expr(f"{_ROW_POSITION_COL} + _shift as rank_no")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their `rank_no`.

    Up to `windowGroupLimitThreshold`, Spark also applies the window's limit before the shuffle, so a skewed group
    shuffles only `n` rows per task. Above that threshold, groups are ranked with range partitioning instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = rank_in_groups(df, keys, order)
    return ranked.filter(f"rank_no <= {n}").withColumn(
        "rank_no", F.expr("int(rank_no)")
    )


def _range_partition_and_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort. Bounds are sampled, so the result is materialized to keep them stable across reads."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {
                _PARTITION_ID_COL: F.spark_partition_id(),
                _ROW_POSITION_COL: F.monotonically_increasing_id(),
            }
        )
    )


def _partition_stats(partitioned: DataFrame, *keys: str) -> DataFrame:
    return partitioned.groupBy(*keys).agg(
        F.expr(f"min({_ROW_POSITION_COL}) as first_place"), F.expr("count(*) as size")
    )


def _number_and_count_rows(
    df: DataFrame, order: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Return the numbered rows and their count. Only one row per shuffle partition is collected and broadcast."""
    partitioned = _range_partition_and_sort(df, order)
    offsets, row_count = [], 0
    for partition_id, first_position, size in sorted(
        _partition_stats(partitioned, _PARTITION_ID_COL).collect()
    ):
        offsets.append((partition_id, row_count + 1 - first_position))
        row_count += size
    offsets_df = local_table(
        df.sparkSession, offsets, f"{_PARTITION_ID_COL} int, _shift bigint"
    )
    with_offsets = partitioned.join(F.broadcast(offsets_df), _PARTITION_ID_COL)
    return (
        with_offsets.select(
            *df.columns,
            _PARTITION_ID_COL,
            F.expr(f"{_ROW_POSITION_COL} + _shift").alias(output_col),
        ),
        row_count,
    )
