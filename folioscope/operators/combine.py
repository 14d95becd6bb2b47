"""Union, join and broadcast helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_MAX_PARTITIONS = 2**31 - 1


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    Use this instead of a plain union. Spark 4.1 can skip the shuffle after a union of co-partitioned tables, but may
    then execute the union without that partitioning. The `coalesce` sets no real limit; it only hides the union's
    output partitioning from the planner.
    """
    union = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return union.coalesce(_MAX_PARTITIONS)


def full_outer_join_all(key: str, *tables: DataFrame) -> DataFrame:
    """Full-outer-join any number of tables in a single aggregation. Each table must have one row per key."""
    unioned = union_tables(tables)
    return unioned.groupBy(key).agg(
        *(
            F.expr(f"max(`{name}`) as `{name}`")
            for name in unioned.columns
            if name != key
        )
    )


def left_join_all(key: str, base: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left-join tables that each have one row per key. All joins share one partitioning, which has no skew."""
    return reduce(lambda joined, table: joined.join(table, key, "left"), tables, base)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of numbers, strings and arrays of either."""
    size_exprs = [str(16 * len(df.columns))]
    for name, data_type in df.dtypes:
        if data_type == "string":
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif data_type == "array<string>":
            size_exprs.append(
                f"coalesce(16 * array_size(`{name}`) + octet_length(array_join(`{name}`, '')), 0)"
            )
        elif data_type.startswith("array"):
            size_exprs.append(f"8 * coalesce(array_size(`{name}`), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast limit."""
    return estimate_size_bytes(df) <= limit_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small. Otherwise the join shuffles and Spark splits skewed keys."""
    return F.broadcast(df) if fits_broadcast(df) else df
