"""Frequent itemset mining over fund purchases, using pattern growth (Pei et al., 2001).

Only frequent itemsets are extended, one fund at a time, and only with funds that were frequent with the parent
itemset. Baskets with the same remaining funds are merged into one weighted row. Spark's FP-growth does the same with a
recursive tree per task, but fails if even one customer owns a few hundred popular funds.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.combine import broadcast_if_small, union_tables
from folioscope.sources.workspace import materialize


def find_frequent_itemsets(
    purchases: DataFrame, min_customers: int, min_share: Fraction
) -> DataFrame:
    """Find all fund itemsets, of any size, bought by at least `min_customers` and at least `min_share` of buyers."""
    distinct_purchases = materialize(purchases.select("uid", "fund_code").distinct())
    buyer_count = distinct_purchases.select("uid").distinct().count()
    is_frequent = (
        f"customers >= {max(min_customers, math.ceil(min_share * buyer_count))}"
    )
    frequent_funds = materialize(
        distinct_purchases.groupBy("fund_code")
        .agg(F.expr("count(*) as customers"))
        .filter(is_frequent)
    )
    itemsets = [frequent_funds.selectExpr("array(fund_code) as funds", "customers")]

    # Basket size is bounded by the number of frequent funds, which is at most the mean basket size / `min_share`.
    baskets = (
        distinct_purchases.join(frequent_funds, "fund_code", "left_semi")
        .groupBy("uid")
        .agg(F.expr("sort_array(collect_list(fund_code)) as rest"))
        .selectExpr("cast(array() as array<string>) as funds", "rest", "1 as customers")
    )
    while True:
        projected_baskets = materialize(_extend_itemsets(baskets))
        candidates = projected_baskets.withColumn(
            "fund_code", F.explode("rest")
        ).groupBy("funds", "fund_code")
        frequent_extensions = materialize(
            candidates.agg(F.expr("sum(customers) as customers")).filter(is_frequent)
        )
        if frequent_extensions.isEmpty():
            break
        itemsets.append(
            frequent_extensions.selectExpr(
                "array_append(funds, fund_code) as funds", "customers"
            )
        )
        extensions_by_prefix = frequent_extensions.groupBy("funds").agg(
            F.expr("collect_list(fund_code) as promising")
        )
        pruned_suffix = F.sort_array(F.array_intersect("rest", "promising"))
        baskets = projected_baskets.join(
            broadcast_if_small(extensions_by_prefix), "funds"
        ).withColumn("rest", pruned_suffix)

    return union_tables(itemsets).selectExpr(
        "array_join(funds, '@') as funds",
        "size(funds) as set_size",
        "customers",
        f"customers / {buyer_count} as support",
    )


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Extend the prefix `funds` with each fund in `rest`, keep the suffix after it, and merge identical rows."""
    return (
        baskets.selectExpr(
            "funds", "rest", "customers", "posexplode(rest) as (place, fund_code)"
        )
        .filter("place + 1 < size(rest)")
        .withColumn("funds", F.expr("array_append(funds, fund_code)"))
        .withColumn("rest", F.expr("slice(rest, place + 2, size(rest))"))
        .groupBy("funds", "rest")
        .agg(F.expr("sum(customers) as customers"))
    )
