"""Select the top customers per fund without joining each fund to every customer who prefers its type.

Funds of the same type share the same candidates, apart from their existing buyers. Customers are therefore ranked once
per type, and each fund reads only enough of those rankings to find the required number of non-buyers. The result is
exact, and the cost scales with customers + purchases + funds rather than customers * funds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.operators.combine import broadcast_if_small, union_tables
from folioscope.operators.ranking import top_n_per_group, rank_in_groups
from folioscope.sources.workspace import materialize


def featured_fund_targets(
    push_customers: DataFrame,
    preferred_types: DataFrame,
    type_codes: DataFrame,
    purchases: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return each fund's `top_n` highest-scoring push customers who prefer one of its types and never bought it.

    `candidates` is the number of qualifying customers before the limit is applied.
    """
    order_by = [F.desc("buy_possibility"), "uid"]
    preference_sets = preferred_types.groupBy("uid").agg(
        F.expr("sort_array(collect_set(cust_fundtype)) as taste")
    )
    preferences = push_customers.join(preference_sets, "uid").withColumn(
        "fund_type", F.explode("taste")
    )
    # Level 0 holds the first `top_n` ranks, and each subsequent level doubles the total number of ranks covered.
    level = F.expr(f"if(rank_no <= {top_n}, 0, length(bin((rank_no - 1) div {top_n})))")
    rankings = materialize(
        rank_in_groups(preferences, ["fund_type"], order_by).withColumn("level", level)
    )
    buyers = materialize(
        purchases.join(type_codes, "fund_code")
        .join(rankings, ["uid", "fund_type"])
        .select("fund_code", "uid", "fund_type", "level")
    )
    levels = materialize(_levels_to_read(type_codes, buyers, top_n))
    shortlist = (
        rankings.join(broadcast_if_small(levels), ["fund_type", "level"])
        .select("fund_code", "uid", "buy_possibility")
        .distinct()
        .join(buyers, ["fund_code", "uid"], "left_anti")
    )
    return (
        top_n_per_group(shortlist, ["fund_code"], order_by, top_n)
        .join(_candidate_counts(rankings, type_codes, buyers), "fund_code")
        .select("fund_code", "rank_no", "uid", "buy_possibility", "candidates")
    )


def _levels_to_read(type_codes: DataFrame, buyers: DataFrame, top_n: int) -> DataFrame:
    """Return the ranking levels needed to cover `top_n` non-buyers per fund and type, starting from level 0."""
    cumulative_window = Window.partitionBy("fund_code", "fund_type").orderBy("level")
    extra_levels = (
        buyers.groupBy("fund_code", "fund_type", "level")
        .agg(F.expr("count(*) as taken"))
        .withColumn(
            "free",
            F.expr(f"shiftleft(bigint({top_n}), level)")
            - F.sum("taken").over(cumulative_window),
        )
        .filter(f"free < {top_n}")
        .selectExpr("fund_code", "fund_type", "level + 1 as level")
    )
    return union_tables([type_codes.withColumn("level", F.lit(0)), extra_levels])


def _candidate_counts(
    rankings: DataFrame, type_codes: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Count candidates per fund, grouping by full preference set so customers matching several types count once."""
    reach = (
        rankings.groupBy("fund_type", "taste")
        .agg(F.expr("count(*) as customers"))
        .join(type_codes, "fund_type")
        .select("fund_code", "taste", "customers")
        .distinct()
    )
    negated_buyer_counts = buyers.groupBy("fund_code").agg(
        F.expr("-count(distinct uid) as customers")
    )
    counts = union_tables([reach, negated_buyer_counts])
    return counts.groupBy("fund_code").agg(F.expr("sum(customers) as candidates"))
