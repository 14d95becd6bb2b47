"""Customer affinity scores for funds, stocks and their tags.

Holdings are first aggregated to one row per customer and instrument. This bounds each customer's row count by the
number of instruments, so partitioning by customer does not risk severe skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.config import STOCK_TYPES
from folioscope.functions.dates import SAME_DAY, Lookback
from folioscope.functions.text import tag_key
from folioscope.operators.combine import broadcast_if_small, union_tables
from folioscope.sources.scans import in_window, scan_window

# Affinity decays linearly to zero over this period after an instrument was last held.
DECAY_PERIOD = Lookback(days=100)

_RECENCY_WEIGHT = f"(1 - age / {DECAY_PERIOD.days})"
_SHARE = "if(total = 0, 0, double(value) / double(total))"
_PLAIN_SCORE = f"{_SHARE} * {_RECENCY_WEIGHT} as score"
_BOOSTED_SCORE = f"3 * (1 + {_SHARE}) * {_RECENCY_WEIGHT} as score"


def fund_affinity(fund_holdings: DataFrame, as_of: date) -> DataFrame:
    """Score each recently held fund by its share of the customer's fund portfolio. A sold fund scores 0."""
    return _fund_portfolios(fund_holdings, as_of).selectExpr(
        "uid", "fund_code", _PLAIN_SCORE
    )


def fund_affinity_boosted(fund_holdings: DataFrame, as_of: date) -> DataFrame:
    """Compute the legacy fund affinity, in which a sold fund keeps a time-decayed score."""
    return _fund_portfolios(fund_holdings, as_of).selectExpr(
        "uid", "fund_code", _BOOSTED_SCORE
    )


def stock_affinity(
    stock_holdings: DataFrame, assets: DataFrame, as_of: date
) -> DataFrame:
    """Score recently held stocks with time decay, boosted by share of total assets. Unknown assets give a null score."""
    is_held = F.col("sec_type").isin(*STOCK_TYPES) & (
        F.col("occur_date") > DECAY_PERIOD.start(as_of)
    )
    total_assets = (
        scan_window(assets, as_of, SAME_DAY)
        .groupBy("uid")
        .agg(F.expr("sum(coalesce(asset_jz, 0) + coalesce(asset_rz, 0)) as total"))
    )
    positions = _positions(stock_holdings, "sec_code", is_held, as_of)
    return positions.join(total_assets, "uid", "left").selectExpr(
        "uid", "sec_code as stock_code", _BOOSTED_SCORE
    )


def stock_affinity_portfolio(stock_holdings: DataFrame, as_of: date) -> DataFrame:
    """Compute the legacy stock affinity, which uses share of the customer's stock portfolio instead of total assets."""
    positions = _positions(
        stock_holdings, "sec_code", F.col("sec_type").isin(*STOCK_TYPES), as_of
    )
    return _with_portfolio_total(positions).selectExpr(
        "uid", "sec_code as stock_code", _BOOSTED_SCORE
    )


def combine_instrument_affinities(
    fund_scores: DataFrame, stock_scores: DataFrame
) -> DataFrame:
    """Union fund and stock affinities. A fund and a stock may share a code, so `species_type` is part of the key."""
    funds = fund_scores.selectExpr(
        "uid", "'fund' as species_type", "fund_code as code", "score"
    )
    stocks = stock_scores.selectExpr(
        "uid", "'stock' as species_type", "stock_code as code", "score"
    )
    return union_tables([funds, stocks])


def tag_affinity(
    affinities: DataFrame, tags: DataFrame, stop_tags: Sequence[str]
) -> DataFrame:
    """Sum affinity times tag weight per customer and tag. `tag_type` holds the tag's full key.

    `stop_tags` applies to stocks only. Affinities are repartitioned by customer before the tag join fans them out, so
    if the tags are small enough to broadcast, the much larger join output is aggregated without another shuffle.
    """
    is_informative = F.col("tag_value").isNotNull() & ~F.col("tag_value").isin(
        list(stop_tags)
    )
    weights = (
        tags.filter((F.col("species_type") == "fund") | is_informative)
        .groupBy(
            "species_type",
            "code",
            tag_key("tag_value", "tag_type").alias("tag_type"),
            "tag_value",
        )
        .agg(F.expr("double(sum(weight)) as weight"))
    )
    return (
        affinities.repartition("uid")
        .join(broadcast_if_small(weights), ["species_type", "code"])
        .groupBy("uid", "tag_type", "tag_value")
        .agg(F.expr("coalesce(sum(score * weight), 0) as score"))
    )


def top_tags(tag_scores: DataFrame, k: int) -> DataFrame:
    """Return each customer's top `k` tags by score, with their total tag count (`set_size`).

    Scores are compared at 8 decimal places so that summation order cannot affect ties.
    """
    customer_window = Window.partitionBy("uid")
    rank_window = customer_window.orderBy(
        F.round("score", 8).desc(), F.desc("tag_type"), F.desc("tag_value")
    )
    return tag_scores.select(
        "uid",
        F.row_number().over(rank_window).alias("rank_no"),
        "tag_type",
        "tag_value",
        "score",
        F.count("*").over(customer_window).alias("set_size"),
    ).filter(f"rank_no <= {k}")


def _positions(
    holdings: DataFrame, code_col: str, is_held: Column, as_of: date
) -> DataFrame:
    """Return days since last held (`age`) and the batch date's `value` per customer and instrument."""
    age = F.datediff(F.lit(as_of), F.max(F.when(is_held, F.col("occur_date"))))
    value = F.coalesce(
        F.sum(F.when(in_window(as_of, SAME_DAY), F.col("stock_asset"))), F.lit(0)
    )
    return (
        scan_window(holdings, as_of, DECAY_PERIOD)
        .filter(f"{code_col} is not null")
        .groupBy("uid", code_col)
        .agg(age.alias("age"), value.alias("value"))
        .filter("age is not null")
    )


def _with_portfolio_total(positions: DataFrame) -> DataFrame:
    return positions.withColumn("total", F.expr("sum(value) over (partition by uid)"))


def _fund_portfolios(fund_holdings: DataFrame, as_of: date) -> DataFrame:
    return _with_portfolio_total(
        _positions(fund_holdings, "fund_code", F.lit(True), as_of)
    )
