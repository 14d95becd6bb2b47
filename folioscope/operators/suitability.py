"""Assign each customer a suitable fund type and detect holdings that exceed their risk tolerance."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions.text import concat_distinct_codes
from folioscope.sources.scans import snapshot_at

# Fund type codes: 100 equity, 101 equity-tilted, 102 balanced, 104 bond, 105 absolute return, 106 short-term bond,
# 108 passive index.
EQUITY_CLASS_TYPES = ("100", "101", "102", "108")
LOW_RISK_TYPES = ("104", "105", "106")
SAFEST_TYPE = "106"


@dataclass(frozen=True)
class SuitabilityRule:
    """Maps risk score thresholds to fund types for one investor segment.

    Attributes:
        applies: SQL predicate on `stock_position` and `beats_market` that selects the segment.
        rungs: Mapping from minimum risk score (inclusive) to fund type.
    """

    applies: str
    rungs: dict[int, str]


# Index funds are offered only to customers who hold stocks and underperform the market.
SUITABILITY_RULES = (
    SuitabilityRule(
        "stock_position >= 50 and not beats_market",
        {70: "100", 65: "108", 50: "101", 40: "102", 30: "104", 25: "105"},
    ),
    SuitabilityRule(
        "stock_position >= 50 and beats_market",
        {70: "100", 60: "101", 50: "102", 30: "104", 20: "105"},
    ),
    SuitabilityRule(
        "stock_position > 0 and stock_position < 50 and beats_market",
        {60: "100", 50: "101", 40: "102", 30: "104", 25: "105"},
    ),
    SuitabilityRule(
        "stock_position > 0 and stock_position < 50 and not beats_market",
        {70: "100", 60: "108", 50: "101", 40: "102", 20: "104", 10: "105"},
    ),
    SuitabilityRule(
        "stock_position = 0",
        {60: "100", 50: "101", 45: "102", 30: "104", 25: "105"},
    ),
)


def benchmark_return(index_returns: DataFrame, index_code: str, as_of: date) -> Column:
    """Build a scalar subquery for the index's one-year return at `as_of`; null if there is no quote for that date."""
    quotes = snapshot_at(index_returns, as_of).filter(
        (F.col("secucode") == index_code) & (F.col("tradedate") == as_of)
    )
    return quotes.agg(F.max("chg_1y")).scalar()


def suitable_fund_types(
    risk_scores: DataFrame,
    exposure: DataFrame,
    returns: DataFrame,
    benchmark: Column,
    rules: tuple[SuitabilityRule, ...] = SUITABILITY_RULES,
) -> DataFrame:
    """Return one suitable fund type per customer with a risk score and this week's exposure; null if no rule applies."""
    investors = (
        risk_scores.filter("score is not null")
        .join(exposure.select("uid", "stock_position"), "uid")
        .join(
            returns.select(
                "uid", (F.col("profit_ratio") >= benchmark).alias("beats_market")
            ),
            "uid",
            "left",
        )
    )
    fund_type = F.coalesce(
        *(
            F.when(F.expr(rule.applies), _fund_type_for_risk_score(rule))
            for rule in rules
        )
    )
    return investors.select(
        "uid", F.lit("suitable").alias("type"), fund_type.alias("cust_fundtype")
    )


def suitability_mismatch(
    suitable_types: DataFrame, held_types: DataFrame, risk_scores: DataFrame
) -> DataFrame:
    """Return customers who hold equity-class funds but whose suitable fund type is low-risk."""
    fund_type = F.col("cust_fundtype")
    low_risk = suitable_types.filter(fund_type.isin(*LOW_RISK_TYPES)).select(
        "uid", fund_type.alias("suitable_type")
    )
    equity_holdings = held_types.filter(fund_type.isin(*EQUITY_CLASS_TYPES))
    equity_holders = equity_holdings.groupBy("uid").agg(
        concat_distinct_codes(fund_type).alias("held_types")
    )
    return low_risk.join(equity_holders, "uid").join(
        risk_scores.select("uid", "score"), "uid"
    )


def _fund_type_for_risk_score(rule: SuitabilityRule) -> Column:
    thresholds = sorted(rule.rungs.items(), reverse=True)
    cases = [
        F.when(F.expr(f"score >= {min_score}"), fund_type)
        for min_score, fund_type in thresholds
    ]
    return F.coalesce(*cases, F.lit(SAFEST_TYPE))
