"""Jobs for fund purchases, fund holdings and fund type suitability."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from folioscope.config import DEFAULTS, Settings
from folioscope.functions.numbers import cast_decimals_to_double
from folioscope.jobs.support import BATCH_DATE, build_profile_plan, publish_snapshot
from folioscope.operators import baskets, funds, suitability
from folioscope.sources.inputs import Source


def latest_purchases(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the most recently loaded purchase per customer and fund, over the full purchase history."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "latest_purchases", plan.latest_purchases)


def purchased_fund_types(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the type codes of all funds that each customer has purchased."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "purchased_fund_types", plan.purchased_fund_types)


def held_fund_types(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the fund types that each customer holds, based on the holdings loaded on the batch date."""
    return cast_decimals_to_double(
        build_profile_plan(spark, source, as_of, settings).held_fund_types
    )


def suitable_fund_types(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each investor's suitable fund type, based on stock exposure, benchmark-relative return and risk score."""
    plan = build_profile_plan(spark, source, as_of, settings)
    plan.share("performance", "customer_segments")
    return cast_decimals_to_double(plan.suitable_fund_types)


def preferred_fund_types(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the fund types that each customer holds or is suited to."""
    plan = build_profile_plan(spark, source, as_of, settings)
    plan.share("performance", "customer_segments")
    return publish_snapshot(plan, "preferred_fund_types", plan.preferred_fund_types)


def fund_type_index(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the index of each fund type in the profile vectors."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "fund_type_index", plan.fund_type_index)


def fund_type_vectors(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's purchased and preferred fund types, serialized as strings."""
    plan = build_profile_plan(spark, source, as_of, settings)
    plan.share("performance", "customer_segments", "fund_type_index")
    return cast_decimals_to_double(plan.fund_type_vectors)


def suitability_mismatch(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find customers who hold equity-class funds but are only suited to a low-risk fund type."""
    plan = build_profile_plan(spark, source, as_of, settings)
    plan.share("performance", "customer_segments")
    mismatch_df = suitability.suitability_mismatch(
        plan.suitable_fund_types, plan.held_fund_types, plan.risk_tolerance
    )
    return cast_decimals_to_double(mismatch_df)


def click_purchase_conversion(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    within_days: int = 7,
) -> DataFrame:
    """Count, per fund, the customers who purchased it within `within_days` days of viewing its page."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return funds.click_purchase_conversion(
        plan.clicks, plan.fund_trades, as_of, within_days
    )


def fund_purchase_baskets(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    min_customers: int = 3,
    min_share: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Find all frequent itemsets in customers' fund purchases, for cross-selling."""
    purchases_df = build_profile_plan(spark, source, as_of, settings).latest_purchases
    return baskets.find_frequent_itemsets(purchases_df, min_customers, min_share)


def fund_net_flows(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return weekly inflows and outflows per fund, to measure the impact of a campaign or sell-off."""
    trades_df = build_profile_plan(spark, source, as_of, settings).fund_trades
    return cast_decimals_to_double(funds.weekly_net_flows(trades_df, as_of))
