"""Jobs for customers' fund, stock and tag affinities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioscope.config import DEFAULTS, Settings
from folioscope.jobs.support import BATCH_DATE, build_profile_plan, publish_snapshot
from folioscope.operators import affinity, estimates
from folioscope.sources.inputs import Source


def fund_affinity(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each recently held fund's weight in the customer's fund portfolio."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "fund_affinity", plan.fund_affinity)


def fund_affinity_boosted(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the legacy fund affinity, in which a sold fund's score decays over 100 days."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "fund_affinity_boosted", plan.fund_affinity_boosted)


def stock_affinity(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a score for each recently held stock, which increases with its share of assets and decays after a sale."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "stock_affinity", plan.stock_affinity)


def stock_affinity_portfolio(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the legacy stock affinity, based on each stock's weight in the customer's stock portfolio."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(
        plan, "stock_affinity_portfolio", plan.stock_affinity_portfolio
    )


def tag_affinity(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each customer's affinity for every tag on their funds and stocks, excluding `settings.stop_tags`."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "tag_affinity", plan.tag_affinity)


def tag_affinity_legacy(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the tag affinities derived from the legacy affinities, excluding `settings.legacy_stop_tags`."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "tag_affinity_legacy", plan.tag_affinity_legacy)


def tag_index(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the index of each instrument tag in the profile's tag vector."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "tag_index", plan.tag_index)


def tag_vectors(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's tag affinities as a sparse vector serialized to a string."""
    return build_profile_plan(spark, source, as_of, settings).tag_vectors


def top_tags_per_customer(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    count: int = 10,
) -> DataFrame:
    """Return each customer's top `count` tags by affinity, for display and targeting."""
    return affinity.top_tags(
        build_profile_plan(spark, source, as_of, settings).tag_affinity, count
    )


def approx_tag_reach(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the distinct customer count per tag, for campaign audience sizing."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return estimates.tag_reach(
        plan.stock_holdings, plan.fund_holdings, plan.tags, as_of
    )
