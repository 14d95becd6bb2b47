"""Jobs that match customers with funds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioscope.config import DEFAULTS, Settings
from folioscope.jobs.support import BATCH_DATE, build_profile_plan, publish_snapshot
from folioscope.operators import affinity, featured, personal, spreading
from folioscope.sources.inputs import Source


def featured_fund_targets(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    count: int = 100,
) -> DataFrame:
    """Write, for each fund with a known type, the top customers who prefer that type and have not bought the fund."""
    plan = build_profile_plan(spark, source, as_of, settings)
    plan.share("performance", "customer_segments", "current_exposure")
    plan.share("pushed_customers", "preferred_fund_types")
    targets_df = featured.featured_fund_targets(
        plan.pushed_customers,
        plan.preferred_fund_types,
        plan.fund_type_codes,
        plan.latest_purchases,
        count,
    )
    return publish_snapshot(plan, "featured_fund_targets", targets_df)


def personal_fund_ranking(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    count: int = 5,
) -> DataFrame:
    """Write the funds that best match each customer's tag affinities, excluding funds they already purchased."""
    plan = build_profile_plan(spark, source, as_of, settings)
    ranking_df = personal.personal_fund_ranking(
        plan.tag_entries,
        plan.offered_fund_tags,
        plan.tag_index,
        plan.latest_purchases,
        count,
    )
    return publish_snapshot(plan, "personal_fund_ranking", ranking_df)


def subscriber_lookalike_spread(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    steps: int = 10,
) -> DataFrame:
    """Expand a launch audience by propagating interest from recent subscribers to holders of the same instruments."""
    plan = build_profile_plan(spark, source, as_of, settings)
    edges_df = affinity.combine_instrument_affinities(
        plan.fund_affinity, plan.stock_affinity_portfolio
    )
    subscribers_df = plan.purchase_activity.filter("times_120 is not null")
    return spreading.propagate_interest(
        edges_df, subscribers_df, steps
    ).withColumnRenamed("is_seed", "is_subscriber")
