"""Jobs that compute fund purchase propensity scores, their input features and their monitoring metrics."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from folioscope.config import DEFAULTS, Settings
from folioscope.functions.dates import ONE_YEAR, Lookback
from folioscope.functions.numbers import cast_decimals_to_double
from folioscope.jobs.support import (
    BATCH_DATE,
    FOUR_WEEKS,
    build_profile_plan,
    publish_snapshot,
)
from folioscope.operators import activity, estimates, monitoring
from folioscope.operators.scorecard import NEW_FUND_CARD, score_reasons
from folioscope.plans.threads import map_concurrently
from folioscope.sources.inputs import Source
from folioscope.sources.workspace import materialize

TRADE_WINDOWS = {
    "14D": Lookback(days=14),
    "3M": Lookback(months=3),
    "1Y": ONE_YEAR,
    "ALL": None,
}


def eligible_audience(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return customers eligible for fund offers: funded individuals of sufficient grade who invest or are new."""
    return cast_decimals_to_double(
        build_profile_plan(spark, source, as_of, settings).eligible_audience
    )


def lookback_window_scan(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    windows: Mapping[str, Lookback | None] = TRADE_WINDOWS,
) -> DataFrame:
    """Return each customer's fund trades by named lookback window, as of the batch date. None means all history."""
    trades = build_profile_plan(spark, source, as_of, settings).fund_trades
    return cast_decimals_to_double(activity.trades_by_window(trades, as_of, windows))


def purchase_activity(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the count and amount of recent purchases for customers who have ever bought an existing fund."""
    return cast_decimals_to_double(
        build_profile_plan(spark, source, as_of, settings).purchase_activity
    )


def subscription_only_buyers(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return customers who subscribe to funds at launch but have never bought an existing fund."""
    return activity.subscription_only_buyers(
        build_profile_plan(spark, source, as_of, settings).fund_trades, as_of
    )


def recent_redeemers(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return customers who redeemed a fund in the past two weeks."""
    return build_profile_plan(spark, source, as_of, settings).recent_redeemers


def net_assets(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's net assets on the batch date."""
    return cast_decimals_to_double(
        build_profile_plan(spark, source, as_of, settings).net_assets
    )


def approx_asset_quantiles(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Return approximate daily quantiles of customer net assets, to set and monitor the scorecard's wealth bands."""
    return estimates.asset_quantiles(
        build_profile_plan(spark, source, as_of, settings).assets, as_of, percents
    )


def bank_inflow(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's inbound bank transfer amount for the past week."""
    return cast_decimals_to_double(
        build_profile_plan(spark, source, as_of, settings).bank_inflow
    )


def click_activity(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's fund page views for the past week."""
    return cast_decimals_to_double(
        build_profile_plan(spark, source, as_of, settings).click_activity
    )


def propensity_features(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one wide feature row per eligible customer, with an indicator for each feature that may be missing."""
    return cast_decimals_to_double(
        build_profile_plan(spark, source, as_of, settings).propensity_features
    )


def new_fund_propensity(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each eligible customer's new-fund score, with the points for its 15 factors."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "new_fund_propensity", plan.new_fund_propensity)


def existing_fund_propensity(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each eligible customer's existing-fund score, with the points for its 15 factors."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(
        plan, "existing_fund_propensity", plan.existing_fund_propensity
    )


def new_fund_propensity_legacy(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the legacy 12-factor new-fund score for all funded, active individuals."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(
        plan, "new_fund_propensity_legacy", plan.new_fund_propensity_legacy
    )


def existing_fund_propensity_legacy(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the legacy 13-factor existing-fund score, which does not filter on risk grade."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(
        plan, "existing_fund_propensity_legacy", plan.existing_fund_propensity_legacy
    )


def propensity_backtest(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    period: timedelta = FOUR_WEEKS,
) -> DataFrame:
    """Backtest the new-fund scores from one `period` ago against subsequent subscriptions, by score band."""
    historical_plan = build_profile_plan(spark, source, as_of - period, settings)
    return monitoring.propensity_backtest(
        historical_plan.scores_with_outcome(through=as_of)
    )


def scorecard_drift(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    period: timedelta = FOUR_WEEKS,
) -> DataFrame:
    """Measure drift in the distribution of each new-fund factor's points over the past `period`."""
    plans = [
        build_profile_plan(spark, source, day, settings)
        for day in (as_of - period, as_of)
    ]
    baseline, current = map_concurrently(
        spark, lambda plan: materialize(plan.new_fund_propensity), plans
    )
    return monitoring.scorecard_drift(baseline, current, list(NEW_FUND_CARD.factors))


def scorecard_information_value(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    period: timedelta = FOUR_WEEKS,
) -> DataFrame:
    """Compute the information value of each new-fund factor from one `period` ago for subsequent subscriptions."""
    historical_plan = build_profile_plan(spark, source, as_of - period, settings)
    return monitoring.information_value(
        historical_plan.scores_with_outcome(through=as_of), list(NEW_FUND_CARD.factors)
    )


def propensity_reasons(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    count: int = 3,
) -> DataFrame:
    """Return reason codes for advisers: the factors that most raise each push-flagged customer's new-fund score."""
    scores = materialize(
        build_profile_plan(spark, source, as_of, settings).new_fund_propensity
    )
    return cast_decimals_to_double(
        score_reasons(scores, NEW_FUND_CARD, settings.push_threshold, count)
    )
