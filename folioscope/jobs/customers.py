"""Jobs for the customer master, segments and risk tolerance."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from folioscope.config import DEFAULTS, Settings
from folioscope.functions.numbers import cast_decimals_to_double
from folioscope.jobs.support import (
    BATCH_DATE,
    get_output_table,
    build_profile_plan,
    publish_snapshot,
)
from folioscope.operators import estimates, monitoring, segments
from folioscope.sources.inputs import Source, open_inputs


def customer_master(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned and typed row per customer."""
    return cast_decimals_to_double(
        segments.customer_master(open_inputs(spark, source).read("customer_info"))
    )


def stock_activity(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the list of customers who held any security during the past year."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "stock_activity", plan.stock_activity)


def snapshot_rewrite(
    spark: SparkSession,
    source: Source,
    fill: Sequence[date] = (date(2020, 8, 28), date(2020, 9, 4), BATCH_DATE),
    withdraw: Sequence[date] = (date(2020, 9, 4),),
    redo: Sequence[date] = (BATCH_DATE,),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rewrite individual date partitions of the stock activity table, and return the full table.

    Backfills the `fill` dates, clears the `withdraw` dates and reprocesses the `redo` dates, in that order.
    """
    table = get_output_table(spark, "stock_activity", settings)

    def write_snapshots(batch_dates: Sequence[date]) -> None:
        for batch_date in batch_dates:
            table.write_snapshot(
                build_profile_plan(spark, source, batch_date, settings).stock_activity,
                batch_date,
            )

    write_snapshots(fill)
    for date_to_clear in withdraw:
        table.clear_snapshot(date_to_clear)
    write_snapshots(redo)
    return table.read().select("init_date", "uid", "has_trade")


def customer_segments(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each customer's segment flags: current or lapsed fund user, stock user and new user."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "customer_segments", plan.customer_segments)


def customer_segments_by_trade(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the legacy segments, which classify anyone who has ever traded a fund as a fund user."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(
        plan, "customer_segments_by_trade", plan.customer_segments_by_trade
    )


def segment_migration(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    period: timedelta = timedelta(weeks=4),
) -> DataFrame:
    """Count customer transitions between each pair of segments over the past `period`."""
    previous_plan, current_plan = (
        build_profile_plan(spark, source, day, settings)
        for day in (as_of - period, as_of)
    )
    return monitoring.segment_migration(
        previous_plan.customer_segments, current_plan.customer_segments
    )


def risk_tolerance(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each investor's risk score, weighting drawdown percentile and declared risk grade equally."""
    plan = build_profile_plan(spark, source, as_of, settings)
    plan.share("investor_drawdowns")
    return publish_snapshot(plan, "risk_tolerance", plan.risk_tolerance)


def risk_tolerance_labelled(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the legacy risk score, which takes the declared risk grade from the older label system."""
    plan = build_profile_plan(spark, source, as_of, settings)
    plan.share("investor_drawdowns")
    return publish_snapshot(
        plan, "risk_tolerance_labelled", plan.risk_tolerance_labelled
    )


def approx_risk_percentile(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each investor's drawdown percentile to within one point, using a sketch to avoid a global sort."""
    drawdowns_df = build_profile_plan(spark, source, as_of, settings).investor_drawdowns
    return cast_decimals_to_double(
        estimates.approx_percentiles(drawdowns_df, "max_retracement")
    )
