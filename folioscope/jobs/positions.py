"""Jobs for stock exposure and holding periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioscope.config import DEFAULTS, Settings
from folioscope.functions.dates import period_bounds
from folioscope.functions.numbers import cast_decimals_to_double
from folioscope.jobs.support import (
    BATCH_DATE,
    get_output_table,
    build_profile_plan,
    publish_snapshot,
)
from folioscope.operators import exposure
from folioscope.plans import incremental
from folioscope.sources.inputs import Source, open_inputs


def daily_exposure(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the stock exposure (share of assets held in stocks) for each account row."""
    return cast_decimals_to_double(
        build_profile_plan(spark, source, as_of, settings).daily_exposure
    )


def trading_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last trading day of each week."""
    return exposure.trading_weeks(open_inputs(spark, source).read("index_returns"))


def weekly_exposure(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each customer's weekly asset-weighted stock exposure, partitioned by the week's last trading day."""
    plan = build_profile_plan(spark, source, as_of, settings)
    table = get_output_table(spark, "weekly_exposure", settings)
    incremental.load_weekly_exposure(
        plan.assets, plan.trading_weeks, table, as_of, rebuild=True
    )
    _, week_end = period_bounds(as_of, "week")
    return cast_decimals_to_double(
        table.read().filter(f"init_date <= date '{week_end}'").drop("init_date")
    )


def weekly_exposure_incremental(
    spark: SparkSession,
    source: Source,
    batch_dates: Sequence[date] = (date(2020, 8, 26), date(2020, 9, 4), BATCH_DATE),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally load weekly exposure for each batch date, recomputing only weeks with new or late-arriving rows."""
    plan = build_profile_plan(spark, source, max(batch_dates), settings)
    table = get_output_table(spark, "weekly_exposure", settings)
    for batch_date in batch_dates:
        incremental.load_weekly_exposure(
            plan.assets, plan.trading_weeks, table, batch_date
        )
    return cast_decimals_to_double(table.read().drop("init_date"))


def holding_spells(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the holding periods (intervals with an unchanged position in a security) that ended in the past year."""
    return cast_decimals_to_double(
        build_profile_plan(spark, source, as_of, settings).holding_spells
    )


def holding_cycle(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each customer's mean holding period and classification as a short-, medium- or long-term holder."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "holding_cycle", plan.holding_cycle)


def holding_cycle_incremental(
    spark: SparkSession,
    source: Source,
    batch_dates: Sequence[date] = (date(2020, 9, 4), BATCH_DATE),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the holding cycle for each batch date, reading only months with new rows, and return the last snapshot."""
    stock_holdings_df = build_profile_plan(
        spark, source, max(batch_dates), settings
    ).stock_holdings
    table = get_output_table(spark, "holding_cycle", settings)
    for batch_date in batch_dates:
        incremental.load_holding_cycle(stock_holdings_df, table, batch_date)
    return cast_decimals_to_double(table.read_snapshot(batch_dates[-1]))
