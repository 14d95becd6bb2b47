"""Jobs that compute P&L, returns and drawdown."""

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
from folioscope.operators import money_weighted, returns
from folioscope.plans import incremental
from folioscope.sources.inputs import Source

LAST_QUARTER = tuple(BATCH_DATE - timedelta(weeks=weeks) for weeks in range(13))


def daily_pnl(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate per-security P&L by customer and day, add the daily return, and write it partitioned by load date."""
    plan = build_profile_plan(spark, source, as_of, settings)
    table = get_output_table(spark, "daily_pnl", settings)
    table.write_partitions(plan.daily_pnl)
    return cast_decimals_to_double(table.read().filter(f"init_date <= date '{as_of}'"))


def daily_pnl_incremental(
    spark: SparkSession,
    source: Source,
    batch_dates: Sequence[date] = (
        date(2020, 8, 14),
        date(2020, 9, 4),
        BATCH_DATE,
        BATCH_DATE,
    ),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally load the daily P&L table for each batch date in order, resuming from its latest load date."""
    pnl = build_profile_plan(spark, source, max(batch_dates), settings).pnl
    table = get_output_table(spark, "daily_pnl", settings)
    for batch_date in batch_dates:
        incremental.load_daily_pnl(pnl, table, batch_date)
    return cast_decimals_to_double(table.read())


def daily_pnl_restatement(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    first_load: date | None = None,
) -> DataFrame:
    """Repair a duplicate load: bring the daily P&L table up to date, then reprocess the loads since `first_load`.

    Identical rows in those loads are deduplicated. `first_load` defaults to the first day of the batch date's month.
    """
    plan = build_profile_plan(spark, source, as_of, settings)
    table = get_output_table(spark, "daily_pnl", settings)
    incremental.load_daily_pnl(plan.pnl, table, as_of)
    incremental.restate_daily_pnl(
        plan.inputs.read("security_pnl"),
        table,
        first_load or as_of.replace(day=1),
        as_of,
    )
    return cast_decimals_to_double(table.read())


def period_return(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each customer's return over the past year, relative to opening assets plus inflows."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "period_return", plan.period_return)


def return_curve(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute cumulative return, running peak and drawdown per customer and business day over the past year."""
    return cast_decimals_to_double(
        returns.return_curve(
            build_profile_plan(spark, source, as_of, settings).pnl_days
        )
    )


def max_drawdown(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each customer's maximum drawdown in cumulative return over the past year."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return publish_snapshot(plan, "max_drawdown", plan.max_drawdown)


def drawdown_backfill(
    spark: SparkSession,
    source: Source,
    batch_dates: Sequence[date] = LAST_QUARTER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill return and drawdown for multiple batch dates at once, using only the data loaded by each date."""
    history = returns.performance_history(
        build_profile_plan(spark, source, max(batch_dates), settings).pnl, batch_dates
    )
    table = get_output_table(spark, "performance_history", settings)
    table.write_partitions(history, replacing=batch_dates)
    return cast_decimals_to_double(table.read_partitions(*set(batch_dates)))


def money_weighted_return(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each customer's money-weighted return over the past year, accounting for cash flow timing."""
    pnl_days = build_profile_plan(spark, source, as_of, settings).pnl_days
    return cast_decimals_to_double(money_weighted.money_weighted_return(pnl_days))
