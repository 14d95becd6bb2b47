"""Daily and weekly stock exposure as a share of each customer's assets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.dates import week_start
from folioscope.functions.numbers import (
    as_decimal,
    to_cents,
    percent,
    scaled_ratio,
    overflow_safe_sum,
)
from folioscope.sources.scans import scan_window
from folioscope.sources.schemas import STOCK_VALUES


def daily_exposure(assets: DataFrame, as_of: date) -> DataFrame:
    """Compute stock value, total assets and percentage stock exposure for every account row known on `as_of`."""
    asset_values = scan_window(assets, as_of).selectExpr(
        "uid",
        "occur_date",
        f"{' + '.join(STOCK_VALUES)} as stk_mv",
        "asset_jz + asset_rz as asset",
    )
    return asset_values.withColumn(
        "stk_position", F.expr(percent(to_cents("stk_mv"), to_cents("asset"), 2))
    )


def trading_weeks(index_returns: DataFrame) -> DataFrame:
    """Return the first and last trading day of each week. A trading day is any day with an index quote."""
    return (
        index_returns.filter("tradedate is not null")
        .groupBy(week_start("tradedate").alias("week_start"))
        .agg(
            F.min("tradedate").alias("start_time"), F.max("tradedate").alias("end_time")
        )
    )


def weekly_exposure(daily_positions: DataFrame, weeks: DataFrame) -> DataFrame:
    """Compute the asset-weighted mean, minimum and maximum daily exposure per customer and trading week."""
    weekly_positions = daily_positions.groupBy(
        "uid", week_start("occur_date").alias("week_start")
    ).agg(
        F.expr("sum(asset * stk_position) * 10000 as weighted"),
        F.expr(overflow_safe_sum(to_cents("asset"))).alias("weight"),
        F.expr("max(stk_position) as max_stk_position"),
        F.expr("min(stk_position) as min_stk_position"),
    )
    # The calendar is safe to broadcast: three dates per week and at most 53 weeks per year.
    return weekly_positions.join(F.broadcast(weeks), "week_start").selectExpr(
        "uid",
        "start_time",
        "end_time",
        "'1W' as type",
        f"{as_decimal(scaled_ratio('weighted', 'weight', 2), 4)} as stock_position",
        "max_stk_position",
        "min_stk_position",
    )
