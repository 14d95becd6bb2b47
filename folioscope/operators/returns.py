"""Profit, return and drawdown.

Rows are first summed per customer and day, with map-side partial aggregation. Downstream windows therefore process
at most one row per day of the year, regardless of how many sub-accounts and securities a customer has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.dates import ONE_YEAR, past_year_columns
from folioscope.functions.numbers import (
    as_decimal,
    to_cents,
    percent,
    scaled_ratio,
    overflow_safe_sum,
)
from folioscope.sources.scans import in_window, scan_window
from folioscope.sources.schemas import PNL_MEASURES

_POSITION, _MIDWAY, _DEBT = (
    f"coalesce({to_cents(name)}, 0)"
    for name in ("d_begin_position", "d_begin_midway_asset", "d_begin_debt")
)

# Each P&L row's contribution to the daily totals, in cents. Returns are measured on gross exposure, so `opening` adds
# the debt; `capital` is the customer's net equity.
_DAY_TERMS = {
    "opening": f"{_POSITION} + {_MIDWAY} + {_DEBT}",
    "capital": f"{_POSITION} + {_MIDWAY} - {_DEBT}",
    "inflow": f"coalesce({to_cents('d_asset_in')}, 0)",
    "outflow": f"coalesce({to_cents('d_asset_out')}, 0)",
    "profit": to_cents("d_profit"),
}

# Each `performance_history` task groups and sorts all of its exploded rows, at several hundred bytes per row.
_COPIES_PER_TASK = 500_000


def sum_pnl(pnl: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Sum the nine P&L measures per group, and compute `d_profit_rate` and any `extra_aggs`.

    The rate is the profit as a percentage of opening assets plus debt and inflow.
    """
    totals = pnl.groupBy(*keys).agg(
        *(
            F.expr(overflow_safe_sum(to_cents(name))).alias(name)
            for name in PNL_MEASURES
        ),
        *extra_aggs,
    )
    rate = percent(
        "d_profit",
        "d_begin_position + d_begin_midway_asset + d_begin_debt + d_asset_in",
        4,
    )
    amounts = {name: F.expr(as_decimal(name)) for name in PNL_MEASURES}
    return totals.withColumn("d_profit_rate", F.expr(rate)).withColumns(amounts)


def daily_pnl(pnl: DataFrame) -> DataFrame:
    """Aggregate P&L per customer, business day and load date (`init_date`). Late-arriving data gets separate rows."""
    totals = sum_pnl(pnl, ["uid", "occur_date", "etl_dt"])
    return totals.selectExpr(
        "uid as cust_no",
        "occur_date",
        *PNL_MEASURES,
        "d_profit_rate",
        "etl_dt as init_date",
    )


def as_pnl_rows(daily_totals: DataFrame) -> DataFrame:
    """Adapt the output of `daily_pnl` for use in place of the per-security P&L rows.

    It is already aggregated per day and load, so it can be repartitioned by customer up front, in a single shuffle.
    """
    return daily_totals.withColumnsRenamed(
        {"cust_no": "uid", "init_date": "etl_dt"}
    ).repartition("uid")


def pnl_days(pnl: DataFrame, as_of: date) -> DataFrame:
    """Sum the past year's amounts, in cents, per customer and business day across all loads."""
    return _sum_days(scan_window(pnl, as_of, ONE_YEAR), "uid", "occur_date")


def merge_pnl_days(partial_totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates from different loads, given in the format of `pnl_days`."""
    return partial_totals.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) as {name}") for name in _DAY_TERMS)
    )


def return_curve(days: DataFrame) -> DataFrame:
    """Compute the cumulative return, running peak and drawdown, in percent, for each row of `pnl_days`."""
    percentages = (
        f"{as_decimal(name, 4)} as {name}"
        for name in ("profit_ratio", "max_profit_rate", "falldown")
    )
    curve = _with_curve(days, ["uid"])
    return curve.selectExpr(
        "uid", "occur_date", f"{as_decimal('sum_profit')} as sum_profit", *percentages
    )


def performance(days: DataFrame, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """Compute the return (`profit_ratio`) and maximum drawdown (`max_retracement`) in one pass over `pnl_days`.

    The return depends on no window column, so Spark prunes the windows when only the return is selected.
    """
    totals = (
        _with_curve(days, keys)
        .groupBy(*keys)
        .agg(
            F.expr("sum(profit) as profit"),
            F.expr("min_by(opening, occur_date) + sum(inflow) as base"),
            F.expr("max(falldown) as falldown"),
        )
    )
    return totals.selectExpr(
        *keys,
        f"{percent('profit', 'base', 4)} as profit_ratio",
        f"{as_decimal('falldown', 4)} as max_retracement",
    )


def period_return(metrics: DataFrame, as_of: date) -> DataFrame:
    """Select the past year's profit as a percentage of opening assets plus inflows. Outflows are ignored."""
    return metrics.select("uid", *past_year_columns(as_of), "profit_ratio")


def max_drawdown(metrics: DataFrame, as_of: date) -> DataFrame:
    """Select the past year's maximum drawdown. The running peak starts at the first day's return, not at 0."""
    return metrics.select("uid", *past_year_columns(as_of), "max_retracement")


def performance_history(
    pnl: DataFrame, batch_dates: Sequence[date], copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Compute point-in-time `performance` for each batch date (`init_date`) from one scan of the amounts.

    Daily rows are exploded by batch date only after the last shuffle. Spark would size its partitions without that
    fan-out, so the rows are counted eagerly: more rows or dates produce more tasks rather than larger ones.
    """
    dates = sorted(set(batch_dates))
    first_day = ONE_YEAR.start(min(dates))
    last_day = max(dates)
    in_range = scan_window(pnl, last_day).filter(
        f"occur_date >= date '{first_day}' and etl_dt >= date '{first_day}'"
    )
    max_copies = in_range.count() * len(dates)
    num_partitions = max(
        -(-max_copies // copies_per_task),
        int(pnl.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    load_totals = _sum_days(in_range, "uid", "occur_date", "etl_dt").repartition(
        num_partitions, "uid"
    )
    matching_dates = F.array(*(F.when(in_window(day, ONE_YEAR), day) for day in dates))
    exploded = load_totals.withColumn("init_date", F.explode(matching_dates)).filter(
        "init_date is not null"
    )
    days = merge_pnl_days(exploded, "uid", "init_date", "occur_date")
    return performance(days, ["uid", "init_date"]).select(
        "init_date", "uid", "profit_ratio", "max_retracement"
    )


def drawdown_alerts(days: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return the first day on which each customer's drawdown reaches each threshold."""
    return (
        return_curve(days)
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .filter("falldown >= threshold")
        .groupBy("uid", "threshold")
        .agg(
            F.min("occur_date").alias("occur_date"),
            F.min_by("falldown", "occur_date").alias("falldown"),
        )
    )


def _sum_days(pnl: DataFrame, *keys: str) -> DataFrame:
    return pnl.groupBy(*keys).agg(
        *(
            F.expr(overflow_safe_sum(term)).alias(name)
            for name, term in _DAY_TERMS.items()
        )
    )


def _with_curve(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the return curve columns as scaled integers: profit in cents and ratios in millionths."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("occur_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    base = F.first("opening").over(window) + F.sum("inflow").over(window)
    return (
        days.withColumns({"sum_profit": F.sum("profit").over(window), "base": base})
        .withColumn("profit_ratio", F.expr(scaled_ratio("sum_profit", "base", 6)))
        .withColumn("max_profit_rate", F.max("profit_ratio").over(window))
        .withColumn(
            "falldown",
            F.expr(
                scaled_ratio(
                    "max_profit_rate - profit_ratio", "1000000 + max_profit_rate", 6
                )
            ),
        )
    )
