"""Holding period metrics for customers' securities."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.dates import ONE_YEAR, past_year_columns
from folioscope.functions.numbers import to_cents, ratio, overflow_safe_sum
from folioscope.sources.scans import scan_window

SHORT_TERM_DAYS = 90
LONG_TERM_DAYS = 270


def holding_spells(stock_holdings: DataFrame, as_of: date) -> DataFrame:
    """Return the holding spells (periods with an unchanged position) that ended during the past year."""
    return compute_holding_spells(
        _daily_positions(scan_window(stock_holdings, as_of)), as_of
    )


def compute_holding_spells(positions: DataFrame, as_of: date) -> DataFrame:
    """Compute the past year's holding spells from daily positions or their `monthly_turning_points`.

    A spell ends when there is no next snapshot or the next one has a different balance, regardless of the date gap.
    It starts at the earliest snapshot with the same balance and cost, even if the balance changed in between.
    """
    return (
        _turning_points(positions, "uid, sec_code")
        .filter("balance is not null and cost is not null")
        .withColumnRenamed("occur_date", "edate")
        .withColumn(
            "bdate",
            F.expr("min(edate) over (partition by uid, sec_code, balance, cost)"),
        )
        .filter(
            f"ends and edate >= date '{ONE_YEAR.start(as_of)}' and edate < date '{as_of}' and bdate < edate"
        )
        .selectExpr(
            "uid", "sec_code", "bdate", "edate", "datediff(edate, bdate) as holdday"
        )
    )


def monthly_turning_points(stock_holdings: DataFrame) -> DataFrame:
    """Return the daily positions that may start or end a spell within each month. `init_date` is the month start."""
    positions = _daily_positions(stock_holdings).withColumn(
        "init_date", F.trunc("occur_date", "month")
    )
    return _turning_points(positions, "uid, sec_code, init_date").select(
        positions.columns
    )


def holding_cycle(spells: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's mean spell length and classify it as short (0), medium (1) or long term (2)."""
    totals = spells.groupBy("uid").agg(
        F.expr("sum(holdday) as days"), F.expr("count(*) as spells")
    )
    term_class = f"if(days <= {SHORT_TERM_DAYS} * spells, 0, if(days < {LONG_TERM_DAYS} * spells, 1, 2))"
    return totals.select(
        "uid",
        *past_year_columns(as_of),
        F.expr(ratio("days", "spells", 2)).alias("holdday_avg"),
        F.expr(term_class).alias("hold_stock"),
    )


def _daily_positions(stock_holdings: DataFrame) -> DataFrame:
    """Sum balance and cost across sub-accounts, in hundredths, so each position's window has one row per day."""
    balance, cost = (
        F.expr(overflow_safe_sum(to_cents(name)))
        for name in ("stock_balance", "cost_amount")
    )
    return (
        stock_holdings.filter("sec_code is not null")
        .groupBy("uid", "sec_code", "occur_date")
        .agg(balance.alias("balance"), cost.alias("cost"))
    )


def _turning_points(positions: DataFrame, partition_by: str) -> DataFrame:
    """Keep only snapshots that start or end a spell. Most match both adjacent snapshots and are dropped."""
    over_clause = f"over (partition by {partition_by} order by occur_date)"
    return positions.selectExpr(
        "*",
        f"(lag(balance) {over_clause} = balance and lag(cost) {over_clause} = cost) is not true as begins",
        f"(lead(balance) {over_clause} = balance) is not true as ends",
    ).filter("begins or ends")
