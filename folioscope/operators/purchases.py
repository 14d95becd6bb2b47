"""Customer fund purchases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.config import BUY_CODES
from folioscope.sources.scans import scan_window


def buys(fund_trades: DataFrame) -> DataFrame:
    """Return subscriptions and purchases that have a business date, excluding trial amounts of 1 or less."""
    return fund_trades.filter(F.col("business_code").isin(*BUY_CODES)).filter(
        "app_amt > 1 and occur_date is not null"
    )


def last_loaded_purchases(fund_trades: DataFrame) -> DataFrame:
    """Return the last loaded purchase per customer and fund, breaking ties by latest date, then largest amount.

    Deduplicating with a `max` aggregate allows map-side aggregation and also works on streaming DataFrames.
    """
    return (
        buys(fund_trades)
        .groupBy("uid", "fund_code")
        .agg(F.expr("max(struct(etl_dt, occur_date, app_amt, cfm_amt)) as buy"))
        .selectExpr(
            "uid",
            "fund_code",
            "buy.app_amt",
            "buy.cfm_amt",
            "buy.occur_date",
            "buy.etl_dt",
        )
    )


def latest_purchases(fund_trades: DataFrame, as_of: date) -> DataFrame:
    """Return the last loaded purchase per customer and fund as of the given date."""
    return last_loaded_purchases(scan_window(fund_trades, as_of)).drop("etl_dt")
