"""Customer activity features: recent trades, transfers, page views and investable assets."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.config import (
    FUND_PAGE,
    INBOUND_TRANSFER,
    PURCHASE_CODE,
    REDEMPTION_CODES,
    SUBSCRIPTION_CODE,
    TRANSFER_SUCCEEDED,
)
from folioscope.functions.dates import SAME_DAY, Lookback
from folioscope.sources.scans import in_window, scan_window

PURCHASE_PERIOD = Lookback(months=3)
REDEMPTION_PERIOD = Lookback(days=14)
INFLOW_PERIOD = Lookback(days=7)
CLICK_PERIOD = Lookback(days=7)


def is_qualifying_purchase(*business_codes: str) -> Column:
    """Match trades with one of `business_codes`, excluding trial purchases with an amount of 10 or less."""
    return F.col("business_code").isin(*business_codes) & F.expr("app_amt > 10")


def trade_activity(fund_trades: DataFrame, as_of: date) -> DataFrame:
    """Compute all per-customer trade features in a single scan to avoid rereading the trades for each feature."""
    is_recent = in_window(as_of, PURCHASE_PERIOD)
    purchase_filters = {
        code: is_qualifying_purchase(code)
        for code in (SUBSCRIPTION_CODE, PURCHASE_CODE)
    }
    is_recent_redemption = F.col("business_code").isin(*REDEMPTION_CODES) & in_window(
        as_of, REDEMPTION_PERIOD
    )
    recent_totals = {}
    for code, is_purchase in purchase_filters.items():
        recent_totals[f"times_{code}"] = F.sum(F.when(is_purchase & is_recent, 1))
        recent_totals[f"sumamt_{code}"] = F.sum(
            F.when(is_purchase & is_recent, F.col("app_amt"))
        )
    trade_stats = (
        scan_window(fund_trades, as_of)
        .groupBy("uid")
        .agg(
            F.count_if(purchase_filters[PURCHASE_CODE]).alias("stimes"),
            F.count_if(purchase_filters[SUBSCRIPTION_CODE]).alias("subscriptions"),
            F.count_if(F.col("business_code") == PURCHASE_CODE).alias(
                "purchases_of_any_size"
            ),
            F.count_if(is_recent_redemption).alias("redemptions"),
            *(total.alias(name) for name, total in recent_totals.items()),
        )
    )
    is_subscription_only = "subscriptions > 0 and purchases_of_any_size = 0"
    return trade_stats.selectExpr(
        "uid",
        "stimes > 0 as has_purchases",
        "stimes",
        *(f"if(stimes > 0, {name}, null) as {name}" for name in recent_totals),
        f"{is_subscription_only} as has_subscriptions",
        f"if({is_subscription_only}, subscriptions, null) as subscription_times",
        "redemptions > 0 as has_redemption",
    )


def purchase_activity(fund_trades: DataFrame, as_of: date) -> DataFrame:
    """Return purchase counts and amounts for the past three months, for customers who ever bought an existing fund."""
    buyers = trade_activity(fund_trades, as_of).filter("has_purchases")
    return buyers.select(
        "uid", "stimes", "times_120", "sumamt_120", "times_122", "sumamt_122"
    )


def subscription_only_buyers(fund_trades: DataFrame, as_of: date) -> DataFrame:
    """Return customers who subscribed at launch but never bought an existing fund, even as a trial purchase."""
    subscribers = trade_activity(fund_trades, as_of).filter("has_subscriptions")
    return subscribers.selectExpr("uid", "subscription_times as times")


def recent_redeemers(fund_trades: DataFrame, as_of: date) -> DataFrame:
    """Return customers who redeemed a fund in the past two weeks and so have cash to reinvest."""
    recent_trades = scan_window(fund_trades, as_of, REDEMPTION_PERIOD)
    return trade_activity(recent_trades, as_of).filter("has_redemption").select("uid")


def trades_by_window(
    fund_trades: DataFrame, as_of: date, windows: Mapping[str, Lookback | None]
) -> DataFrame:
    """Aggregate trade counts and amounts per customer and named lookback window in a single scan."""
    window_aggs = []
    for name, lookback in windows.items():
        is_in_window = in_window(as_of, lookback)
        amount = F.sum(F.when(is_in_window, F.col("app_amt")))
        window_aggs.append(
            F.struct(
                F.lit(name).alias("window_name"),
                F.count_if(is_in_window).alias("trades"),
                amount.alias("app_amt"),
            )
        )
    max_lookback = min(
        windows.values(),
        key=lambda lookback: lookback.start(as_of) if lookback else date.min,
    )
    return (
        scan_window(fund_trades, as_of, max_lookback)
        .groupBy("uid")
        .agg(F.array(*window_aggs).alias("windows"))
        .select("uid", F.inline("windows"))
        .filter("trades > 0")
        .select("window_name", "uid", "trades", "app_amt")
    )


def sum_net_assets(assets: DataFrame, *keys: str) -> DataFrame:
    """Sum cash-account assets and net margin assets per group, skipping rows where either is null."""
    return assets.groupBy(*keys).agg(
        F.expr("sum(asset_jz + net_asset_rz) as net_asset")
    )


def net_assets(assets: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's net assets from the batch date's snapshot, with no fallback to an earlier day."""
    return sum_net_assets(scan_window(assets, as_of, SAME_DAY), "uid")


def successful_inflows(transfers: DataFrame) -> DataFrame:
    return transfers.filter(
        (F.col("request_type") == INBOUND_TRANSFER)
        & (F.col("return_info") == TRANSFER_SUCCEEDED)
    )


def bank_inflow(transfers: DataFrame, as_of: date) -> DataFrame:
    """Sum each customer's successful inbound bank transfers over the past week."""
    recent_inflows = scan_window(
        successful_inflows(transfers), as_of, INFLOW_PERIOD, ["request_date", "etl_dt"]
    )
    return recent_inflows.groupBy("uid").agg(F.expr("sum(occur_bal) as bnk_in"))


def fund_page_views(clicks: DataFrame) -> DataFrame:
    return clicks.filter(F.col("category") == FUND_PAGE)


def click_activity(clicks: DataFrame, as_of: date) -> DataFrame:
    """Count each customer's fund page views loaded in the past week, ignoring rows with a null `event_time`."""
    recent_views = scan_window(fund_page_views(clicks), as_of, CLICK_PERIOD, ["ds"])
    return recent_views.groupBy("uid").agg(F.expr("count(event_time) as vtimes"))
