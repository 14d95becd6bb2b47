"""Per-fund metrics. Popular funds are hot keys, so every metric uses map-side partial aggregation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.config import BUY_CODES, REDEMPTION_CODES
from folioscope.functions.dates import SAME_DAY, week_start
from folioscope.functions.text import concat_distinct_codes
from folioscope.operators.activity import fund_page_views
from folioscope.operators.combine import union_tables
from folioscope.operators.purchases import buys
from folioscope.sources.scans import scan_window


def fund_type_lists(type_codes: DataFrame) -> DataFrame:
    return type_codes.groupBy("fund_code").agg(
        concat_distinct_codes("fund_type").alias("fund_types")
    )


def fund_tag_counts(fund_tags: DataFrame) -> DataFrame:
    return fund_tags.groupBy("fund_code").agg(
        F.expr("count(distinct tag) as tag_count")
    )


def fund_buyers(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("fund_code").agg(F.expr("count(*) as buyers"))


def fund_holders(fund_holdings: DataFrame, as_of: date) -> DataFrame:
    """Compute each fund's holder count and total value held on the batch date."""
    return (
        scan_window(fund_holdings, as_of, SAME_DAY)
        .groupBy("fund_code")
        .agg(
            F.expr("count(distinct uid) as holders"),
            F.expr("sum(stock_asset) as held_value"),
        )
    )


def weekly_net_flows(fund_trades: DataFrame, as_of: date) -> DataFrame:
    """Compute confirmed inflows, outflows and cumulative net flow per fund for each week with a buy or redemption."""
    is_buy, is_redemption = (
        F.col("business_code").isin(*codes) for codes in (BUY_CODES, REDEMPTION_CODES)
    )
    confirmed_amount = F.expr("coalesce(cfm_amt, 0)")
    return (
        scan_window(fund_trades, as_of)
        .filter(is_buy | is_redemption)
        .groupBy("fund_code", week_start("occur_date").alias("week_start"))
        .agg(
            F.sum(F.when(is_buy, confirmed_amount).otherwise(0)).alias("bought"),
            F.sum(F.when(is_redemption, confirmed_amount).otherwise(0)).alias(
                "redeemed"
            ),
        )
        .withColumn("net_flow", F.expr("bought - redeemed"))
        .withColumn(
            "net_flow_to_date",
            F.expr("sum(net_flow) over (partition by fund_code order by week_start)"),
        )
    )


def click_purchase_conversion(
    clicks: DataFrame, fund_trades: DataFrame, as_of: date, within_days: int
) -> DataFrame:
    """Compute each viewed fund's conversion rate: the share of viewers who bought it within `within_days` of a view.

    Views and buys are unioned into a daily timeline, and a window finds the latest view for each buy. This avoids a
    range join, which would pair each of a customer's views with each of their buys.
    """
    view_events = (
        scan_window(fund_page_views(clicks), as_of, dates=["ds"])
        .filter("item_code is not null and event_time is not null")
        .selectExpr(
            "uid",
            "item_code as fund_code",
            "date(event_time) as day",
            "true as is_view",
        )
    )
    buy_events = buys(scan_window(fund_trades, as_of)).selectExpr(
        "uid", "fund_code", "occur_date as day", "false as is_view"
    )
    timeline = (
        union_tables([view_events, buy_events])
        .groupBy("uid", "fund_code", "day")
        .agg(
            F.expr("max(if(is_view, day, null)) as viewed_on"),
            F.expr("bool_or(not is_view) as bought"),
        )
    )
    cumulative_window = (
        Window.partitionBy("uid", "fund_code")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    viewers = (
        timeline.withColumn("last_view", F.max("viewed_on").over(cumulative_window))
        .filter("last_view is not null")
        .groupBy("uid", "fund_code")
        .agg(
            F.expr(
                f"bool_or(bought and datediff(day, last_view) <= {within_days}) as converted"
            )
        )
    )
    totals = viewers.groupBy("fund_code").agg(
        F.expr("count(*) as viewers"), F.expr("count_if(converted) as buyers")
    )
    return totals.withColumn("conversion", F.expr("buyers / viewers"))
