"""Sessionize app clicks and identify customers who view fund pages after a deposit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.config import FUND_PAGE
from folioscope.operators.activity import fund_page_views, successful_inflows
from folioscope.operators.combine import union_tables


def deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Drop clicks with a null `event_time` and deduplicate events resent by the app, across all loads."""
    return (
        clicks.filter("event_time is not null")
        .select("uid", "category", "item_code", "event_time")
        .dropDuplicates()
    )


def build_partial_sessions(clicks: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate clicks by customer and `gap_minutes` time bucket. Clicks in a bucket always share a session.

    This allows map-side aggregation and yields at most one row per bucket, even for the most active customer.
    """
    time_bucket = F.expr(
        f"struct(date(event_time), (60 * hour(event_time) + minute(event_time)) div {gap_minutes})"
    )
    return (
        clicks.groupBy("uid", time_bucket.alias("slot"))
        .agg(
            F.expr("min(event_time) as session_start"),
            F.expr("max(event_time) as session_end"),
            F.expr("count(*) as views"),
            F.count_if(F.col("category") == FUND_PAGE).alias("fund_views"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each customer's partial or complete sessions that overlap or are at most `gap_minutes` apart."""
    customer_window = Window.partitionBy("uid").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_previous_end + F.expr(
        f"interval {gap_minutes} minutes"
    )
    return (
        sessions.withColumn("follows_pause", is_new_session)
        .withColumn("session", F.count_if("follows_pause").over(customer_window))
        .groupBy("uid", "session")
        .agg(
            F.expr("min(session_start) as session_start"),
            F.expr("max(session_end) as session_end"),
            F.expr("sum(views) as views"),
            F.expr("sum(fund_views) as fund_views"),
        )
        .drop("session")
    )


def funded_leads(
    transfers: DataFrame, clicks: DataFrame, within_days: int
) -> DataFrame:
    """Return customer-days with a successful inflow and timestamped fund page views 0 to `within_days` days later.

    Each view is exploded to every inflow date it could be attributed to. A single aggregation then replaces an
    interval join, which avoids pairing transfers with views and also works on streaming DataFrames.
    """
    inflows = successful_inflows(transfers).selectExpr(
        "uid", "request_date", "true as is_inflow", "occur_bal"
    )
    attribution_dates = F.array(
        *(
            F.date_sub(F.expr("date(event_time)"), days)
            for days in range(within_days + 1)
        )
    )
    timestamped_views = fund_page_views(clicks).filter("event_time is not null")
    views = timestamped_views.select(
        "uid", "event_time", F.explode(attribution_dates).alias("request_date")
    )
    return (
        union_tables([inflows, views])
        .groupBy("uid", "request_date")
        .agg(
            F.expr("any(is_inflow) as is_funded"),
            F.expr("sum(occur_bal) as bnk_in"),
            F.expr("count(event_time) as vtimes"),
            F.expr("min(event_time) as first_view"),
        )
        .filter("is_funded and vtimes > 0")
        .drop("is_funded")
    )
