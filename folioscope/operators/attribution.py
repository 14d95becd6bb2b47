"""Attribute responses and purchases to delivered recommendations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.operators.combine import union_tables
from folioscope.operators.purchases import buys
from folioscope.sources.scans import scan_window

FUNNEL_KEYS = ["task_id", "send_date", "channel"]

# Maps each funnel step after `sent` to the response types that count towards it.
FUNNEL_STEPS = {
    "opened": ("open", "click"),
    "clicked": ("click",),
    "opted_out": ("opt_out",),
}


def campaign_attribution(
    deliveries: DataFrame, fund_trades: DataFrame, as_of: date, within_days: int
) -> DataFrame:
    """Compute reach and last-touch purchase attribution per campaign and fund, looking back `within_days` days.

    Both inputs are pre-aggregated by customer, fund and day. A range window then finds the latest delivery for each
    purchase, which avoids joining deliveries to purchases.
    """
    daily_keys = ["uid", "fund_code", "day"]
    daily_deliveries = (
        scan_window(deliveries, as_of, dates=["etl_dt"])
        .filter(
            f"fund_code is not null and sent_at < timestamp_ntz '{as_of + timedelta(days=1)}'"
        )
        .selectExpr(
            "delivery_id",
            "task_id",
            "uid",
            "fund_code",
            "sent_at",
            "date(sent_at) as day",
        )
        .distinct()
        .groupBy(*daily_keys, "task_id")
        .agg(
            F.expr("count(*) as deliveries"),
            F.expr("max(struct(sent_at, delivery_id, task_id)) as last"),
        )
    )
    daily_buys = (
        buys(scan_window(fund_trades, as_of))
        .withColumnRenamed("occur_date", "day")
        .groupBy(*daily_keys)
    )
    daily_buys = daily_buys.agg(
        F.expr("count(*) as buys"), F.expr("sum(app_amt) as app_amt")
    )
    lookback_window = (
        Window.partitionBy("uid", "fund_code")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-within_days, 0)
    )
    return (
        union_tables([daily_deliveries, daily_buys])
        .withColumn(
            "task_id",
            F.coalesce("task_id", F.max("last").over(lookback_window)["task_id"]),
        )
        .filter("task_id is not null")
        .groupBy("task_id", "fund_code", "uid")
        .agg(*(F.sum(name).alias(name) for name in ("deliveries", "buys", "app_amt")))
        .groupBy("task_id", "fund_code")
        .agg(
            F.expr("sum(deliveries) as deliveries"),
            F.expr("count(*) as customers"),
            F.expr("coalesce(sum(buys), 0) as buys"),
            F.expr("count(buys) as buyers"),
            F.expr("coalesce(sum(app_amt), 0) as app_amt"),
        )
        .withColumn("conversion", F.expr("buyers / customers"))
    )


def delivery_outcomes(
    deliveries: DataFrame, responses: DataFrame, within_days: int
) -> DataFrame:
    """Return the `FUNNEL_KEYS` and a 0/1 flag per funnel step for each delivery with a `sent_at` timestamp.

    Only responses within `within_days` days after sending count. Time is split into buckets of that length, so the
    response window covers the end of one bucket and the start of the next. Checking the last response in the first
    bucket and the first response in the second is therefore enough. This takes a single aggregation with fixed-size
    state, which also works on streams regardless of which input arrives first.
    """
    bucketed_deliveries = deliveries.filter("sent_at is not null").selectExpr(
        "delivery_id",
        f"floor(unix_date(date(sent_at)) / {within_days}) as slot",
        "struct(task_id, sent_at, coalesce(channel, 'unknown') as channel) as delivery",
    )
    exploded_responses = responses.filter("responded_at is not null").selectExpr(
        "*", "explode(array(0, 1)) as ahead"
    )
    bucket_expr = (
        f"floor(unix_date(date(responded_at)) / {within_days}) - ahead as slot"
    )
    agg_exprs = [F.max("delivery").alias("delivery")]
    flag_exprs = []
    for step, response_types in FUNNEL_STEPS.items():
        response_time = F.when(
            F.col("response").isin(*response_types), F.col("responded_at")
        )
        agg_exprs.append(
            F.max(F.when(F.col("ahead") == 0, response_time)).alias(f"last_{step}")
        )
        agg_exprs.append(
            F.min(F.when(F.col("ahead") == 1, response_time)).alias(f"next_{step}")
        )
        in_window = f"last_{step} >= delivery.sent_at or next_{step} <= delivery.sent_at + interval {within_days} days"
        flag_exprs.append(f"if({in_window}, 1L, 0L) as {step}")
    return (
        union_tables(
            [
                bucketed_deliveries,
                exploded_responses.selectExpr(
                    "delivery_id", bucket_expr, "ahead", "response", "responded_at"
                ),
            ]
        )
        .groupBy("delivery_id", "slot")
        .agg(*agg_exprs)
        .filter("delivery is not null")
        .selectExpr(
            "delivery_id",
            "delivery.task_id",
            "date(delivery.sent_at) send_date",
            "delivery.channel",
            "1L sent",
            *flag_exprs,
        )
    )


def aggregate_funnel(counts: DataFrame) -> DataFrame:
    """Sum funnel counts by `FUNNEL_KEYS`. Accepts `delivery_outcomes` rows or previously aggregated totals."""
    return counts.groupBy(*FUNNEL_KEYS).agg(
        *(F.sum(step).alias(step) for step in ["sent", *FUNNEL_STEPS])
    )
