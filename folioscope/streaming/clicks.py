"""Rolling view counts, sessions and funded leads from streams of cleaned clicks and transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators import visits
from folioscope.operators.activity import CLICK_PERIOD, fund_page_views
from folioscope.operators.combine import union_tables
from folioscope.sources.workspace import materialize
from folioscope.streaming import sinks
from folioscope.streaming.sinks import AVAILABLE_NOW_TRIGGER, LiveTable, Trigger


def maintain_click_activity(
    clicks: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Maintain the scorecard's fund page view count per customer and end date of each non-empty rolling window.

    Windows use date arithmetic because Spark's time windows would depend on the session time zone.
    """
    window_ends = F.array(
        *(F.date_add("ds", days) for days in range(CLICK_PERIOD.days + 1))
    )
    view_counts = (
        fund_page_views(clicks)
        .withColumn("window_end", F.explode(window_ends))
        .groupBy("uid", "window_end")
        .agg(F.expr("count(event_time) as vtimes"))
    )
    return sinks.maintain_aggregation(
        view_counts, ["uid", "window_end"], folder, trigger
    )


def maintain_click_sessions(
    clicks: DataFrame,
    gap_minutes: int,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> LiveTable:
    """Sessionize each customer's clicks, grouping consecutive clicks that are at most `gap_minutes` apart.

    New clicks are merged with stored sessions within the gap, so a late click can extend or merge existing sessions.
    Spark's session windows would need a watermark, which drops late clicks and withholds each customer's last session.
    """
    new_clicks = visits.deduplicate_clicks(clicks)
    table = sinks.open_keyed_table(
        folder,
        ["uid", "session_start"],
        visits.build_partial_sessions(new_clicks, gap_minutes),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = materialize(visits.build_partial_sessions(batch_df, gap_minutes))
        cutoffs = new_sessions.groupBy("uid").agg(
            F.expr(f"min(session_start) - interval {gap_minutes} minutes as earliest")
        )
        stored_sessions = table.read(batch_id, cutoffs.select("uid")).join(
            cutoffs, "uid"
        )
        candidates = stored_sessions.filter("session_end >= earliest").drop("earliest")
        table.replace(
            candidates,
            visits.merge_sessions(
                union_tables([candidates, new_sessions]), gap_minutes
            ),
            batch_id,
        )

    return LiveTable(sinks.start(new_clicks, folder, process_batch, trigger), table)


def maintain_funded_leads(
    transfers: DataFrame,
    clicks: DataFrame,
    within_days: int,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> LiveTable:
    """Maintain each customer's deposit dates with a fund view in the next `within_days`. Either stream may lag."""
    return sinks.maintain_aggregation(
        visits.funded_leads(transfers, clicks, within_days),
        ["uid", "request_date"],
        folder,
        trigger,
    )
