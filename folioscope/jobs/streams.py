"""Streaming jobs that process all available input and then stop.

Each job stores its output table and checkpoint in a warehouse directory. A rerun against the same warehouse processes
only the rows added since the last run. To run continuously, use `folioscope.streaming` directly.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioscope.config import DEFAULTS, Settings
from folioscope.functions.numbers import cast_decimals_to_double
from folioscope.jobs.support import BATCH_DATE
from folioscope.sources.cleaning import (
    clean_facts,
    clean_fund_facts,
    clean_pnl,
    clean_text,
    clean_transfers,
)
from folioscope.sources.inputs import Source, open_inputs
from folioscope.sources.warehouse import Warehouse
from folioscope.streaming import campaigns, clicks, profits, purchases, scores
from folioscope.streaming.sources import replay_as_stream

# Minimum number of micro-batches to split an input table into.
MICRO_BATCHES = 3


class _StreamingJob:
    """Provides a streaming job's working directory and input streams."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        name: str,
        settings: Settings,
        batches: int,
    ):
        self.folder = Warehouse(spark, settings.warehouse).path(name)
        self._inputs = open_inputs(spark, source)
        self._batches = batches

    def stream(self, table: str) -> DataFrame:
        return replay_as_stream(
            self._inputs, table, f"{self.folder}/staged", self._batches
        )


def stream_daily_pnl(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Maintain each customer's daily P&L and return, merging late-arriving rows into their business day."""
    job = _StreamingJob(spark, source, "stream_daily_pnl", settings, batches)
    live_table = profits.maintain_daily_pnl(
        clean_pnl(job.stream("security_pnl")), job.folder
    )
    return cast_decimals_to_double(live_table.caught_up())


def stream_drawdown_alerts(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    batches: int = MICRO_BATCHES,
    thresholds: Sequence[int] = (10, 20),
) -> DataFrame:
    """Emit an alert when a customer's drawdown first reaches a threshold. Late data may shift or retract the alert."""
    job = _StreamingJob(spark, source, "stream_drawdown_alerts", settings, batches)
    live_table = profits.maintain_drawdown_alerts(
        clean_pnl(job.stream("security_pnl")), as_of, thresholds, job.folder
    )
    return cast_decimals_to_double(live_table.caught_up())


def stream_latest_purchases(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Maintain the latest purchase per customer and fund."""
    job = _StreamingJob(spark, source, "stream_latest_purchases", settings, batches)
    trades = clean_fund_facts(job.stream("fund_trades"), settings.excluded_funds)
    return cast_decimals_to_double(
        purchases.maintain_latest_purchases(trades, job.folder).caught_up()
    )


def stream_click_activity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Maintain the scorecard's rolling count of fund page views per customer and day."""
    job = _StreamingJob(spark, source, "stream_click_activity", settings, batches)
    return clicks.maintain_click_activity(
        clean_facts(job.stream("app_clicks")), job.folder
    ).caught_up()


def stream_click_sessions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    batches: int = MICRO_BATCHES,
    gap_minutes: int = 30,
) -> DataFrame:
    """Group each customer's clicks into sessions, deduplicating redelivered events."""
    job = _StreamingJob(spark, source, "stream_click_sessions", settings, batches)
    return clicks.maintain_click_sessions(
        clean_facts(job.stream("app_clicks")), gap_minutes, job.folder
    ).caught_up()


def stream_funded_leads(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    batches: int = MICRO_BATCHES,
    within_days: int = 7,
) -> DataFrame:
    """Join the transfer and click streams to find customers who viewed funds after an inbound transfer."""
    job = _StreamingJob(spark, source, "stream_funded_leads", settings, batches)
    transfers = clean_transfers(job.stream("bank_transfers"))
    views = clean_facts(job.stream("app_clicks"))
    return cast_decimals_to_double(
        clicks.maintain_funded_leads(
            transfers, views, within_days, job.folder
        ).caught_up()
    )


def stream_accumulate_scores(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Maintain the scored sets from a stream that may contain out-of-order or duplicate commands."""
    job = _StreamingJob(spark, source, "stream_accumulate_scores", settings, batches)
    return cast_decimals_to_double(
        scores.maintain_scored_sets(job.stream("cache_changes"), job.folder).caught_up()
    )


def stream_campaign_funnel(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    batches: int = MICRO_BATCHES,
    within_days: int = 7,
) -> DataFrame:
    """Maintain each campaign's sent, opened, clicked and opted-out counts by send date and channel."""
    job = _StreamingJob(spark, source, "stream_campaign_funnel", settings, batches)
    deliveries, responses = (
        clean_text(job.stream(table))
        for table in ("campaign_deliveries", "campaign_responses")
    )
    return campaigns.maintain_campaign_funnel(
        deliveries, responses, within_days, job.folder
    ).caught_up()
