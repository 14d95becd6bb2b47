"""Incremental loads for tables that depend on the full history, reprocessing only changed data."""

import json
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.dates import Period, period_bounds
from folioscope.operators import exposure, holdings, returns
from folioscope.sources import files
from folioscope.sources.cleaning import clean_pnl
from folioscope.sources.scans import scan_window
from folioscope.sources.warehouse import DatedTable

Transform = Callable[[DataFrame], DataFrame]


class LoadPeriodStats(NamedTuple):
    """Business date range and row count of the facts for one load date and period."""

    load: date
    first_day: date
    last_day: date
    rows: int


class Progress(NamedTuple):
    """Checkpoint stored with a table: the last processed batch date and the load statistics up to that date.

    There is one entry per load date and period, so its size is bounded regardless of row count or late-arriving data.
    """

    through: date
    parts: frozenset[LoadPeriodStats]

    @classmethod
    def of(cls, table: DatedTable) -> "Progress | None":
        if not (text := files.read_text(table.spark, f"{table.path}/_progress.json")):
            return None
        through, raw_stats = json.loads(text)
        load_stats = (
            LoadPeriodStats(*map(date.fromisoformat, dates), row_count)
            for *dates, row_count in raw_stats
        )
        return cls(date.fromisoformat(through), frozenset(load_stats))

    def store(self, table: DatedTable) -> None:
        text = json.dumps([self.through, sorted(self.parts)], default=date.isoformat)
        files.write_text(table.spark, f"{table.path}/_progress.json", text)


def is_loaded_beyond(table: DatedTable, as_of: date) -> bool:
    """Return whether `load_periods` has already loaded the table past `as_of`."""
    return (progress := Progress.of(table)) is not None and progress.through > as_of


def incremental_load(
    source_df: DataFrame, target: DatedTable, as_of: date, transform: Transform
) -> None:
    """Process the load dates from the target's latest partition through `as_of`, or all history if it is empty.

    The latest date is reprocessed because its load may have been incomplete when last read. `transform` must map the
    load date, `etl_dt`, to `init_date`.
    """
    incremental_df = scan_window(source_df, as_of, dates=["etl_dt"])
    resume_from = target.latest_date()
    if resume_from is not None:
        incremental_df = incremental_df.filter(F.col("etl_dt") >= resume_from)
    target.write_partitions(transform(incremental_df))


def load_periods(
    source_df: DataFrame,
    target: DatedTable,
    as_of: date,
    period: Period,
    transform: Transform,
    rebuild: bool = False,
) -> None:
    """Refresh a table partitioned by week or month to match `transform` applied to the facts known on `as_of`.

    Unless the table is new or `rebuild` is set, only periods whose visible facts changed are recomputed, each in full.
    Only new loads and loads containing those periods are scanned. The last processed load is rescanned because it may
    have been incomplete. `transform` must give every row an `init_date` within its period. The checkpoint is written
    last, so an interrupted load is retried on the next run.
    """
    previous = None if rebuild else Progress.of(target)
    visible_df = scan_window(source_df, as_of)
    if previous is None:
        current = Progress(as_of, _collect_load_stats(source_df, period, as_of))
        target.write_partitions(transform(visible_df))
    else:
        since = min(previous.through, as_of)
        finalized = {stats for stats in previous.parts if stats.load < since}
        current = Progress(
            as_of,
            _collect_load_stats(
                source_df.filter(F.col("etl_dt") >= since), period, as_of
            )
            | finalized,
        )
        if changed := _changed_periods(previous, current, period):
            loads = sorted(
                {
                    stats.load
                    for stats in current.parts
                    if period_bounds(stats.first_day, period) in changed
                }
            )
            predicate = " or ".join(
                f"occur_date between date '{start}' and date '{end}'"
                for start, end in changed
            )
            # A period's partition date can change, e.g. a week's last trading day when the calendar is extended.
            stale = [
                day for day in target.dates() if period_bounds(day, period) in changed
            ]
            target.write_partitions(
                transform(
                    visible_df.filter(F.col("etl_dt").isin(loads)).filter(predicate)
                ),
                stale,
            )
    current.store(target)


def load_daily_pnl(pnl_df: DataFrame, target: DatedTable, as_of: date) -> None:
    """Incrementally load the daily P&L table through `as_of`."""
    incremental_load(pnl_df, target, as_of, returns.daily_pnl)


def restate_daily_pnl(
    raw_pnl_df: DataFrame, target: DatedTable, first_load: date, last_load: date
) -> None:
    """Overwrite a range of load dates after a duplicate load, deduplicating identical raw rows."""
    deduplicated_df = raw_pnl_df.filter(
        F.col("etl_dt").between(first_load, last_load)
    ).distinct()
    target.write_partitions(returns.daily_pnl(clean_pnl(deduplicated_df)))


def load_weekly_exposure(
    assets_df: DataFrame,
    weeks_df: DataFrame,
    target: DatedTable,
    as_of: date,
    rebuild: bool = False,
) -> None:
    """Load the weekly exposure table through `as_of`, partitioned by each week's last trading day."""

    def compute_weekly_exposure(facts_df: DataFrame) -> DataFrame:
        weekly_df = exposure.weekly_exposure(
            exposure.daily_exposure(facts_df, as_of), weeks_df
        )
        return weekly_df.withColumn("init_date", F.col("end_time"))

    load_periods(assets_df, target, as_of, "week", compute_weekly_exposure, rebuild)


def get_turning_points_table(target: DatedTable) -> DatedTable:
    return DatedTable(target.spark, f"{target.path}_turning_points")


def load_holding_cycle(
    stock_holdings_df: DataFrame, target: DatedTable, as_of: date, rebuild: bool = False
) -> None:
    """Write the holding cycle snapshot for `as_of` without rescanning the full holdings history.

    A holding spell may have started at any time, so position turning points are stored by month in an auxiliary table.
    """
    points = get_turning_points_table(target)
    load_periods(
        stock_holdings_df,
        points,
        as_of,
        "month",
        holdings.monthly_turning_points,
        rebuild,
    )
    target.write_snapshot(
        holdings.holding_cycle(
            holdings.compute_holding_spells(points.read(), as_of), as_of
        ),
        as_of,
    )


def _collect_load_stats(
    source_df: DataFrame, period: Period, as_of: date
) -> frozenset[LoadPeriodStats]:
    stats_df = (
        scan_window(source_df, as_of, dates=["etl_dt"])
        .filter("occur_date is not null")
        .groupBy("etl_dt", F.trunc("occur_date", period).alias("period"))
        .agg(F.min("occur_date"), F.max("occur_date"), F.count("*"))
    )
    return frozenset(LoadPeriodStats(*row) for row in stats_df.drop("period").collect())


def _changed_periods(
    previous: Progress, current: Progress, period: Period
) -> set[tuple[date, date]]:
    """Return the periods in which facts were added or removed, or future-dated facts have become visible."""
    earlier, later = sorted((previous.through, current.through))
    newly_visible = {
        stats for stats in current.parts if earlier < min(stats.last_day, later)
    }
    changed_stats = (previous.parts ^ current.parts) | newly_visible
    return {
        period_bounds(stats.first_day, period)
        for stats in changed_stats
        if stats.first_day <= later
    }
