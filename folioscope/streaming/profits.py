"""Daily profit and drawdown alerts from a stream of cleaned profit rows.

The streaming state holds sums per customer and day. There is no watermark, because corrections can arrive at any time.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators import returns
from folioscope.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    LiveTable,
    Trigger,
    maintain_aggregation,
    maintain_from_partial_aggregates,
)


def maintain_daily_pnl(
    pnl: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Maintain profit and return per customer and business day. Late rows update the day they belong to."""
    keys = ["cust_no", "occur_date"]
    audit_columns = F.expr("count(*) as source_rows"), F.expr(
        "max(etl_dt) as last_etl_dt"
    )
    daily_pnl = returns.sum_pnl(
        pnl.withColumnRenamed("uid", "cust_no"), keys, *audit_columns
    )
    value_columns = [
        "source_rows",
        "d_asset_in",
        "d_asset_out",
        "d_profit",
        "d_profit_rate",
        "last_etl_dt",
    ]
    return maintain_aggregation(
        daily_pnl.select(*keys, *value_columns), keys, folder, trigger
    )


def maintain_drawdown_alerts(
    pnl: DataFrame,
    as_of: date,
    thresholds: Sequence[int],
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> LiveTable:
    """Maintain the first date, in the year to `as_of`, on which a customer's drawdown reached each threshold."""
    daily_pnl = returns.pnl_days(pnl, as_of)
    compute_alerts = partial(returns.drawdown_alerts, thresholds=thresholds)
    return maintain_from_partial_aggregates(
        daily_pnl,
        ["uid"],
        "occur_date",
        compute_alerts,
        ["uid", "threshold"],
        folder,
        trigger,
    )
