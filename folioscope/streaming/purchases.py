"""Latest purchases from a stream of cleaned fund trades."""

from pyspark.sql import DataFrame

from folioscope.operators.purchases import last_loaded_purchases
from folioscope.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    LiveTable,
    Trigger,
    maintain_aggregation,
)


def maintain_latest_purchases(
    fund_trades: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Maintain the most recently loaded purchase per customer and fund. Late arrivals that rank lower are ignored."""
    return maintain_aggregation(
        last_loaded_purchases(fund_trades), ["uid", "fund_code"], folder, trigger
    )
