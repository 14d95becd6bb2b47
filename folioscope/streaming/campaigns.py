"""Campaign funnels computed from the delivery and response streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.attribution import (
    FUNNEL_KEYS,
    FUNNEL_STEPS,
    delivery_outcomes,
    aggregate_funnel,
)
from folioscope.operators.combine import union_tables
from folioscope.sources.workspace import materialize
from folioscope.streaming import sinks
from folioscope.streaming.sinks import AVAILABLE_NOW_TRIGGER, LiveTable, Trigger


def maintain_campaign_funnel(
    deliveries: DataFrame,
    responses: DataFrame,
    within_days: int,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> LiveTable:
    """Maintain counts of sent, opened, clicked and opted-out deliveries per campaign, day and channel.

    The two streams are matched by delivery in Spark's state store. Totals are then adjusted by the delta between each
    updated delivery's new and stored outcome, so a large campaign never needs a full recount.
    """
    outcomes = delivery_outcomes(deliveries, responses, within_days)
    outcomes_table = sinks.open_keyed_table(
        folder, ["delivery_id"], outcomes, name="outcomes"
    )
    funnel_table = sinks.open_keyed_table(
        folder, FUNNEL_KEYS, aggregate_funnel(outcomes), FUNNEL_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        previous_outcomes = outcomes_table.read(batch_id, updates.select("delivery_id"))
        retractions = previous_outcomes.withColumns(
            {step: -F.col(step) for step in ["sent", *FUNNEL_STEPS]}
        )
        previous_totals = funnel_table.read(
            batch_id, updates.select(*FUNNEL_KEYS).distinct()
        )
        funnel_table.upsert(
            aggregate_funnel(union_tables([previous_totals, retractions, updates])),
            batch_id,
        )
        outcomes_table.upsert(updates, batch_id)

    return LiveTable(
        sinks.start(outcomes, folder, process_batch, trigger), funnel_table
    )
