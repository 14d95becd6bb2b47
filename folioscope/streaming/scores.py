"""Scored sets from a stream of cache commands that may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.operators.change_log import ENTRY_KEYS
from folioscope.operators.scored_sets import filter_score_changes
from folioscope.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    LiveTable,
    Trigger,
    maintain_from_partial_aggregates,
)

IDS_PER_BUCKET = 100_000


def maintain_scored_sets(
    change_log: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ids_per_stretch: int = IDS_PER_BUCKET,
) -> LiveTable:
    """Maintain the members and scores that result from applying each command once, in `change_id` order.

    Each member's commands are bucketed into ranges of `ids_per_stretch` ids, which bounds the state per key even for
    hot members. A command, however late, affects only the net change of its own bucket.
    """
    effects = _net_changes_per_bucket(filter_score_changes(change_log), ids_per_stretch)
    return maintain_from_partial_aggregates(
        effects, ENTRY_KEYS, "stretch", _apply_in_order, ENTRY_KEYS, folder, trigger
    )


def _net_changes_per_bucket(changes: DataFrame, ids_per_stretch: int) -> DataFrame:
    """Compute whether each bucket `resets` the member, and the `score` it sets or adds (null after a removal)."""
    reset_expr = "struct(change_id, if(command = 'set', score, null) as score)"
    buckets = changes.groupBy(
        *ENTRY_KEYS, F.expr(f"change_id div {ids_per_stretch}").alias("stretch")
    ).agg(
        F.expr(f"max(if(command = 'incr', null, {reset_expr})) as reset"),
        F.expr(
            "collect_set(if(command = 'incr', struct(change_id, score), null)) as increments"
        ),
    )
    score_expr = """aggregate(
        filter(increments, increment -> reset is null or increment.change_id > reset.change_id),
        cast(reset.score as decimal(38, 4)),
        (total, increment) -> coalesce(total, 0) + increment.score
    )"""
    return buckets.selectExpr(
        *ENTRY_KEYS, "stretch", "reset is not null as resets", f"{score_expr} as score"
    )


def _apply_in_order(effects: DataFrame) -> DataFrame:
    last_reset = F.max(F.when(F.col("resets"), F.col("stretch"))).over(
        Window.partitionBy(*ENTRY_KEYS)
    )
    active_buckets = effects.withColumn("is_erased", F.col("stretch") < last_reset)
    active_buckets = active_buckets.filter(
        "score is not null and is_erased is not true"
    )
    return active_buckets.groupBy(*ENTRY_KEYS).agg(F.sum("score").alias("score"))
