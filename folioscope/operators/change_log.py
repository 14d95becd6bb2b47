"""Compact the serving cache's change log, which records commands on sorted set members and record fields.

Changes are ordered by `change_id` alone, and rows with the same id are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.combine import broadcast_if_small, union_tables
from folioscope.sources.workspace import materialize

ENTRY_KEYS = ["cache_key", "member"]

_CHANGES_PER_SHARD = 20_000
_MAX_SHARDS = 10_000


def changes_since_last_reset(changes: DataFrame, is_reset: str) -> DataFrame:
    """Return each entry's last reset and all later changes, deduplicated. A reset supersedes all earlier changes.

    To avoid skew, an entry's history is never collected into one task. Its last reset and change count are computed
    with map-side aggregation. Long histories are then salted into shards, and the reset id is replicated to each shard
    for the join.
    """
    payload = ", ".join(name for name in changes.columns if name not in ENTRY_KEYS)
    entries = materialize(
        changes.groupBy(*ENTRY_KEYS).agg(
            F.expr(
                f"max_by(struct({payload}), change_id) filter (where {is_reset}) as reset"
            ),
            F.expr(
                f"least(1 + count_if(not ({is_reset})) div {_CHANGES_PER_SHARD}, {_MAX_SHARDS}) as shards"
            ),
        )
    )
    resets = entries.filter("reset.change_id is not null")
    reset_ids = resets.selectExpr(
        *ENTRY_KEYS,
        "reset.change_id as reset_id",
        "explode(sequence(0, shards - 1)) as shard",
    )
    changes_after_reset = (
        changes.filter(f"not ({is_reset})")
        .join(
            broadcast_if_small(entries.filter("shards > 1").drop("reset")),
            ENTRY_KEYS,
            "left",
        )
        .withColumn("shard", F.expr("pmod(xxhash64(change_id), coalesce(shards, 1))"))
        .drop("shards")
        .distinct()
        .join(reset_ids, [*ENTRY_KEYS, "shard"], "left")
        .filter("reset_id is null or change_id > reset_id")
    )
    return union_tables(
        [
            resets.select(*ENTRY_KEYS, "reset.*"),
            changes_after_reset.select(changes.columns),
        ]
    )
