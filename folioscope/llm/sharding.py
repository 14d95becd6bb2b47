"""Partition documents into equal-sized shards, co-locating linked documents by balanced label propagation.

Linked documents are initially assigned to shards in hash order. In each sweep, every linked document proposes a move
to the shard with the most of its neighbours, and the highest-gain moves are accepted within quotas (Ugander and
Backstrom, 2013). The quota between two shards is the number of moves in the opposite direction plus a share of the
target's remaining capacity. Unlinked documents are assigned last to fill each shard to its exact size. Groups of
duplicate texts too large for one shard cannot be co-located, so they are packed into the least loaded shards first.

All steps are DataFrame operations. Ranking is range-partitioned, so no task holds an entire shard or group. Broadcast
and collected data is limited to one row per pair of shards.
"""

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.documents import doc_id, encode_utf8
from folioscope.operators.combine import union_tables
from folioscope.operators.ranking import rank_in_groups
from folioscope.sources.workspace import materialize, scratch_scope

MAX_SWEEPS = 6

_SALTS_PER_SHARD = 4
_TEXT_KEY = ["digest", "text_crc32", "text_bytes"]


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Return each row's `doc_id`, `text_bytes`, `text_crc32`, assigned `shard` and `slot` within that shard.

    Shards and slots are numbered contiguously from 0, and shard row counts differ by at most one. Documents are linked
    if their texts are identical or their ids are paired in `links` (`doc_id`, `other_id`). Duplicate groups too large
    for one shard are initially packed into as few shards as capacity allows, largest group first. Tie-breaking and
    slot order use a row hash, so the result is independent of input order.

    Null text is treated as empty, and texts are compared without truncation. Duplicate rows and rows with a null id
    each get their own slot. Links to unknown or null ids are ignored. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    spark = documents.sparkSession
    encoded_text = encode_utf8("text")
    text_stats = F.length(encoded_text).cast("bigint").alias("text_bytes"), F.crc32(
        encoded_text
    ).alias("text_crc32")
    with scratch_scope(spark) as persist_result:
        fingerprints = materialize(
            documents.select(
                doc_id(), *text_stats, F.xxhash64(encoded_text).alias("digest")
            )
        )
        nodes = materialize(
            _with_row_index(
                fingerprints,
                [F.xxhash64("doc_id", "digest"), "doc_id", "digest"],
                "node",
            )
        )
        num_nodes = nodes.count()
        capacities = [
            num_nodes // num_shards + (shard < num_nodes % num_shards)
            for shard in range(num_shards)
        ]
        packed_nodes = _pack_oversized_groups(nodes, capacities)
        edges = materialize(_build_edges(nodes, packed_nodes, links, capacities))

        degrees = materialize(edges.groupBy("node").agg(F.expr("count(*) as degree")))
        linked_nodes = _with_row_index(
            materialize(degrees.join(packed_nodes, "node", "left_anti")),
            ["node"],
            "turn",
        )
        round_robin_assignments = linked_nodes.select(
            "node",
            "degree",
            _round_robin_shard(
                _remaining_capacity(packed_nodes, capacities), capacities
            ).alias("shard"),
        )
        packed_assignments = packed_nodes.join(degrees, "node").select(
            "node", "degree", "shard"
        )
        assignments = materialize(
            union_tables([packed_assignments, round_robin_assignments])
        )
        idle_sweeps = 0
        for sweep in range(max_sweeps):
            proposals = materialize(_propose_moves(edges, assignments))
            if idle_sweeps == 2 or proposals.isEmpty():
                break
            moves = _accept_moves(
                _drop_conflicting_moves(proposals, edges, sweep),
                _remaining_capacity(assignments, capacities),
            )
            idle_sweeps = idle_sweeps + 1 if moves is None else 0
            if moves is not None:
                with_targets = assignments.join(moves, "node", "left")
                assignments = materialize(
                    with_targets.selectExpr(
                        "node", "degree", "coalesce(target, shard) as shard"
                    )
                )

        unlinked_assignments = _assign_unlinked_nodes(
            materialize(nodes.join(assignments, "node", "left_anti")),
            _remaining_capacity(assignments, capacities),
        )
        all_assignments = materialize(
            union_tables([nodes.join(assignments, "node"), unlinked_assignments])
        )
        ranked = rank_in_groups(all_assignments, ["shard"], ["node"])
        return persist_result(
            ranked.selectExpr(
                "doc_id", "text_bytes", "text_crc32", "shard", "rank_no - 1 as slot"
            )
        )


def _with_row_index(
    df: DataFrame, order_by: list[Column | str], index_col: str
) -> DataFrame:
    ranked = rank_in_groups(df.withColumn("all", F.lit(0)), ["all"], order_by)
    return ranked.select(*df.columns, (F.col("rank_no") - 1).alias(index_col))


def _pack_oversized_groups(nodes: DataFrame, capacities: list[int]) -> DataFrame:
    """Assign a `shard` and a row index, `turn`, to members of duplicate groups too large for any one shard.

    Indices are consecutive within each group. There are fewer such groups than shards, and each group greedily fills
    the shards with the most remaining capacity.
    """
    oversized_groups = materialize(
        nodes.groupBy(*_TEXT_KEY).count().filter(F.col("count") > max(*capacities, 1))
    )
    free_slots = list(capacities)
    targets = []
    sizes = []
    for (remaining,) in sorted(
        oversized_groups.select("count").collect(), reverse=True
    ):
        while remaining:
            targets.append(free_slots.index(max(free_slots)))
            sizes.append(min(remaining, max(free_slots)))
            free_slots[targets[-1]] -= sizes[-1]
            remaining -= sizes[-1]
    if not targets:
        return nodes.limit(0).selectExpr("*", "0L as turn", "0 as shard")
    members = materialize(nodes.join(F.broadcast(oversized_groups), _TEXT_KEY))
    indexed = _with_row_index(members, [F.desc("count"), *_TEXT_KEY, "node"], "turn")
    return materialize(
        indexed.withColumn("shard", F.lit(targets)[_range_bucket(sizes)])
    )


def _round_robin_shard(free_slots: list[int], capacities: list[int]) -> Column:
    """Map the row index `turn` to a shard, round-robin over the least loaded shards with remaining capacity."""
    loads = [
        capacity - free for capacity, free in zip(capacities, free_slots, strict=True)
    ]
    shard_expr, start = F.when(F.lit(False), 0), 0
    for low, high in pairwise(sorted({*loads, *capacities})):
        if eligible_shards := [
            shard for shard, load in enumerate(loads) if load <= low < capacities[shard]
        ]:
            end = start + (high - low) * len(eligible_shards)
            index = ((F.col("turn") - start) % len(eligible_shards)).cast("int")
            shard_expr = shard_expr.when(
                F.col("turn") < end, F.lit(eligible_shards)[index]
            )
            start = end
    return shard_expr


def _build_star_edges(nodes: DataFrame, capacities: list[int]) -> DataFrame:
    """Link each duplicate group that fits in one shard to its first node. Salting spreads large groups across tasks."""
    salted = nodes.withColumn(
        "salt", F.col("node") % (_SALTS_PER_SHARD * len(capacities))
    )
    partial_aggs = salted.groupBy(*_TEXT_KEY, "salt").agg(
        F.min("node").alias("first"), F.count("*").alias("copies")
    )
    text_window = Window.partitionBy(*_TEXT_KEY)
    hubs = partial_aggs.withColumns(
        {
            "copies": F.sum("copies").over(text_window),
            "neighbour": F.min("first").over(text_window),
        }
    )
    eligible_hubs = hubs.filter(F.col("copies").between(2, max(capacities)))
    return salted.join(eligible_hubs, [*_TEXT_KEY, "salt"]).select("node", "neighbour")


def _build_chain_edges(packed_nodes: DataFrame) -> DataFrame:
    """Link each member of an oversized duplicate group to its predecessor.

    With a star topology, most members would propose moves to the hub's shard, which cannot hold them.
    """
    predecessors = packed_nodes.selectExpr(
        *_TEXT_KEY, "turn + 1 as turn", "node as neighbour"
    )
    return packed_nodes.join(predecessors, [*_TEXT_KEY, "turn"]).select(
        "node", "neighbour"
    )


def _build_edges(
    nodes: DataFrame,
    packed_nodes: DataFrame,
    links: DataFrame | None,
    capacities: list[int],
) -> DataFrame:
    """Build a deduplicated, bidirectional edge list from duplicate texts and explicit links."""
    edges = union_tables(
        [_build_star_edges(nodes, capacities), _build_chain_edges(packed_nodes)]
    )
    if links is not None:
        node_lookup = materialize(
            nodes.groupBy("doc_id").agg(F.min("node").alias("node"))
        )
        explicit_edges = links.select("doc_id", "other_id").join(node_lookup, "doc_id")
        explicit_edges = explicit_edges.join(
            node_lookup.toDF("other_id", "neighbour"), "other_id"
        )
        edges = union_tables([edges, explicit_edges.select("node", "neighbour")])
    bidirectional_expr = (
        "stack(2, node, neighbour, neighbour, node) as (node, neighbour)"
    )
    return edges.filter("node != neighbour").selectExpr(bidirectional_expr).distinct()


def _propose_moves(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return nodes with more neighbours in another shard than in their own, with the best `target` and its `gain`."""
    neighbour_shards = edges.join(
        assignments.selectExpr("node as neighbour", "shard as target"), "neighbour"
    )
    neighbour_counts = (
        neighbour_shards.groupBy("node", "target").count().join(assignments, "node")
    )
    return (
        neighbour_counts.groupBy("node", "degree", "shard")
        .agg(
            F.expr("max_by(target, struct(count, xxhash64(node, target))) as target"),
            F.expr("max(count) - max(if(target = shard, count, 0)) as gain"),
        )
        .filter("gain > 0")
    )


def _drop_conflicting_moves(
    proposals: DataFrame, edges: DataFrame, sweep: int
) -> DataFrame:
    """Drop the lower-priority move when one of two neighbours targets the other's shard, to prevent oscillation.

    Low-degree nodes have priority in even sweeps, so a group converges on its hub. Hubs have priority in odd sweeps,
    so they can leave a full shard.
    """
    ranked = proposals.withColumn(
        "precedence", F.struct(F.col("degree") * (1 if sweep % 2 else -1), "node")
    )
    neighbour_moves = ranked.select(
        F.col("node").alias("neighbour"),
        F.struct("shard", "target", "precedence").alias("other"),
    )
    move_pairs = edges.join(ranked, "node").join(neighbour_moves, "neighbour")
    rejected = move_pairs.filter(
        "(target = other.shard or shard = other.target) and precedence < other.precedence"
    )
    # Materialize first: Spark does not split a hub's skewed join partition if the next step groups by the join key.
    return materialize(
        proposals.join(
            materialize(rejected.select("node")).distinct(), "node", "left_anti"
        )
    )


def _remaining_capacity(assignments: DataFrame, capacities: list[int]) -> list[int]:
    loads = dict(assignments.groupBy("shard").count().collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _accept_moves(proposals: DataFrame, free_slots: list[int]) -> DataFrame | None:
    """Return the `node` and `target` of the highest-gain moves within the quotas, or None if no move fits."""
    demand = proposals.groupBy("shard", "target").count().coalesce(1)
    pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    swaps = F.when(
        F.count("*").over(pair_window) == 2, F.min("count").over(pair_window)
    ).otherwise(0)
    demand = demand.withColumn("swaps", swaps).withColumn(
        "rest", F.expr("count - swaps")
    )
    prior_demand = F.sum("rest").over(
        Window.partitionBy("target").orderBy("shard")
    ) - F.col("rest")
    extra_quota = F.least(
        "rest", F.greatest(F.lit(free_slots)[F.col("target")] - prior_demand, F.lit(0))
    )
    quotas = materialize(
        demand.select(
            "shard", "target", (F.col("swaps") + extra_quota).alias("quota")
        ).filter("quota > 0")
    )
    if quotas.isEmpty():
        return None
    candidates = proposals.join(F.broadcast(quotas), ["shard", "target"])
    ranked = rank_in_groups(candidates, ["shard", "target"], [F.desc("gain"), "node"])
    return ranked.filter("rank_no <= quota").select("node", "target")


def _assign_unlinked_nodes(
    unlinked_nodes: DataFrame, free_slots: list[int]
) -> DataFrame:
    return _with_row_index(unlinked_nodes, ["node"], "turn").withColumn(
        "shard", _range_bucket(free_slots)
    )


def _range_bucket(sizes: list[int]) -> Column:
    """Map the row index `turn` to a bucket index, where buckets are consecutive ranges of the given sizes."""
    return F.size(
        F.filter(
            F.lit(list(accumulate(sizes))),
            lambda upper_bound: upper_bound <= F.col("turn"),
        )
    )
