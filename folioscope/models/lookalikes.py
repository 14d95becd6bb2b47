"""Approximate nearest neighbour search by cosine similarity, with cost linear in the number of customers.

Each pass sorts customers by a weighted MinHash signature (Moulton and Jiang, 2018), which places similar customers
close together, as in an LSH forest (Bawa, Condie and Ganesan, 2005). The sorted rows are split into equal-sized
blocks, and neighbours are searched within each block. Unlike hash buckets, blocks are bounded in size, so a large
group of identical customers spans several blocks instead of causing skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.ranking import top_n_per_group, rank_in_groups
from folioscope.sources.workspace import materialize

PASSES = 4
BLOCK_SIZE = 1024

# Weighted MinHash: select the tag with the smallest exponential draw divided by its squared weight.
# All customers share the same draw for a tag, and tags with higher weights are more likely to be selected.
_MIN_HASH_SQL = """
    array_min(zip_with(positions, weights, (position, weight) -> struct(
        -ln((pmod(xxhash64(pass, draw, position), 1048576) + 0.5d) / 1048576) / (weight * weight) as time, position
    ))).position
"""


def find_lookalike_customers(
    vectors: DataFrame,
    k: int,
    num_passes: int = PASSES,
    num_hashes: int = 6,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per customer, with their exact cosine `similarity`.

    `vectors` come from `build_unit_vectors`. Increasing `num_passes` or `block_size` improves recall.
    """
    signatures_sql = f"transform(sequence(1, {num_passes}), pass -> transform(sequence(1, {num_hashes}), draw -> {_MIN_HASH_SQL}))"
    with_signatures = materialize(
        vectors.withColumn("signatures", F.expr(signatures_sql))
    )
    num_customers = max(with_signatures.count(), 1)
    num_blocks = math.ceil(num_customers / block_size)
    sort_keys = with_signatures.selectExpr(
        "uid", "posexplode(signatures) as (pass, key)"
    )
    block_assignments = rank_in_groups(sort_keys, ["pass"], ["key", "uid"]).selectExpr(
        "uid", "pass", f"(rank_no - 1) * {num_blocks} div {num_customers} as block"
    )
    candidates = (
        block_assignments.join(with_signatures.drop("signatures"), "uid")
        .groupBy("pass", "block")
        .applyInArrow(
            lambda block: _nearest_in_block(block, k),
            "uid string, neighbour string, similarity double",
        )
        .repartition("uid")
        .groupBy("uid", "neighbour")
        .agg(F.expr("least(max(similarity), 1d) as similarity"))
    )
    nearest = top_n_per_group(
        candidates, ["uid"], [F.desc("similarity"), "neighbour"], k
    )
    return nearest.select("uid", "rank_no", "neighbour", "similarity")


def _nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Find each customer's top `k` neighbours in a block, using one matrix product over shared tags only."""
    block = block.sort_by("uid").combine_chunks()
    parent_indices = pc.list_parent_indices(block["positions"]).to_numpy()
    positions, weights = (
        pc.list_flatten(block[name]).to_numpy() for name in ("positions", "weights")
    )
    tags, tag_counts = np.unique(positions, return_counts=True)
    shared_tags = tags[tag_counts > 1]
    is_shared = np.isin(positions, shared_tags)
    matrix = np.zeros((block.num_rows, len(shared_tags)))
    matrix[
        parent_indices[is_shared], np.searchsorted(shared_tags, positions[is_shared])
    ] = weights[is_shared]
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, 0)
    rows = np.arange(block.num_rows)
    pairs_by_rank = []
    for _ in range(k):
        nearest = similarities.argmax(axis=1)
        pairs_by_rank.append(
            {
                "uid": block["uid"],
                "neighbour": block["uid"].take(nearest),
                "similarity": similarities[rows, nearest],
            }
        )
        similarities[rows, nearest] = 0
    return pa.concat_tables(
        pa.table(pairs).filter(pairs["similarity"] > 0) for pairs in pairs_by_rank
    )
