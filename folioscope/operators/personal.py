"""Top-k recommendations of unpurchased funds for each customer.

Customers outnumber funds by orders of magnitude. Each task scores its customers against the broadcast funds and emits
only the top k, so the full cross join is never materialized. Funds that exceed the broadcast limit are split across
multiple passes.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.combine import (
    BROADCAST_LIMIT_BYTES,
    estimate_size_bytes,
    union_tables,
)
from folioscope.operators.ranking import top_n_per_group
from folioscope.sources.workspace import materialize

FundData = TypeVar("FundData")

# Target number of cells (customers x funds) in one block of the score matrix.
_BLOCK_CELLS = 1 << 20


def personal_fund_ranking(
    interests: DataFrame,
    fund_tags: DataFrame,
    tag_index: DataFrame,
    purchases: DataFrame,
    k: int,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return each customer's top `k` unpurchased funds by positive dot product of tag weights and `interests`.

    Scores and weights are scaled to integers (by 100 and 10,000), so that equal matches tie exactly. Ties are broken
    by ascending fund code.
    """
    entries = interests.filter("score != 0").selectExpr(
        "uid", "position", "bigint(score * 100) as score"
    )
    weights = materialize(
        fund_tags.join(tag_index, "tag")
        .groupBy("position", "fund_code")
        .agg(F.expr("bigint(sum(weight) * 10000) as weight"))
        .filter("weight != 0")
    )
    customers = entries.groupBy("uid").agg(
        F.expr("collect_list(struct(position, score)) as entries")
    )
    num_buckets = estimate_size_bytes(weights) // broadcast_limit + 1
    buckets = (
        weights.filter(f"pmod(xxhash64(fund_code), {num_buckets}) = {i}")
        for i in range(num_buckets)
    )
    top_k = merge_top_k(
        [_match_funds_by_tags(customers, bucket, purchases, k) for bucket in buckets], k
    )
    return top_k.selectExpr("uid", "rank_no", "fund_code", "score / 1e6 as match_score")


def merge_top_k(partial_results: Sequence[DataFrame], k: int) -> DataFrame:
    """Merge `top_k_unpurchased_funds` results for disjoint sets of funds into an overall top `k` per customer."""
    if len(partial_results) == 1:
        return partial_results[0]
    return top_n_per_group(
        union_tables(partial_results), ["uid"], [F.desc("score"), "fund_code"], k
    )


def top_k_unpurchased_funds(
    customers: DataFrame,
    purchases: DataFrame,
    fund_codes: pa.Array,
    fund_data: FundData,
    score_block: Callable[[pa.RecordBatch, FundData], np.ndarray],
    k: int,
) -> DataFrame:
    """Return `uid`, `rank_no`, `fund_code` and `score` for each customer's top `k` funds not in `purchases`.

    The caller must ensure that the funds fit in memory. `score_block` returns a matrix with a row per customer and a
    column per fund code, using `-inf` for ineligible funds. Ties are broken by position in `fund_codes`.
    """
    broadcast_funds = customers.sparkSession.sparkContext.broadcast(
        (fund_codes, fund_data)
    )

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, data = broadcast_funds.value
        for batch in batches if len(codes) else ():
            block_rows = max(1, _BLOCK_CELLS // len(codes))
            for start in range(0, batch.num_rows, block_rows):
                block = batch.slice(start, block_rows)
                yield from _select_top_k(block, codes, score_block(block, data), k)

    purchased_funds = purchases.groupBy("uid").agg(
        F.expr("collect_set(fund_code) as bought")
    )
    return customers.join(purchased_funds, "uid", "left").mapInArrow(
        rank_batches, "uid string, rank_no int, fund_code string, score double"
    )


def _select_top_k(
    block: pa.RecordBatch, codes: pa.Array, scores: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    purchased_cols = pc.index_in(block["bought"].flatten(), codes)
    buyer_rows = pc.list_parent_indices(block["bought"]).filter(
        purchased_cols.is_valid()
    )
    scores[buyer_rows.to_numpy(), purchased_cols.drop_null().to_numpy()] = -np.inf
    rows = np.arange(block.num_rows)
    for rank in range(1, min(k, len(codes)) + 1):
        best_cols = scores.argmax(axis=1)
        recommendations = {
            "uid": block["uid"],
            "rank_no": np.full(len(rows), rank, np.int32),
            "fund_code": codes.take(best_cols),
            "score": scores[rows, best_cols],
        }
        yield pa.record_batch(recommendations).filter(
            recommendations["score"] > -np.inf
        )
        scores[rows, best_cols] = -np.inf


def _match_funds_by_tags(
    customers: DataFrame, weights: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    table = weights.toArrow().sort_by("position")
    codes = table["fund_code"].unique().sort()
    fund_indices = pc.index_in(table["fund_code"], codes).to_numpy()
    postings = (
        table["position"].to_numpy(),
        fund_indices,
        table["weight"].to_numpy().astype(float),
        len(codes),
    )
    return top_k_unpurchased_funds(
        customers, purchases, codes, postings, _sparse_products, k
    )


def _sparse_products(block: pa.RecordBatch, postings: tuple) -> np.ndarray:
    """Compute sparse dot products of customer interests and fund weights. `postings` must be sorted by tag position."""
    positions, fund_indices, weights, fund_count = postings
    entry_positions, entry_scores = (
        field.to_numpy() for field in block["entries"].flatten().flatten()
    )
    starts = np.searchsorted(positions, entry_positions)
    lengths = np.searchsorted(positions, entry_positions, side="right") - starts
    matches = np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )
    cells = (
        np.repeat(
            pc.list_parent_indices(block["entries"]).to_numpy() * fund_count, lengths
        )
        + fund_indices[matches]
    )
    sums = np.bincount(
        cells,
        np.repeat(entry_scores, lengths) * weights[matches],
        block.num_rows * fund_count,
    )
    return np.where(sums > 0, sums, -np.inf).reshape(block.num_rows, fund_count)
