"""Document scoring with a word n-gram model stored as a sharded Elias-Fano trie.

The model uses interpolated absolute discounting down to an add-one unigram model, with three discounts per order
estimated from the counts of counts (Chen and Goodman, 1998). No n-grams are pruned, so the model is as large as its
training corpus and is never broadcast. Instead it is range-partitioned into shards of equal load, and a frequent
context may span many shards. The distinct n-grams of each document block are shuffled to the shards for lookup, and
the resulting one-byte probabilities and backoff weights are joined back and interpolated.

Texts are split on whitespace and ASCII-lowercased, and an end-of-text token is appended to each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.arrays import (
    lengths_to_offsets,
    compress_arrays,
    segment_sums,
    unpack,
)
from folioscope.llm.ngram_trie import (
    DISCOUNT_CLASSES,
    PROBABILITY_CODEBOOK,
    Shard,
    build_trie_levels,
    extract_ngrams,
    sort_distinct,
    write_shard,
)
from folioscope.llm.tasks import Columns, bucket_count, map_groups, map_rows, staged
from folioscope.llm.token_blocks import (
    Block,
    encode,
    concat_lookup_results,
    build_vocabulary,
    tokenize,
    with_lookup_results,
)
from folioscope.operators.combine import union_tables
from folioscope.operators.ranking import add_row_numbers
from folioscope.sources.workspace import materialize, scratch_folder

ORDER = 3
TOKENS_PER_TASK = 600_000

# Caps the data collected and broadcast (one n-gram per shard). Past this limit, shards get larger instead.
MAX_SHARDS = 2**21
_SAMPLES_PER_SHARD = 32

_SCORES_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


class Unigrams(NamedTuple):
    """Run-length encoded unigram counts, indexed by token id.

    Ids are ordered by count, so N tokens produce fewer than sqrt(2 N) + 2 runs. The first run is the end-of-text
    token and the last is the unknown token.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    def unknown_id(self) -> int:
        return int(self.first_ids[-1])

    def total(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def of(self, token_ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, token_ids, "right") - 1]

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        vocabulary_size = self.unknown_id() if self.counts[0] else 0
        return (counts + 1) / (self.total() + vocabulary_size + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with shards in `folder`. `splitters` holds the starting n-gram of each shard after the first."""

    vocabulary: DataFrame
    unigrams: Unigrams
    splitters: np.ndarray
    folder: str

    def score(
        self, documents: DataFrame, task_size: int = TOKENS_PER_TASK
    ) -> DataFrame:
        """Score new documents. See `train_and_score` for the output schema."""
        spark = documents.sparkSession
        with staged(spark) as persist:
            with staged(spark) as persist_blocks:
                tokenized = tokenize(documents, F.lit(False), task_size)
                blocks = persist_blocks(
                    encode(
                        tokenized,
                        self.vocabulary,
                        self.unigrams.unknown_id(),
                        task_size,
                    )
                )
            return persist(_score(blocks, self.unigrams, self.splitters, self.folder))


def train(
    documents: DataFrame, order: int = ORDER, task_size: int = TOKENS_PER_TASK
) -> LanguageModel:
    """Train a model on all documents. It is stored in the shared scratch folder until the application ends."""
    folder = scratch_folder(documents.sparkSession)
    with staged(documents.sparkSession) as persist:
        vocabulary, unigrams, blocks = _encode_corpus(documents, F.lit(True), task_size)
        splitters = _build_trie(blocks, unigrams, order, task_size, folder)
        return LanguageModel(persist(vocabulary), unigrams, splitters, folder)


def train_and_score(
    documents: DataFrame,
    learn_from: Column,
    order: int = ORDER,
    task_size: int = TOKENS_PER_TASK,
) -> DataFrame:
    """Train a model on the documents where `learn_from` is true, then score all documents.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the log10
    probability of each text under the unigram model (`base_score`) and the full model (`score`).

    A null text is treated as empty and has only the end-of-text token. Texts are never truncated. Duplicate rows are
    each counted, null ids are preserved, and empty input returns no rows. With no training data, all scores are 0.
    The result does not depend on `task_size` or on ties between word counts.
    """
    with staged(documents.sparkSession) as persist:
        folder = scratch_folder(documents.sparkSession)
        _, unigrams, blocks = _encode_corpus(documents, learn_from, task_size)
        return persist(
            _score(
                blocks,
                unigrams,
                _build_trie(blocks, unigrams, order, task_size, folder),
                folder,
            )
        )


def _encode_corpus(
    documents: DataFrame, learn_from: Column, task_size: int
) -> tuple[DataFrame, Unigrams, DataFrame]:
    with staged(documents.sparkSession) as persist:
        blocks = tokenize(documents, learn_from, task_size)
        vocabulary = persist(build_vocabulary(blocks, task_size))
        count_runs = (
            vocabulary.groupBy("count").agg(F.expr("count(*) as words")).toArrow()
        )
        count_runs = count_runs.sort_by([("count", "descending")])
        n_training_texts = (
            blocks.selectExpr("sum(size(filter(learned, chosen -> chosen)))").first()[0]
            or 0
        )
        counts = np.concatenate(
            [[n_training_texts], count_runs["count"].to_numpy(), [0]]
        )
        unigrams = Unigrams(
            lengths_to_offsets(np.append(1, count_runs["words"].to_numpy())), counts
        )
        return (
            vocabulary,
            unigrams,
            persist(encode(blocks, vocabulary, unigrams.unknown_id(), task_size)),
        )


def _training_ngrams(row: dict, order: int) -> np.ndarray:
    block = Block.of(row).training_part()
    return extract_ngrams(block.tokens, block.lengths, order)


def _build_trie(
    blocks: DataFrame, unigrams: Unigrams, order: int, task_size: int, folder: str
) -> np.ndarray:
    """Write the trie shards and return their split points."""
    if order < 2:
        raise ValueError("the order must be at least 2")
    if not unigrams.total():
        return np.zeros((order, 0), np.int64)
    with staged(blocks.sparkSession):
        splitters = _choose_split_points(blocks, unigrams.total(), order, task_size)
        shard_counts = materialize(_count_ngrams(blocks, splitters))
        borders, discounts = _aggregate_statistics(shard_counts, order)

        def build_and_write_shard(row: dict) -> Iterator[Columns]:
            ngrams = unpack(row["grams"])
            border_stats = {
                tuple(node["path"]): node["statistics"] for node in row["borders"]
            }
            yield (
                [
                    write_shard(
                        folder,
                        row["bucket"],
                        build_trie_levels(ngrams[:-1], ngrams[-1]),
                        border_stats,
                        discounts,
                    )
                ],
            )

        shards = shard_counts.select("bucket", "grams").join(
            borders.hint("merge"), "bucket"
        )
        map_rows(shards, build_and_write_shard, "bytes bigint").write.format(
            "noop"
        ).mode("append").save()
    return splitters


def _choose_split_points(
    blocks: DataFrame, n_tokens: int, order: int, task_size: int
) -> np.ndarray:
    """Return quantiles of a sample of the training n-grams. They affect only shard assignment."""
    n_shards = min(bucket_count(blocks.sparkSession, n_tokens, task_size), MAX_SHARDS)
    sample_fraction = min(_SAMPLES_PER_SHARD * n_shards / n_tokens, 1)

    def sample_ngrams(row: dict) -> Iterator[Columns]:
        ngrams = _training_ngrams(row, order)
        yield ngrams.compress(
            np.random.default_rng(row["block"]).random(ngrams.shape[1])
            < sample_fraction,
            axis=1,
        )

    word_cols = [f"word_{i}" for i in range(order)]
    sampled = materialize(
        map_rows(
            blocks, sample_ngrams, ", ".join(f"{name} bigint" for name in word_cols)
        ).distinct()
    )
    quantiles = (
        add_row_numbers(sampled, word_cols, "place")
        .filter(f"place % {_SAMPLES_PER_SHARD} = 0")
        .toArrow()
        .sort_by("place")
    )
    return np.stack([quantiles[name].to_numpy() for name in word_cols])


def _count_ngrams(blocks: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Return one row per shard with its n-gram counts and partial aggregates of the cross-shard statistics."""

    def count_block(row: dict) -> Iterator[Columns]:
        partitions, inverse_indices = sort_distinct(
            _training_ngrams(row, len(splitters)), splitters
        )
        counts = np.split(
            np.bincount(inverse_indices),
            np.cumsum([partition.shape[1] for partition in partitions]),
        )
        payloads = {
            shard_id: compress_arrays(*partition, counts[shard_id])
            for shard_id, partition in enumerate(partitions)
            if partition.size
        }
        yield list(payloads), list(payloads.values())

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = pa.Table.from_batches(batches)
        shard_id = table["bucket"][0].as_py()
        # A lookup can be routed to this shard even though its context first appears in the next shard's first n-gram.
        next_shard_start = np.pad(
            splitters[:, shard_id : shard_id + 1], ((0, 1), (0, 0))
        )
        partial_counts = np.hstack(
            [next_shard_start, *map(unpack, table["grams"].to_pylist())]
        )
        (ngrams,), inverse_indices = sort_distinct(partial_counts[:-1])
        counts = np.bincount(inverse_indices, partial_counts[-1]).astype(np.int64)
        levels = build_trie_levels(ngrams, counts)
        borders = [
            (path, level.statistics[:, node])
            for level in levels
            for path, node in level.borders.items()
        ]
        count_of_counts = np.concatenate(
            [_count_of_counts(level.inner_counts()) for level in levels]
        )
        yield [shard_id], [compress_arrays(*ngrams, counts)], [borders], [
            count_of_counts
        ]

    border_type = "struct<path: array<bigint>, statistics: array<bigint>>"
    schema = f"bucket bigint, grams binary, borders array<{border_type}>, tallies array<bigint>"
    return map_groups(
        map_rows(blocks, count_block, "bucket bigint, grams binary"),
        "bucket",
        merge_counts,
        schema,
    )


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Count the n-grams that occur exactly 1, 2, 3 and 4 times."""
    return np.array(
        [
            np.count_nonzero(counts == frequency)
            for frequency in range(1, DISCOUNT_CLASSES + 2)
        ]
    )


def _aggregate_statistics(
    shard_counts: DataFrame, order: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each shard's `borders` with globally aggregated statistics, and the discounts for orders 2 and up."""
    n_stats = DISCOUNT_CLASSES + 1
    summed_stats = F.array(
        *(F.sum(F.col("statistics")[i]) for i in range(n_stats))
    ).alias("statistics")
    partial_stats = shard_counts.selectExpr("bucket", "inline(borders)")
    border_nodes = materialize(partial_stats.groupBy("path").agg(summed_stats))
    one_hot_class = f"transform(statistics, (value, place) -> bigint(place = least(statistics[0], {DISCOUNT_CLASSES})))"
    parent_increments = border_nodes.selectExpr(
        "slice(path, 1, size(path) - 1) as path", f"{one_hot_class} as statistics"
    )
    global_stats = partial_stats.drop("statistics").join(
        union_tables([border_nodes, parent_increments])
        .groupBy("path")
        .agg(summed_stats),
        "path",
    )
    borders = global_stats.groupBy("bucket").agg(
        F.collect_list(F.struct("path", "statistics")).alias("borders")
    )

    inner_counts = shard_counts.selectExpr("posexplode(tallies) as (cell, ngrams)")
    rare_nodes = border_nodes.filter(f"statistics[0] <= {n_stats}")
    border_counts = rare_nodes.selectExpr(
        f"(size(path) - 1) * {n_stats} + statistics[0] - 1 as cell", "1 as ngrams"
    )
    count_of_counts = [
        n_ngrams
        for _, n_ngrams in sorted(
            union_tables([inner_counts, border_counts])
            .groupBy("cell")
            .sum("ngrams")
            .collect()
        )
    ]
    return borders, np.array(
        [
            estimate_discounts(order_counts)
            for order_counts in np.reshape(count_of_counts, (order, n_stats))[1:]
        ]
    )


def estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for one n-gram order, falling back to 0.5, 1 and 1.5 when there is too little data."""
    frequencies = np.arange(1, DISCOUNT_CLASSES + 1)
    if not count_of_counts.all():
        return frequencies / 2
    estimates = (
        frequencies
        - (frequencies + 1)
        * count_of_counts[0]
        / (count_of_counts[0] + 2 * count_of_counts[1])
        * count_of_counts[1:]
        / count_of_counts[:-1]
    )
    return np.maximum.accumulate(estimates)


def _score(
    blocks: DataFrame, unigrams: Unigrams, splitters: np.ndarray, folder: str
) -> DataFrame:
    order = len(splitters)
    is_trained = unigrams.total() > 0

    def build_requests(row: dict) -> Iterator[Columns]:
        block = Block.of(row)
        partitions, _ = sort_distinct(
            extract_ngrams(block.tokens, block.lengths, order), splitters
        )
        payloads = {
            shard_id: compress_arrays(*partition)
            for shard_id, partition in enumerate(partitions)
            if partition.size and is_trained
        }
        yield [row["block"]] * len(payloads), list(payloads), list(payloads.values())

    def look_up_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = None
        for batch in batches:
            shard = shard or Shard(folder, batch["bucket"][0].as_py())
            requests = [unpack(payload) for payload in batch["grams"].to_pylist()]
            end_offsets = np.cumsum([request.shape[1] for request in requests])
            codes = np.split(
                shard.look_up(np.hstack(requests)), end_offsets[:-1], axis=1
            )
            yield batch["block"], batch["bucket"], [
                compress_arrays(*request_codes) for request_codes in codes
            ]

    def score_block(row: dict) -> Iterator[Columns]:
        block = Block.of(row)
        ngrams = extract_ngrams(block.tokens, block.lengths, order)
        text_offsets = lengths_to_offsets(block.lengths + 1)
        counts = unigrams.of(ngrams[1])
        unigram_probs = smoothed_probs = unigrams.add_one(counts)
        if is_trained:
            inverse_indices = sort_distinct(ngrams)[1]
            codes = concat_lookup_results(row, 2 * order - 2)
            for shift, (weight_codes, probability_codes) in enumerate(
                zip(codes[::2], codes[1::2], strict=True)
            ):
                indices = np.roll(inverse_indices, shift)
                smoothed_probs = (
                    PROBABILITY_CODEBOOK[probability_codes[indices]]
                    + PROBABILITY_CODEBOOK[weight_codes[indices]] * smoothed_probs
                )
        text_sums = (
            segment_sums(values, text_offsets)
            for values in (
                counts > 0,
                np.log10(unigram_probs),
                np.log10(np.minimum(smoothed_probs, 1)),
            )
        )
        yield row["doc_ids"], ~block.learned, block.lengths + 1, *text_sums

    requests = map_rows(
        blocks, build_requests, "block bigint, bucket bigint, grams binary"
    )
    lookup_results = materialize(
        map_groups(
            requests,
            "bucket",
            look_up_ngrams,
            "block bigint, bucket bigint, answer binary",
        )
    )
    return map_rows(
        with_lookup_results(blocks, lookup_results), score_block, _SCORES_SCHEMA
    ).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{unigrams.total()}L as train_tokens",
        "base_score",
        "score",
    )
