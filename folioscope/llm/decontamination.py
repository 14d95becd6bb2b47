"""Benchmark decontamination: detect documents that contain text from benchmark items.

Items are stored in a BM25-weighted inverted index. Each document passage is used as a query to retrieve all items
whose score reaches the lower bound for a leak of that item. The passages around each hit are then verified by word
overlap with the item's question and answer. The result is identical to a brute-force check of all passage-item pairs.

Index terms are word bigrams. With unigrams, a passage would score well against many items by chance and nothing
could be pruned. All matching ignores case and punctuation.

Spark computes the weights over the whole benchmark. The index is sent to tasks in bounded-size shards, with one
corpus scan per shard, which avoids shuffling the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from folioscope.llm.documents import (
    ROW_KEY,
    doc_id,
    to_keyed_rows,
    row_key,
    encode_utf8,
)
from folioscope.llm.tasks import (
    Columns,
    flatten_list_column,
    build_list_column,
    map_batches,
    map_partitions,
    staged,
)
from folioscope.llm.wand import InvertedIndex
from folioscope.llm.words import Words, split_on_punctuation, window_hashes
from folioscope.operators.combine import broadcast_if_small, union_tables
from folioscope.sources.workspace import materialize

TERM_WORDS = 2
MIN_MATCH_WORDS = 4

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Tolerance so that floating-point rounding cannot drop a leak that scores exactly the lower bound.
_EPSILON = 1e-9

_LEAKS_SCHEMA = (
    "doc_id bigint, id bigint, digest bigint, item_id bigint, "
    "score double, question_overlap double, answer_overlap double, matched_words bigint"
)


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings. All thresholds are inclusive.

    Passages are sliding windows of `2 * stride` words that start every `stride` words. An item word is matched if it
    is part of a 4-gram that also occurs in the passage, or within one item length of it. An item has leaked if
    `quote_words` of its words match, or if at least `min_words` (all words, for a shorter item) and `min_overlap` of
    its question or answer match. Scores are normalised by the item's maximum score, prorated to `stride` words for
    longer items.
    """

    min_overlap: float = 0.6
    min_words: int = 10
    quote_words: int = 13
    stride: int = 64
    words_per_shard: int = 500_000


DEFAULT_MATCH_CONFIG = MatchConfig()


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`, using the last sentence or line as the answer."""
    text = F.regexp_replace("text", r"(?<!\s)\s++\z", "")
    question = F.coalesce(
        F.nullif(F.regexp_extract(text, r"(?s)\A.*(?:[.?!]\s|\n)", 0), F.lit("")), text
    )
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def find_leaks(
    documents: DataFrame, items: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `question`, `answer`) that leaked into it.

    Each row has `doc_id`, the row key, `item_id`, and the best passage's `score`, `question_overlap`, `answer_overlap`
    (null if that part has no words) and `matched_words`. Null text is treated as empty, and null ids are preserved.
    Text is never truncated. Duplicate rows in either input count once. Items with fewer than four words never match,
    and an empty input produces no rows.
    """
    texts_df = documents.select(
        doc_id(), *row_key(documents), encode_utf8("text").alias("data")
    )
    with staged(documents.sparkSession) as persist_result:
        index_df = materialize(compute_bm25_weights(items, config.stride))
        num_shards = (
            index_df.agg(F.sum(F.size("words"))).first()[0] or 0
        ) // config.words_per_shard + 1
        shards = (
            index_df.filter(F.pmod("item", F.lit(num_shards)) == shard_id).toArrow()
            for shard_id in range(num_shards)
        )
        return persist_result(
            union_tables(
                [
                    materialize(_search_shard(texts_df, shard, config))
                    for shard in shards
                ]
            ).distinct()
        )


def flag_contamination(
    documents: DataFrame, items: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return `doc_id`, `contaminated`, sorted `item_ids` and the maximum `find_leaks` metrics for each input row."""
    metrics = ["score", "question_overlap", "answer_overlap"]
    leaks = find_leaks(documents, items, config).groupBy(*ROW_KEY)
    leaks = leaks.agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        *(F.max(m).alias(m) for m in metrics),
    )
    joined_df = documents.select(doc_id(), *row_key(documents)).join(
        leaks, ROW_KEY, "left"
    )
    flag_exprs = (
        "items is not null as contaminated",
        "coalesce(items, array()) as item_ids",
    )
    return joined_df.selectExpr("doc_id", *flag_exprs, *metrics)


def drop_contaminated(
    documents: DataFrame, items: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all input columns."""
    leaks = find_leaks(documents, items, config).select(*ROW_KEY)
    return (
        to_keyed_rows(documents)
        .join(broadcast_if_small(leaks), ROW_KEY, "left_anti")
        .select("row.*")
    )


def compute_bm25_weights(items: DataFrame, stride: int) -> DataFrame:
    """Return each distinct item's `words`, `terms` and BM25 `weights`, normalised as described in `MatchConfig`."""

    def tokenize(batch: pa.RecordBatch) -> Iterator[Columns]:
        questions = batch["question"].to_pylist()
        answers = batch["answer"].to_pylist()
        parts = split_on_punctuation(
            [part for item in zip(questions, answers, strict=True) for part in item]
        ).words()
        words = Words(parts.hashes, parts.offsets[::2])
        list_cols = (
            build_list_column(hashes.view(np.int64), offsets)
            for hashes, offsets in (words, words.windows(TERM_WORDS))
        )
        yield batch["item"], batch["item_id"], parts.counts()[::2], *list_cols

    item_cols = (
        F.col("item_id").cast("bigint"),
        encode_utf8("question").alias("question"),
        encode_utf8("answer").alias("answer"),
    )
    distinct_df = (
        items.select(*item_cols)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "question", "answer"))
    )
    schema = "item bigint, item_id bigint, question_words bigint, words array<bigint>, terms array<bigint>"
    tokenized_df = materialize(
        map_batches(distinct_df, tokenize, schema).filter(
            F.size("words") >= MIN_MATCH_WORDS
        )
    )
    num_items, mean_length = tokenized_df.selectExpr(
        "count(*)", "ifnull(avg(size(terms)), 1)"
    ).first()

    occurrences_df = tokenized_df.selectExpr(
        "item", "size(terms) as length", "explode(terms) as term"
    )
    tf_df = occurrences_df.groupBy("item", "length", "term").agg(
        F.expr("count(*) as tf")
    )
    idf_df = tf_df.groupBy("term").agg(
        F.expr(f"ln(1 + ({num_items} - count(*) + 0.5D) / (count(*) + 0.5D)) as idf")
    )
    bm25 = (
        F.col("idf")
        * F.col("tf")
        * (K1 + 1)
        / (F.col("tf") + K1 * (1 - B + B * F.col("length") / mean_length))
    )
    max_score = F.sum(bm25).over(Window.partitionBy("item")) * F.least(
        F.lit(1), stride / F.col("length")
    )
    posting = F.struct(
        F.col("term").alias("terms"), (bm25 / max_score).alias("weights")
    ).alias("posting")
    weighted_df = tf_df.join(idf_df, "term").select("item", posting)
    postings_df = weighted_df.groupBy("item").agg(
        F.collect_list("posting").alias("postings")
    )
    return tokenized_df.drop("terms").join(
        postings_df.select("item", "postings.terms", "postings.weights"), "item"
    )


def _search_shard(
    texts_df: DataFrame, shard: pa.Table, config: MatchConfig
) -> DataFrame:
    (terms, offsets), (weights, _) = flatten_list_column(
        shard["terms"]
    ), flatten_list_column(shard["weights"])
    (hashes, word_offsets), item_ids = (
        flatten_list_column(shard["words"]),
        shard["item_id"].to_pylist(),
    )
    terms, item_words, item_indices = (
        terms.view(np.uint64),
        Words(hashes.view(np.uint64), word_offsets),
        offsets_to_parent_indices(offsets),
    )
    posting_spans = [slice(*bounds) for bounds in pairwise(offsets.tolist())]
    question_lengths = shard["question_words"].to_numpy()
    stride = config.stride
    min_scores = [
        _min_leak_score(item_words.of(item), terms[span], weights[span], config)
        for item, span in enumerate(posting_spans)
    ]

    def verify_candidate(doc_hashes: np.ndarray, start: int, item: int) -> tuple | None:
        item_hashes = item_words.of(item)
        span = posting_spans[item]
        match_mask = _matched_word_mask(
            item_hashes,
            doc_hashes[
                max(start - len(item_hashes), 0) : start + 2 * stride + len(item_hashes)
            ],
        )
        part_masks = np.split(match_mask, [question_lengths[item]])
        overlaps = [mask.mean() if len(mask) else None for mask in part_masks]
        num_matched = int(match_mask.sum())
        meets_overlap = max(overlap or 0 for overlap in overlaps) >= config.min_overlap
        if (
            num_matched >= config.quote_words
            or meets_overlap
            and num_matched >= min(config.min_words, len(item_hashes))
        ):
            query_terms = window_hashes(
                doc_hashes[start : start + 2 * stride + TERM_WORDS - 1], TERM_WORDS
            )
            return (
                num_matched,
                math.fsum(weights[span][np.isin(terms[span], query_terms)]),
                *overlaps,
            )
        return None

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = InvertedIndex(
            terms, item_indices, weights / np.array(min_scores)[item_indices]
        )
        ngram_index = HashIndex(item_words.windows(MIN_MATCH_WORDS).hashes)
        for batch in batches:
            words, best_matches = (
                split_on_punctuation(batch["data"].to_pylist()).words(),
                {},
            )
            for doc, start, item in _retrieve(
                index, ngram_index, item_words.counts(), words, stride
            ):
                if match := verify_candidate(words.of(doc), start, item):
                    best_matches[doc, item] = max(
                        match, best_matches.get((doc, item), match)
                    )
            if best_matches:
                rows = batch.select(["doc_id", *ROW_KEY]).take(
                    [doc for doc, _ in best_matches]
                )
                matched_counts, *metrics = zip(*best_matches.values(), strict=True)
                yield *rows.columns, [
                    item_ids[item] for _, item in best_matches
                ], *metrics, matched_counts

    return map_partitions(texts_df, search_partition, _LEAKS_SCHEMA)


def _min_leak_score(
    words: np.ndarray, terms: np.ndarray, weights: np.ndarray, config: MatchConfig
) -> float:
    """Return a lower bound on the best score among the passages spanned by any leak of this item.

    In the worst case, the minimum number of words match in disjoint runs, which yields the fewest bigrams, and those
    bigrams have the item's lowest weights. A repeated bigram scores once, so its weight is split across occurrences.
    """
    min_matched = max(
        min(config.quote_words, config.min_words, len(words)), MIN_MATCH_WORDS
    )
    _, term_freqs = np.unique(window_hashes(words, TERM_WORDS), return_counts=True)
    occurrence_weights = np.sort(
        np.repeat(weights[np.argsort(terms)] / term_freqs, term_freqs)
    )
    min_total_weight = occurrence_weights[
        : min_matched - min_matched // MIN_MATCH_WORDS
    ].sum()
    return (
        min_total_weight
        / (_verification_radius(len(words), config.stride) + 1)
        * (1 - _EPSILON)
    )


def _verification_radius(item_length: int, stride: int) -> int:
    """Return the number of strides verified on each side of a passage. `radius + 1` passages cover the full range."""
    return -(-item_length // stride)


def _retrieve(
    index: InvertedIndex,
    ngram_index: HashIndex,
    item_lengths: np.ndarray,
    words: Words,
    stride: int,
) -> set[tuple[int, int, int]]:
    """Query the index with every passage in a batch and return (document, passage word offset, item) candidates.

    Index weights are divided by each item's minimum leak score, so the threshold is 1. Only bigrams inside a 4-gram
    from `ngram_index` can belong to matched words, so all others are left out of the queries.
    """
    bigrams = words.windows(TERM_WORDS)
    passage_offsets = lengths_to_offsets(
        np.maximum(-(-bigrams.counts() // stride) - 1, 1)
    )
    ngram_starts, _ = ngram_index.find(window_hashes(words.hashes, MIN_MATCH_WORDS))
    docs = np.searchsorted(words.offsets, ngram_starts, side="right") - 1
    within_doc = ngram_starts + MIN_MATCH_WORDS <= words.offsets[docs + 1]
    first_bigrams = (ngram_starts - words.offsets[docs] + bigrams.offsets[docs])[
        within_doc
    ]
    query_positions = np.unique(
        first_bigrams[:, None] + np.arange(MIN_MATCH_WORDS - TERM_WORDS + 1)
    )
    in_vocab, terms = index.find_terms(bigrams.hashes[query_positions])
    docs = np.searchsorted(bigrams.offsets, query_positions[in_vocab], side="right") - 1
    last_passages = (
        passage_offsets[docs]
        + (query_positions[in_vocab] - bigrams.offsets[docs]) // stride
    )
    query_ids = np.append(
        np.maximum(last_passages - 1, passage_offsets[docs]),
        np.minimum(last_passages, passage_offsets[docs + 1] - 1),
    )
    passage_to_doc = offsets_to_parent_indices(passage_offsets)
    candidates = set()
    for passage, item, _ in index.search(query_ids, np.tile(terms, 2), 1.0):
        doc, radius = int(passage_to_doc[passage]), _verification_radius(
            int(item_lengths[item]), stride
        )
        doc_start, doc_end = passage_offsets[doc : doc + 2].tolist()
        neighbours = range(
            max(passage - radius, doc_start), min(passage + radius + 1, doc_end)
        )
        candidates.update(
            (doc, (neighbour - doc_start) * stride, item) for neighbour in neighbours
        )
    return candidates


def _matched_word_mask(item_hashes: np.ndarray, doc_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the item words covered by a 4-gram that also occurs in `doc_hashes`."""
    is_shared = np.isin(
        window_hashes(item_hashes, MIN_MATCH_WORDS),
        window_hashes(doc_hashes, MIN_MATCH_WORDS),
    )
    return np.convolve(is_shared, np.ones(MIN_MATCH_WORDS, bool))
