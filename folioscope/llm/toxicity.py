"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names the group it targets, so a naive classifier learns that identity terms are toxic. To counter
this, each labelled sentence containing an identity term is paired with a copy that swaps in another, and the squared
difference of their logits is added to the loss. The model is a sparse logistic regression on words and word prefixes,
with text as its only input. A long text gets the maximum score of its passages, so weak signals do not accumulate and
benign text cannot dilute a toxic passage.

Feature selection, feature extraction and pair generation run in Spark. The weights are fitted on the driver, using
the resulting size-limited matrix.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.arrays import (
    HashIndex,
    changes,
    group_indices_by_label,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    segment_sums,
)
from folioscope.llm.documents import doc_id, encode_utf8
from folioscope.llm.tasks import (
    Columns,
    flatten_list_column,
    build_list_column,
    map_batches,
    staged,
    configure_arrow_batch_size,
)
from folioscope.llm.words import WordSpans, split_on_punctuation
from folioscope.sources.workspace import materialize

THRESHOLD = 0.3
PASSAGE_WORDS = 500

# Neutral identity terms. Terms in the same tuple are interchangeable within a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "straight", "queer", "homosexual", "heterosexual"),
    ("male", "female", "transgender", "trans", "nonbinary"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    (
        "christian",
        "muslim",
        "jewish",
        "buddhist",
        "hindu",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "buddhists",
        "hindus",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "chinese",
        "indian",
        "mexican",
        "russian",
        "german",
        "french",
        "nigerian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("elderly", "teenage", "blind", "deaf", "disabled", "autistic"),
)

# Word prefix lengths, in bytes. Prefix features let words with the same stem share a weight.
_STEM_LENGTHS = (4, 5, 6)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_MAX_EPOCHS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most `max_rows` texts and `max_rows` pairs are collected, with up to `max_features` features.

    A feature is insignificant if, given the number of features tested, its association with toxic texts could be due
    to chance. The L1 `sparsity` penalty zeroes its weight unless it explains texts that no other feature does.
    """

    max_rows: int = 40_000
    max_features: int = 1024
    pairing_weight: float = 1.0
    sparsity: float = 0.7
    ridge: float = 0.2
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class _Matrix(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def collected(cls, table: pa.Table) -> "_Matrix":
        return cls(
            flatten_list_column(table["columns"])[0],
            *flatten_list_column(table["values"]),
        )

    def lists(self) -> tuple[pa.Array, pa.Array]:
        columns = self.columns.astype(np.int32)
        values = self.values.astype(np.float32)
        return build_list_column(columns, self.offsets), build_list_column(
            values, self.offsets
        )

    def by_column(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        rows = offsets_to_parent_indices(self.offsets)
        return {
            column: (rows[indices], self.values[indices])
            for column, indices in group_indices_by_label(self.columns)
        }


_MATRIX_SCHEMA = "columns array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        spans = split_on_punctuation(texts)
        word_counts = np.diff(spans.offsets)
        passage_counts = word_counts // PASSAGE_WORDS + 1
        offsets = lengths_to_offsets(passage_counts)
        text_indices = offsets_to_parent_indices(offsets)
        starts = (
            spans.offsets[text_indices]
            + (np.arange(offsets[-1]) - offsets[text_indices])
            * word_counts[text_indices]
            // passage_counts[text_indices]
        )
        passages = _featurize(
            spans._replace(offsets=np.append(starts, spans.offsets[-1])), self.features
        )
        logits = self.intercept + segment_sums(
            passages.values * self.weights[passages.columns], passages.offsets
        )
        return _sigmoid(np.maximum.reduceat(logits, offsets[:-1]))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null text is scored as empty."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts.to_pylist()))

        return toxicity(encode_utf8(text))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) per row, including duplicates and null IDs."""
    configure_arrow_batch_size(documents.sparkSession)
    scored = documents.select(doc_id(), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    configure_arrow_batch_size(documents.sparkSession)
    return documents.filter(model.score("text") < threshold)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ToxicityModel:
    """Fit the classifier on the documents in `labels` (`doc_id`, `toxic`), hash-sampled to at most `max_rows`.

    Null labels and IDs are ignored. An ID with multiple labels is toxic if any of them is, and duplicate rows count
    once. With no labels or only one class, all texts get the same score, which is 0.1 if there are no labels.
    """
    valid_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = valid_labels.join(documents.select(doc_id()), "doc_id", "left_semi")
    with staged(documents.sparkSession):
        sampled_labels = materialize(
            valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.max_rows)
        )
        examples = documents.select(doc_id(), encode_utf8("text").alias("data")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = materialize(
            examples.groupBy("doc_id", "toxic").agg(F.max("data").alias("data"))
        )
        features, is_insignificant = _select_features(examples, config.max_features)

        def extract_features(batch: pa.RecordBatch) -> Iterator[Columns]:
            matrix = _featurize(
                split_on_punctuation(batch["data"].to_pylist()), features
            )
            yield batch["doc_id"], batch["toxic"], *matrix.lists()

        feature_rows = map_batches(
            examples,
            extract_features,
            f"doc_id bigint, toxic boolean, {_MATRIX_SCHEMA}",
        ).toArrow()
        deltas = _counterfactual_deltas(examples, features, config.identity_terms)
        pairs = (
            deltas.orderBy(F.desc("count"), "columns", "values")
            .limit(config.max_rows)
            .toArrow()
        )
    return ToxicityModel(
        features, *_fit(feature_rows.sort_by("doc_id"), pairs, is_insignificant, config)
    )


def swap_identities(
    text: str, term_groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lowercased (original, counterfactual) sentence pairs, swapping identity terms within their term group."""
    term_lookup = {
        term: (group, position)
        for group in term_groups
        if len(group) > 1
        for position, term in enumerate(group)
    }
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        sentence_hash = zlib.crc32(sentence.encode())
        tokens = re.split(r"(\w+)", sentence)
        for index, token in enumerate(tokens):
            if token in term_lookup:
                group, position = term_lookup[token]
                tokens[index] = group[
                    (position + 1 + sentence_hash % (len(group) - 1)) % len(group)
                ]
        if (swapped := "".join(tokens)) != sentence:
            yield sentence, swapped


def _iter_feature_hashes(spans: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (feature hashes, text indices) for whole words, then for each prefix length."""
    text_indices = offsets_to_parent_indices(spans.offsets)
    yield spans.words().hashes, text_indices
    for length in _STEM_LENGTHS:
        long_enough = spans.lengths >= length
        yield ~spans.words(length).hashes[long_enough], text_indices[long_enough]


def _featurize(spans: WordSpans, features: np.ndarray) -> _Matrix:
    """Build a sparse matrix of log(1 + count) for each feature in each text."""
    index = HashIndex(features)
    width = max(len(features), 1)
    flat_indices = []
    for hashes, text_indices in _iter_feature_hashes(spans):
        found, columns = index.find(hashes)
        flat_indices.append(text_indices[found] * width + columns)
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return _Matrix(
        flat_indices % width,
        np.log1p(counts),
        np.searchsorted(flat_indices // width, np.arange(len(spans.offsets))),
    )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by descending likelihood ratio for toxicity, and a mask of the insignificant ones."""

    def count_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for hashes, text_indices in _iter_feature_hashes(
            split_on_punctuation(batch["data"].to_pylist())
        ):
            features, columns = np.unique(hashes, return_inverse=True)
            flat_indices = np.sort(columns * len(batch) + text_indices)
            columns, text_indices = np.divmod(
                flat_indices[changes(flat_indices)], len(batch)
            )
            offsets = run_offsets(changes(columns))
            yield features.view(np.int64), np.diff(offsets), segment_sums(
                is_toxic[text_indices], offsets
            )

    base_rate = examples.selectExpr(
        "(count_if(toxic) + 0.5d) / (count(*) + 1)"
    ).first()[0]
    stats = map_batches(
        examples, count_features, "feature bigint, texts bigint, toxic bigint"
    ).groupBy("feature")
    stats = materialize(
        stats.agg(
            F.expr("sum(texts) as n"), F.expr("sum(toxic) / sum(texts) as p")
        ).filter("n > 1")
    )
    log_likelihood_ratio = F.expr(
        f"n * (p * ln(p / {base_rate}d) + if(p < 1, (1 - p) * ln((1 - p) / (1 - {base_rate}d)), 0))"
    )
    candidates = stats.filter(F.col("p") > base_rate).withColumn(
        "evidence", log_likelihood_ratio
    )
    top_features = (
        candidates.orderBy(F.desc("evidence"), "feature").limit(max_features).toArrow()
    )
    return top_features["feature"].to_numpy().view(np.uint64), top_features[
        "evidence"
    ].to_numpy() < np.log1p(stats.count())


def _counterfactual_deltas(
    examples: DataFrame, features: np.ndarray, term_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the distinct per-sentence feature deltas caused by swapping identity terms, each with its `count`."""
    term_hashes = (
        split_on_punctuation([term.encode() for group in term_groups for term in group])
        .words()
        .hashes
    )
    width = max(len(features), 1)

    def compute_deltas(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = batch["data"].to_pylist()
        words = split_on_punctuation(texts).words()
        matched_indices = np.unique(
            offsets_to_parent_indices(words.offsets)[
                HashIndex(term_hashes).find(words.hashes)[0]
            ]
        )
        pairs = [
            pair
            for index in matched_indices
            for pair in swap_identities(
                texts[index].decode(errors="replace"), term_groups
            )
        ]
        matrix = _featurize(
            split_on_punctuation(
                [sentence.encode() for pair in pairs for sentence in pair]
            ),
            features,
        )
        pair_indices, is_swapped = np.divmod(
            offsets_to_parent_indices(matrix.offsets), 2
        )
        flat_indices, inverse = np.unique(
            pair_indices * width + matrix.columns, return_inverse=True
        )
        deltas = np.bincount(inverse, matrix.values * (2 * is_swapped - 1))
        pair_indices, columns = np.divmod(flat_indices[deltas != 0], width)
        yield _Matrix(
            columns, deltas[deltas != 0], run_offsets(changes(pair_indices))
        ).lists()

    return (
        map_batches(examples.select("data"), compute_deltas, _MATRIX_SCHEMA)
        .groupBy("columns", "values")
        .count()
    )


def _fit(
    feature_rows: pa.Table,
    pairs: pa.Table,
    is_insignificant: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimize log loss plus the pairing and elastic net penalties by coordinate descent with clipped Newton steps.

    Weights are constrained to be non-negative. The intercept's prior is one pseudo-document with a label of 0.1.
    """
    labels = feature_rows["toxic"].to_numpy()
    pair_weights = 2 * config.pairing_weight * pairs["count"].to_numpy()
    text_columns = _Matrix.collected(feature_rows).by_column()
    pair_columns = _Matrix.collected(pairs).by_column()
    intercept = float(np.log((labels.sum() + 0.1) / ((~labels).sum() + 0.9)))
    l1_penalties = config.sparsity * is_insignificant
    weights = np.zeros(len(l1_penalties))
    logits = np.full(len(labels), intercept)
    logit_diffs = np.zeros(len(pair_weights))
    empty_column = np.zeros(0, np.int64), np.zeros(0)
    for _ in range(_MAX_EPOCHS):
        previous_weights = weights.copy()
        for feature, (text_indices, values) in text_columns.items():
            (pair_indices, deltas), weight = (
                pair_columns.get(feature, empty_column),
                weights[feature],
            )
            probs = _sigmoid(logits[text_indices])
            weighted_deltas = pair_weights[pair_indices] * deltas
            gradient = (
                values @ (probs - labels[text_indices])
                + weighted_deltas @ logit_diffs[pair_indices]
                + config.ridge * weight
            )
            hessian = (
                values**2 @ (probs * (1 - probs))
                + weighted_deltas @ deltas
                + config.ridge
            )
            step = max(
                min(-(gradient + l1_penalties[feature]) / hessian, 1), -1, -weight
            )
            if step:
                weights[feature] += step
                logits[text_indices] += step * values
                logit_diffs[pair_indices] += step * deltas
        probs = _sigmoid(np.append(logits, intercept))
        step = float(
            np.clip((labels.sum() + 0.1 - probs.sum()) / (probs @ (1 - probs)), -1, 1)
        )
        intercept = intercept + step
        logits = logits + step
        if np.abs(weights - previous_weights).max(initial=abs(step)) < 0.01:
            break
    return weights, intercept


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
