import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folioscope.llm import elias_fano, jobs
from folioscope.llm.arrays import compress_arrays, unpack
from folioscope.llm.language_model import estimate_discounts, train, train_and_score
from folioscope.llm.ngram_trie import PROBABILITY_CODEBOOK, quantise, sort_distinct
from tests.llm.support import (
    assert_matches_sql,
    make_documents_df,
    sorted_tuples,
    edge_case_documents,
    random_text,
    split_into_words,
)

BOUNDARY_TOKEN = " "


class ReferenceModel:
    """Dictionary-based reference implementation of the n-gram language model."""

    def __init__(self, texts, order, rounded=True):
        self.order = order
        self.followers = defaultdict(Counter)
        self.round = (
            (lambda p: p and PROBABILITY_CODEBOOK[quantise(np.array(p))])
            if rounded
            else float
        )
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][token] += 1
        self.discounts, self.weights = {}, {}
        for length in range(1, order):
            count_of_counts = Counter(
                n
                for context, counts in self.followers.items()
                if len(context) == length
                for n in counts.values()
            )
            self.discounts[length] = [
                0,
                *estimate_discounts(
                    np.array([count_of_counts[n] for n in (1, 2, 3, 4)])
                ),
            ]
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        for context in self.totals.keys() - {()}:
            total_discount = sum(
                self.discounts[len(context)][min(n, 3)]
                for n in self.followers[context].values()
            )
            self.weights[context] = self.round(total_discount / self.totals[context])

    def events(self, text):
        tokens = [BOUNDARY_TOKEN, *split_into_words(text, lower=True), BOUNDARY_TOKEN]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        if not history:
            return (self.followers[()][token] + 1) / (
                self.totals.get((), 0) + len(self.followers[()]) + 1
            )
        lower_order_prob = self.probability(history[1:], token)
        if history not in self.totals:
            return lower_order_prob
        count = self.followers[history][token]
        discounted_prob = (
            count - self.discounts[len(history)][min(count, 3)]
        ) / self.totals[history]
        return self.round(discounted_prob) + self.weights[history] * lower_order_prob

    def score(self, text):
        return sum(
            math.log10(min(self.probability(*event), 1)) for event in self.events(text)
        )


def assert_scores(result_df, records, reference_model):
    actual = sorted((repr(row.doc_id), row.score) for row in result_df.collect())
    expected = sorted(
        (repr(doc_id), reference_model.score(text)) for doc_id, text in records
    )
    assert actual == [(doc_id, pytest.approx(score)) for doc_id, score in expected]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**61) | st.integers(0, 50)),
    st.lists(st.integers(0, 2**62) | st.integers(0, 60)),
)
def test_elias_fano_access_and_successor(values, queries):
    values = np.sort(np.array(values, np.int64))
    queries = np.array([*queries, *values], np.int64)
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert np.array_equal(encoded[np.arange(len(values))], values)
    assert np.array_equal(encoded.successor(queries), np.searchsorted(values, queries))
    assert np.array_equal(
        unpack(compress_arrays(values, values // 7)), [values, values // 7]
    )


def test_elias_fano_is_compact():
    assert 64 * len(elias_fano.encode(np.arange(10_000) * 1000)) < 10_000 * (
        2.1 + math.log2(1000)
    )


def test_sorts_ngrams_with_large_vocabulary():
    ngrams = np.random.default_rng(1).integers(3, size=(4, 500)) * 2**35
    (distinct,), inverse_indices = sort_distinct(ngrams)
    assert np.array_equal(distinct, np.unique(ngrams, axis=1)) and np.array_equal(
        distinct[:, inverse_indices], ngrams
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(
        [random_text(n, 30, 25) for n in range(60)], 3, rounded=False
    )
    for history in [(BOUNDARY_TOKEN,), ("w1", "w2"), ("new", "w3"), ("w3", "new")]:
        assert sum(
            model.probability(history, token) for token in [*model.followers[()], "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_skewed_context_across_shards_and_edge_cases(spark, order):
    records = [
        (
            n,
            random_text(n, n % 40, 50).replace(" ", " of THE ")
            + " "
            + random_text(n % 70, 9, 30),
        )
        for n in range(300)
    ]
    records += edge_case_documents()
    result_df = train_and_score(
        make_documents_df(spark, records),
        F.col("doc_id") % 5 != 1,
        order,
        task_size=1000,
    )
    training_texts = [
        text for doc_id, text in records if doc_id is not None and doc_id % 5 != 1
    ]
    assert_scores(result_df, records, ReferenceModel(training_texts, order))


def test_trained_model_scores_new_documents(spark):
    texts = [random_text(n, 30, 25) for n in range(60)]
    records = [
        (1, texts[0]),
        (2, " ".join(reversed(texts[0].split()))),
        (3, "never seen"),
        (4, None),
    ]
    model = train(make_documents_df(spark, enumerate(texts)))
    assert_scores(
        model.score(make_documents_df(spark, records)),
        records,
        ReferenceModel(texts, 3),
    )


def test_empty_training_or_scoring_input(spark):
    untrained_scores_df = train_and_score(
        make_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert sorted_tuples(untrained_scores_df.collect()) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
    assert_scores(
        train_and_score(make_documents_df(spark, [(1, None)]), F.lit(True)),
        [(1, None)],
        ReferenceModel([None], 3),
    )
    assert train_and_score(make_documents_df(spark, []), F.lit(True)).count() == 0


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, tables):
    result_df = jobs.language_model_scores(spark, tables)
    assert_matches_sql(result_df, tables, "unigram_scores")
    baseline_score, score = (
        result_df.filter("held_out").selectExpr("sum(base_score)", "sum(score)").first()
    )
    assert score > baseline_score
