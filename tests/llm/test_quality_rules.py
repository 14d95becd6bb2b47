from collections import Counter

import numpy as np
import pytest

from folioscope.llm import jobs
from folioscope.llm.quality_rules import fit_beta_prior, evaluate_document_quality
from folioscope.sources.workspace import local_table
from tests.llm.support import (
    assert_matches_sql,
    make_documents_df,
    sorted_tuples,
    edge_case_documents,
    random_text,
    split_into_words,
)


def brute_force_quality_metrics(doc_id, text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_thresholds_and_edge_cases(spark):
    records = [
        (1, random_text(1, 19)),
        (2, random_text(1, 20)),
        (3, f"{random_text(2, 9)} {random_text(3, 42)} {random_text(2, 9)}"),
        (4, f"{random_text(2, 9)} {random_text(3, 41)} {random_text(2, 9)}"),
        (5, "a " * 8),
        (6, "a " * 9),
        (7, "<é>\n<é>\n<é> \n\n \n \n<É>\r\n#*$%&|\u00a0\n<é>"),
        *edge_case_documents(),
    ]
    actual = [
        row[:7]
        for row in evaluate_document_quality(
            make_documents_df(spark, records), "host"
        ).collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force_quality_metrics(*record) for record in records
    )
    assert [row[-1] for row in sorted_tuples(actual)[1:5]] == [True, False, False, True]


def test_rejects_low_quality_host_unless_sample_is_small(spark):
    hosts = [(f"good{n}", 90 - n, 10 + n) for n in range(20)] + [
        ("bad", 30, 70),
        ("small", 1, 2),
        (None, 2, 50),
    ]
    texts = [
        (host, text)
        for host, num_passed, num_failed in hosts
        for text in [random_text(1, 30)] * num_passed + ["junk"] * num_failed
    ]
    documents_df = local_table(
        spark,
        [(n, *row) for n, row in enumerate(texts)],
        "doc_id long, site string, text string",
    )
    retained_counts = dict(
        evaluate_document_quality(documents_df, "site")
        .filter("kept")
        .groupBy("host")
        .count()
        .collect()
    )
    assert retained_counts == {
        host: num_passed for host, num_passed, _ in hosts if host != "bad"
    }


def test_fit_beta_prior_recovers_parameters_from_sampled_hosts(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 200, 5000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 12, 5000)).tolist(), strict=True
    )
    assert fit_beta_prior(
        local_table(spark, counts, "n_documents long, n_failed long")
    ) == pytest.approx((3, 12), 0.15)


def test_empty_table(spark):
    assert evaluate_document_quality(make_documents_df(spark, []), "host").count() == 0


def test_job_matches_reference_sql(spark, tables):
    assert_matches_sql(jobs.quality_verdicts(spark, tables), tables, "quality_measures")
