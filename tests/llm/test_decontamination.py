import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from folioscope.llm import jobs
from folioscope.llm.arrays import mix64
from folioscope.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contamination,
    split_question_answer,
)
from folioscope.llm.wand import InvertedIndex
from folioscope.sources.workspace import local_table
from tests.llm.support import (
    make_documents_df,
    sorted_tuples,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)

ITEMS = [(n, random_text(n, 20), random_text(1000 + n, 6)) for n in range(1, 40)]


def make_items_df(spark, records):
    return with_clashing_columns(
        local_table(spark, records, "item_id bigint, question string, answer string")
    )


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6), st.floats(0.1, 4))
def test_wand_retrieves_exactly_the_items_above_the_threshold(seed, threshold):
    rng = np.random.default_rng(seed)
    weights = rng.random((30, 90)) * (rng.random((30, 90)) < rng.random((30, 1)) ** 3)
    queries = rng.random((20, 30)) < 0.3
    hashes = mix64(np.arange(1, 31, dtype=np.uint64))
    index = InvertedIndex(
        hashes[weights.nonzero()[0]], weights.nonzero()[1], weights[weights > 0]
    )
    in_index, terms = index.find_terms(hashes[queries.nonzero()[1]])
    actual = {
        (query, item): score
        for query, item, score in index.search(
            queries.nonzero()[0][in_index], terms, threshold
        )
    }
    scores = queries @ weights
    assert actual == pytest.approx(
        {tuple(pair): scores[*pair] for pair in np.argwhere(scores >= threshold)}
    )


def test_score_is_normalized_by_max_bm25_score(spark):
    texts = [random_text(n, 16 + 3 * n, 12) for n in range(8)]
    term_counts = [
        Counter(zip(text.split(), text.split()[1:], strict=False)) for text in texts
    ]
    mean_length = sum(counts.total() for counts in term_counts) / len(term_counts)

    def bm25_weight(term):
        doc_freq = sum(term in counts for counts in term_counts)
        term_freq = term_counts[5][term]
        idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * term_counts[5].total() / mean_length))
        )

    quote = texts[5].split()[:20]
    items = make_items_df(spark, [(n, text, None) for n, text in enumerate(texts)])
    (leak,) = find_leaks(
        make_documents_df(spark, [(1, " ".join(quote))]), items
    ).collect()
    expected = sum(map(bm25_weight, set(zip(quote, quote[1:], strict=False)))) / sum(
        map(bm25_weight, term_counts[5])
    )
    assert (leak.item_id, leak.score, leak.answer_overlap) == (
        5,
        pytest.approx(expected),
        None,
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(words_per_shard=500)])
def test_detects_and_verifies_quotes_at_any_offset(spark, matching):
    _, question, answer = ITEMS[0]
    bigrams = [
        " ".join(pair)
        for pair in zip(question.split(), question.split()[1:], strict=False)
    ]
    records = [
        (n, f"{random_text(500, n)} {question} {answer} {random_text(501, n % 7)}")
        for n in range(200)
    ]
    records += [
        (300, question.upper().replace(" ", "”, “")),
        (301, " gap ".join(bigrams)),
        (302, answer),
        (303, f"{random_text(502, 30_000)} {random_text(503, 600)}"),
        (304, "据说，基金的净值每天计算一次。"),
    ]
    items = [
        *ITEMS,
        ITEMS[0],
        (50, random_text(503, 600), ""),
        (51, None, None),
        (None, "基金的净值每天计算一次", None),
    ]
    leaks = find_leaks(
        make_documents_df(spark, records + edge_case_documents()),
        make_items_df(spark, items),
        matching,
    )
    expected = [(n, 1, 1.0, 1.0) for n in range(200)]
    expected += [(300, 1, 1.0, 0.0), (303, 50, 1.0, None), (304, None, 1.0, None)]
    actual = leaks.select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(expected)


def max_matched_words(text, question, answer, stride):
    """Check every passage by brute force on unhashed words. Return the largest leak's matched word count, or 0."""
    words = text.split()
    item = f"{question} {answer}".split()
    answer_start = len(question.split())
    max_matched = 0
    for start in range(0, max(len(words) - 1 - stride, 1), stride):
        window = words[max(start - len(item), 0) : start + 2 * stride + len(item)]
        ngrams = {tuple(window[i : i + 4]) for i in range(len(window) - 3)}
        matched = {
            i + n
            for i in range(len(item) - 3)
            if tuple(item[i : i + 4]) in ngrams
            for n in range(4)
        }
        spans = [
            span
            for span in (range(answer_start), range(answer_start, len(item)))
            if span
        ]
        overlap = max(len(matched.intersection(span)) / len(span) for span in spans)
        if len(matched) >= 13 or overlap >= 0.6 and len(matched) >= min(10, len(item)):
            max_matched = max(max_matched, len(matched))
    return max_matched


def assert_equals_brute_force(spark, texts, items, stride=64):
    leaks = find_leaks(
        make_documents_df(spark, list(enumerate(texts))),
        make_items_df(spark, items),
        MatchConfig(stride=stride),
    )
    expected = {
        (doc_id, item_id): count
        for doc_id, text in enumerate(texts)
        for item_id, question, answer in items
        if (count := max_matched_words(text, question, answer, stride))
    }
    assert {
        (row.doc_id, row.item_id): row.matched_words for row in leaks.collect()
    } == expected
    return expected


def test_detects_minimum_length_quotes_of_long_item(spark):
    words = [f"word{n}" for n in range(60)]
    items = [*ITEMS[:5], (60, " ".join(words[:50]), " ".join(words[50:]))]
    quotes = [
        *(words[i : i + 13] for i in range(48)),
        words[50:],
        words[:12],
        words[51:],
    ]
    texts = [
        f"{random_text(600, 5 * n)} {' '.join(quote)} {random_text(601, 90)}"
        for n, quote in enumerate(quotes)
    ]
    assert assert_equals_brute_force(spark, texts, items) == {
        (n, 60): 13 for n in range(48)
    } | {(48, 60): 10}


@pytest.mark.parametrize("stride", [64, 8])
def test_matches_brute_force_on_fragmented_quotes_and_repetitive_items(spark, stride):
    rng, items, texts = random.Random(stride), [], []
    for n, (length, period) in enumerate(
        [(5, 5), (12, 12), (30, 1), (40, 5), (60, 60), (64, 64), (150, 150)]
    ):
        words, answer_start = [
            f"item{n}word{i % period}" for i in range(length)
        ], rng.randint(1, length)
        items.append(
            (n, " ".join(words[:answer_start]), " ".join(words[answer_start:]))
        )
        for _ in range(60):
            starts = rng.choices(range(length - 3), k=rng.randint(1, 5))
            quotes = (
                " ".join(words[start : start + rng.randint(4, 7)]) for start in starts
            )
            texts.append(
                " ".join(
                    "gap " * rng.randrange(2 * stride + length) + quote
                    for quote in quotes
                )
            )
    assert assert_equals_brute_force(spark, texts, items, stride)


def test_flag_and_drop_handle_edge_case_rows(spark):
    contaminated = [
        (9008, ITEMS[1][1]),
        (None, f"{ITEMS[3][1]} {ITEMS[2][1]}"),
        (5, ITEMS[1][1]),
        (5, ITEMS[1][1]),
    ]
    documents = make_documents_df(spark, edge_case_documents() + contaminated)
    items = make_items_df(spark, ITEMS)
    flags = flag_contamination(documents, items).collect()
    assert len(flags) == len(edge_case_documents()) + 4
    assert sorted_tuples(
        (row.doc_id, row.item_ids) for row in flags if row.contaminated
    ) == sorted_tuples([(9008, [2]), (None, [3, 4]), (5, [2]), (5, [2])])
    clean_docs = drop_contaminated(documents, items)
    assert clean_docs.dtypes == documents.dtypes
    assert sorted_tuples(
        clean_docs.select("doc_id", "text").collect()
    ) == sorted_tuples(edge_case_documents())


def test_split_uses_last_sentence_as_answer(spark):
    items = local_table(
        spark,
        [(1, "One. Two? Three. \n"), (2, "All of it."), (3, None)],
        "item_id long, text string",
    )
    expected = [(1, "One. Two? ", "Three."), (2, "All of it.", ""), (3, None, None)]
    assert sorted_tuples(split_question_answer(items).collect()) == expected


def test_empty_tables(spark):
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_items_df(spark, ITEMS)
        ).count()
        == 0
    )
    assert (
        find_leaks(
            make_documents_df(spark, edge_case_documents()), make_items_df(spark, [])
        ).count()
        == 0
    )


def test_job_flags_all_exact_matches_with_few_false_positives(spark, tables):
    items = [row.text for row in jobs.read_table(spark, tables, "benchmark").collect()]
    documents = jobs.read_table(spark, tables, "documents").collect()
    expected_ids = {
        row.doc_id for row in documents if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, tables)
        .filter("contaminated")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(expected_ids)
    )
