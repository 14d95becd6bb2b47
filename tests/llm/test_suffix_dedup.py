import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from folioscope.llm import jobs, suffix_dedup
from folioscope.llm.suffix_dedup import remove_repeated_spans, find_repeated_spans
from folioscope.llm.suffix_runs import front_code, merge_runs
from tests.llm.support import (
    make_documents_df,
    sorted_tuples,
    edge_case_documents,
    random_text,
)


def brute_force_suffix_dedup(records, min_length):
    texts = [(text or "").encode() for _, text in records]
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(records, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes


def assert_equals_brute_force(spark, records, min_length, **options):
    actual = find_repeated_spans(
        make_documents_df(spark, records), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in actual
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force_suffix_dedup(records, min_length)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5), min_size=1
        ),
        min_size=1,
    )
)
def test_merge_runs_returns_sort_order_and_lcp_lengths(runs):
    runs = [sorted(run) for run in runs]
    order, lcp_lengths = merge_runs(
        [front_code(np.array(run, np.uint8)) for run in runs], 5
    )
    strings = [string for run in runs for string in run]
    merged = [strings[index] for index in order]
    assert merged == sorted(strings) and sorted(order) == list(range(len(strings)))
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(pair))
        for pair in zip([[], *merged], merged, strict=False)
    ]


def test_boundaries_and_edge_cases(spark):
    passage = random_text(1, 80)
    records = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"({passage[201:400]})"),
        (4, f"{{{passage[201:400]}}}"),
        (5, f"{random_text(2, 50)}#{random_text(3, 10)}!{random_text(2, 50)}"),
        (6, "ab" * 101),
        (7, "cd" * 100),
        (8, "\0" * 150 + "e" * 50),
        (9, "e" * 50 + "\0" * 150),
    ]
    assert_equals_brute_force(spark, records + edge_case_documents(), 200)


def test_dense_overlaps_with_small_alphabet(spark):
    rng = random.Random(5)
    records = [
        (n, "".join(rng.choices("\0a", k=rng.randrange(400)))) for n in range(300)
    ]
    assert_equals_brute_force(spark, records, 21)


def test_splitting_skewed_passages_and_duplicates_preserves_matches(spark, monkeypatch):
    passes = []
    original_sort_pass = suffix_dedup._sort_pass
    monkeypatch.setattr(
        suffix_dedup,
        "_sort_pass",
        lambda *args: passes.append(args[1].reach) or original_sort_pass(*args),
    )
    shared_passage_records = [
        (n, f"{random_text(n, 12, 3)} {random_text(-1, 9)} {random_text(-n, 12, 30)}")
        for n in range(2, 400)
    ]
    duplicate_records = [(n, random_text(0, 30)) for n in range(400, 900)]
    assert_equals_brute_force(
        spark,
        [
            *shared_passage_records,
            *duplicate_records,
            (900, "!" + random_text(0, 30)[7:90]),
        ],
        60,
        merge_size=150,
    )
    assert passes == [30, 1]


def test_span_removal_preserves_utf8_boundaries_and_schema(spark):
    passage = random_text(1, 60)
    records = [
        (1, f"aé{passage}éb"),
        (2, f"cũ{passage}èd"),
        (3, f" {passage}\n"),
        (4, None),
        (5, ""),
        (None, "own"),
    ]
    documents_df = make_documents_df(spark, records)
    deduplicated_df = remove_repeated_spans(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_tuples([(1, "ab"), (2, "cd"), *records[3:]])


def test_empty_table_and_invalid_length(spark):
    assert find_repeated_spans(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="length"):
        find_repeated_spans(make_documents_df(spark, []), 5)


def test_job_matches_brute_force(spark, test_data):
    table = pq.read_table(test_data / "sf0.001" / "documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_suffix_dedup(
            list(zip(table["doc_id"], table["text"], strict=True)), 200
        )
    ]
    assert sorted_tuples(
        jobs.repeated_passages(spark, test_data / "sf0.001").collect()
    ) == sorted_tuples(expected)
