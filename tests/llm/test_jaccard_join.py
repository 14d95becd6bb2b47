import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from folioscope.llm import jobs
from folioscope.llm.arrays import mix64, lengths_to_offsets
from folioscope.llm.components import connected_components
from folioscope.llm.jaccard_join import (
    THRESHOLD,
    drop_near_duplicates,
    near_duplicate_classes,
)
from folioscope.llm.parity_sketch import band_sketches, bit_sketches
from folioscope.llm.words import Words
from tests.llm.support import (
    make_documents_df,
    sorted_tuples,
    edge_case_documents,
    random_text,
    split_into_words,
)


def brute_force_jaccard_join(records, shingle_size=5, threshold=THRESHOLD):
    shingle_sets = []
    for _, text in records:
        words = split_into_words(text, lower=True)
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    labels = list(range(len(records)))
    for i, j in combinations(range(len(records)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, doc_label in zip(
        records, shingle_sets, labels, strict=True
    ):
        member_ids = [
            record[0]
            for record, label in zip(records, labels, strict=True)
            if label == doc_label
        ]
        yield doc_id, len(shingles), min(
            (value for value in member_ids if value is not None), default=None
        )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(3)}"
    return " ".join(words)


def as_words(*hash_sets):
    return Words(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
        lengths_to_offsets([len(hashes) for hashes in hash_sets]),
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.integers(0, 300), min_size=1), st.sets(st.integers(0, 300), min_size=1)
)
def test_hamming_distance_is_lower_bound_on_symmetric_difference(left, right):
    sketches = bit_sketches(
        as_words(
            *(mix64(np.array(list(values), np.uint64)) for values in (left, right))
        )
    )
    assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= len(left ^ right)


@settings(deadline=None, database=None)
@given(st.integers(1, 3000), st.floats(0, 1), st.booleans())
def test_sets_at_threshold_share_required_signatures(
    overlap, split_ratio, skew_to_one_cell
):
    values = np.arange(1, overlap + overlap // 4 + 1, dtype=np.uint64)
    values = mix64(values) >> 20 if skew_to_one_cell else mix64(values)
    num_left_only = int(split_ratio * (overlap // 4))
    sketches = list(
        band_sketches(
            as_words(values[: overlap + num_left_only], values[num_left_only:]),
            THRESHOLD,
        )
    )
    left, right = (
        {
            bands[i]: (set(cells[doc_indices == i]), min_matches[i])
            for bands, min_matches, cells, doc_indices in sketches
            if min_matches[i]
        }
        for i in (0, 1)
    )
    assert any(
        len(left[band][0] & right[band][0]) >= max(left[band][1], right[band][1])
        for band in left.keys() & right
    )


def test_threshold_bands_transitive_matches_and_edge_cases(spark):
    words = random_text(1, 400, 10**9).split()
    shingle_counts = {1: 128, 2: 160, 3: 200, 4: 251, 5: 102, 6: 4, 7: 5, 8: 3}
    records = [
        (doc_id, " ".join(words[: num_shingles + 4]))
        for doc_id, num_shingles in shingle_counts.items()
    ]
    records += [
        (10, "Two  WORDS"),
        (11, "two\nwords"),
        (12, "words two"),
        (13, "É"),
        (14, "é"),
        (None, "two words"),
    ]
    records += edge_case_documents()
    actual = sorted_tuples(
        near_duplicate_classes(make_documents_df(spark, records)).collect()
    )
    assert actual == sorted_tuples(brute_force_jaccard_join(records))
    assert {
        (3, 200, 1),
        (4, 251, 4),
        (5, 102, 5),
        (7, 5, 6),
        (11, 1, 10),
        (14, 1, 14),
        (9002, 0, 9002),
    } <= set(actual)


def test_groups_exceeding_tile_size_match_brute_force(spark):
    records = [
        (n, apply_random_edits(random_text(n % 2, 90), n, n % 5)) for n in range(300)
    ]
    records += [
        (n, f"{random_text(7, 70)} {random_text(n, n % 12)}") for n in range(300, 400)
    ]
    actual = near_duplicate_classes(
        make_documents_df(spark, records), tile_size=3000
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(brute_force_jaccard_join(records))
    assert 20 < len({row.component_id for row in actual}) < 300


def test_custom_shingle_size_and_threshold(spark):
    records = [
        (n, apply_random_edits(random_text(n % 9, 10 + n % 31), n, n % 6))
        for n in range(200)
    ]
    actual = near_duplicate_classes(
        make_documents_df(spark, records), 2, Fraction(9, 20)
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force_jaccard_join(records, 2, Fraction(9, 20))
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = random_text(1, 200)
    records = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (5, None),
        (6, None),
        (None, "own"),
    ]
    documents_df = make_documents_df(spark, records)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_tuples([records[1], *records[4:]])


def test_connected_components_of_long_chains(spark):
    edges_df = (
        spark.range(1, 40)
        .selectExpr("id as node", "id - 1 as root")
        .filter("node != 20")
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (n, n // 20 * 20) for n in range(40) if n % 20
    ]


def test_empty_table(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, test_data):
    table = pq.read_table(test_data / "sf0.001" / "documents.parquet").to_pydict()
    expected = brute_force_jaccard_join(
        list(zip(table["doc_id"], table["text"], strict=True))
    )
    assert sorted_tuples(
        jobs.near_duplicates(spark, test_data / "sf0.001").collect()
    ) == sorted_tuples(expected)
