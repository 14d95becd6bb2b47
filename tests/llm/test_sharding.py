import random
import zlib
from collections import Counter, defaultdict

import pytest

from folioscope.llm import jobs
from folioscope.llm.sharding import assign_shards
from folioscope.sources.workspace import local_table
from tests.llm.support import make_documents_df, sorted_tuples, edge_case_documents


def assert_balanced_contiguous_shards(assignments, num_shards):
    sizes = Counter(row.shard for row in assignments)
    assert set(sizes) <= set(range(num_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    expected_slots = {(shard, slot) for shard in sizes for slot in range(sizes[shard])}
    assert {(row.shard, row.slot) for row in assignments} == expected_slots


def test_skewed_group_and_edge_cases(spark):
    records = [
        (n, "hot" if n % 3 == 0 else f"own {n}") for n in range(600)
    ] + edge_case_documents()
    assignments = assign_shards(make_documents_df(spark, records), 7).collect()
    assert_balanced_contiguous_shards(assignments, 7)
    assert (
        len({row.shard for row in assignments if row.text_crc32 == zlib.crc32(b"hot")})
        == 3
    )
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    assert sorted_tuples(row[:3] for row in assignments) == sorted_tuples(
        (n, len(text), zlib.crc32(text)) for n, text in texts
    )
    assert sorted_tuples(assignments) == sorted_tuples(
        assign_shards(make_documents_df(spark, records[::-1]), 7).collect()
    )


@pytest.mark.parametrize("sizes", [[51], [400, 40, 3, 2], [170, 120, 120, 51], [1200]])
def test_oversized_groups_span_minimum_number_of_shards(spark, sizes):
    texts = [
        f"group {group}"
        for group, group_size in enumerate(sizes)
        for _ in range(group_size)
    ]
    texts += [f"own {n}" for n in range(24 * 50 - len(texts))]
    assignments = assign_shards(
        make_documents_df(spark, list(enumerate(texts))), 24
    ).collect()
    shards_by_text = defaultdict(set)
    assert_balanced_contiguous_shards(assignments, 24)
    assert sorted(row.doc_id for row in assignments) == list(range(len(texts)))
    for row in assignments:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert [len(shards_by_text[f"group {group}"]) for group in range(len(sizes))] == [
        -(-group_size // 50) for group_size in sizes
    ]


def test_label_propagation_reduces_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(1)
    edges = [(n, rng.randrange(25) * 16 + n % 16) for n in range(400) for _ in range(4)]
    edges_df = local_table(
        spark, [*edges, (None, 1), (1, 999)], "doc_id long, other_id long"
    )
    documents_df = make_documents_df(spark, [(n, f"own {n}") for n in range(400)])

    def count_cut_edges(num_iterations):
        assignments = assign_shards(documents_df, 4, edges_df, num_iterations).collect()
        assert_balanced_contiguous_shards(assignments, 4)
        shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
        return sum(
            shard_by_doc_id[source] != shard_by_doc_id[target]
            for source, target in edges
        )

    assert count_cut_edges(6) < 0.5 * count_cut_edges(0)


def test_fewer_rows_than_shards_and_empty_table(spark):
    assert_balanced_contiguous_shards(
        assign_shards(
            make_documents_df(spark, [(1, "a"), (2, "a"), (3, None)]), 24
        ).collect(),
        24,
    )
    assert assign_shards(make_documents_df(spark, []), 24).count() == 0


def test_job_assigns_duplicate_texts_to_same_shard(spark, tables):
    assignments = jobs.balanced_shards(spark, tables).collect()
    shards_by_text = defaultdict(set)
    assert_balanced_contiguous_shards(assignments, 24)
    texts = {
        row.doc_id: row.text
        for row in jobs.read_table(spark, tables, "documents").collect()
    }
    assert {row.doc_id: row.size for row in assignments} == {
        n: len(text.encode()) + 8 for n, text in texts.items()
    }
    for row in assignments:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
