"""Test partitioned ranking against an in-memory sort, on skewed data where a third of rows share one key and score."""

import random
from bisect import bisect_left
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from folioscope.operators import ranking
from tests.support import rows, make_table

RNG = random.Random(5)
RECORDS = [("hot", 7, f"h{i:04}") for i in range(1500)] + [
    (RNG.choice(["", "a", "hot", "z", "𠮷", None]), RNG.randint(-20, 20), f"m{i:04}")
    for i in range(3000)
]


@pytest.fixture
def members(spark):
    return make_table(spark, "key string, score int, member string", RECORDS)


def rank_within_groups():
    sorted_records = sorted(RECORDS, key=lambda row: (str(row[0]), -row[1], row[2]))
    return {
        row[2]: rank
        for _, group in groupby(sorted_records, lambda row: row[0])
        for rank, row in enumerate(group, 1)
    }


def test_rows_are_numbered_without_gaps(members):
    numbered_df = ranking.add_row_numbers(members, [F.desc("score"), "member"], "place")
    sorted_records = sorted(RECORDS, key=lambda row: (-row[1], row[2]))
    assert rows(numbered_df, "place", "member") == [
        (row_number, row[2]) for row_number, row in enumerate(sorted_records, 1)
    ]


def test_ties_share_rank_across_partitions(members):
    scores = sorted(score for _, score, _ in RECORDS)
    expected = sorted(
        (member, bisect_left(scores, score) + 1, len(scores))
        for _, score, member in RECORDS
    )
    assert (
        rows(
            ranking.rank_with_ties(members, "score", "member"),
            "member",
            "rank",
            "population",
        )
        == expected
    )


def test_hot_key_is_ranked_across_multiple_partitions(spark, members):
    ranked_df = ranking.rank_in_groups(members, ["key"], [F.desc("score"), "member"])
    assert dict(rows(ranked_df, "member", "rank_no")) == rank_within_groups()
    hot_rows_per_partition = [
        spark.read.parquet(path).filter("key = 'hot'").count()
        for path in ranked_df.inputFiles()
    ]
    assert max(hot_rows_per_partition) < 1500


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(members, count):
    top_n_df = ranking.top_n_per_group(
        members, ["key"], [F.desc("score"), "member"], count
    )
    expected = {
        member: rank for member, rank in rank_within_groups().items() if rank <= count
    }
    assert dict(rows(top_n_df, "member", "rank_no")) == expected


def test_empty_input_returns_no_rows(members):
    assert ranking.add_row_numbers(members.limit(0), ["member"], "place").isEmpty()
    assert ranking.rank_in_groups(members.limit(0), ["key"], ["member"]).isEmpty()
