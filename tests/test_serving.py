import json
from pathlib import Path

import pytest

from folioscope.operators import records, scored_sets
from folioscope.operators.scored_sets import Page, Range
from folioscope.plans.serving import ServingRecords
from folioscope.sources.warehouse import Warehouse
from tests.cache_log import apply_in_order, random_log
from tests.support import make_raw_table, rows, make_table


@pytest.fixture
def sets(spark):
    members = [
        ("k", "a", 5),
        ("k", "b", 5),
        ("k", "c", 0),
        ("k", "d", -2),
        ("k", "e", 9),
        ("small", "a", -1),
    ]
    return make_table(
        spark, "cache_key string, member string, score decimal(18,4)", members
    )


def fields(spark, **values):
    field_rows = [("profile:1", name, value) for name, value in values.items()]
    return make_table(
        spark, "cache_key string, field_name string, field_value string", field_rows
    )


@pytest.mark.parametrize("seed", range(3))
def test_change_log_aggregation_matches_sequential_replay(spark, seed):
    log = random_log(seed)
    changes_df = make_raw_table(spark, "cache_changes", log)
    expected_scores, expected_fields = apply_in_order(log)
    assert rows(scored_sets.accumulate_scores(changes_df)) == expected_scores
    assert rows(records.merge_profile_fields(changes_df)) == expected_fields


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (Page(1), [("k", 1, "e", 5), ("small", 1, "a", 1)]),
        (Page(2, offset=1), [("k", 2, "b", 5), ("k", 3, "a", 5)]),
        (
            Page(
                9, scores=Range(-2, 5, include_high=False), descending=False, offset=1
            ),
            [("k", 2, "c", 2)],
        ),
        (
            Page(1, members=Range("a", "c", include_low=False), order_by="member"),
            [("k", 1, "c", 2)],
        ),
    ],
)
def test_top_k_per_key_pagination(sets, page, expected):
    assert (
        rows(
            scored_sets.top_k_per_key(sets, page),
            "cache_key",
            "rank_no",
            "member",
            "range_size",
        )
        == expected
    )


def test_page_rejects_negative_offset():
    with pytest.raises(ValueError, match="not a valid page"):
        Page(5, offset=-1)


def test_set_summaries_include_negative_scores(sets):
    assert rows(scored_sets.set_summaries(sets)) == [
        ("k", 5, 17, "e", 9),
        ("small", 1, -1, "a", -1),
    ]


def test_trim_sets_is_idempotent(sets):
    trimmed_df = scored_sets.trim_sets(sets, 2).filter("kept").select(*sets.columns)
    assert rows(trimmed_df) == [("k", "b", 5), ("k", "e", 9), ("small", "a", -1)]
    assert scored_sets.trim_sets(trimmed_df, 2).filter("not kept").isEmpty()


def test_evict_range_splits_retained_and_evicted_members(sets):
    retained_df, evicted_df = scored_sets.evict_range(sets, Range(0, 5))
    assert rows(evicted_df, "member") == [("a",), ("b",), ("c",)]
    assert sorted(rows(retained_df) + rows(evicted_df)) == rows(sets)


def test_merge_profiles_update_and_fill_modes(spark):
    base_df = fields(spark, blank="", note="old", same="x", untouched="u")
    patch_df = fields(
        spark, blank="b", note="", same="x", added="new", empty="", nothing=None
    )
    assert rows(
        records.merge_profiles(base_df, patch_df, "update").drop("cache_key")
    ) == [
        ("added", "new", "inserted"),
        ("blank", "b", "updated"),
        ("note", "old", "kept"),
        ("same", "x", "updated"),
        ("untouched", "u", "kept"),
    ]
    filled_df = records.merge_profiles(base_df, patch_df, "fill")
    assert rows(filled_df.filter("action = 'kept'").drop("action")) == rows(base_df)
    assert rows(
        filled_df.filter("action = 'inserted'"), "field_name", "field_value"
    ) == [("added", "new"), ("empty", "")]


def test_serving_records_persist_across_runs_and_export_as_json(spark, tmp_path):
    # Synthetic adviser note containing characters that require JSON escaping.
    note = {
        "cache_key": "profile:1",
        "member": "note",
        "command": "update",
        "field_value": '"稳健"\n',
        "change_id": 1,
    }
    changes_df = make_raw_table(spark, "cache_changes", [note])
    for action in ("inserted", "updated"):
        serving_records = ServingRecords(Warehouse(spark, tmp_path), changes_df)
        merged_df = serving_records.merge(fields(spark, is_push="1"), "update")
        assert rows(merged_df, "field_name", "action") == [
            ("is_push", action),
            ("note", "kept"),
        ]
        lines = [
            line
            for part_file in Path(serving_records.export_json()).glob("*.json")
            for line in part_file.read_bytes().splitlines()
        ]
        assert list(map(json.loads, lines)) == [
            {
                "cache_key": "profile:1",
                "fields": {"is_push": "1", "note": note["field_value"]},
            }
        ]


@pytest.mark.parametrize("mode", ["update", "fill"])
def test_subsequent_run_applies_new_and_late_arriving_changes(spark, tmp_path, mode):
    def make_serving_records(*changes):
        columns = ("change_id", "command", "member", "field_value")
        log = [
            {"cache_key": "profile:1", **dict(zip(columns, change, strict=True))}
            for change in changes
        ]
        return ServingRecords(
            Warehouse(spark, tmp_path), make_raw_table(spark, "cache_changes", log)
        )

    initial_changes = [
        (10, "update", "note", "old"),
        (11, "update", "channel", "app"),
        (12, "fill", "tier", "b"),
    ]
    make_serving_records(*initial_changes).merge(
        fields(spark, published="1", withdrawn="1"), mode
    )
    new_changes = [
        (20, "update", "note", "new"),
        (21, "delete", "channel", None),
        (22, "delete", "withdrawn", None),
    ]
    late_changes = [(5, "fill", "tier", "a"), (6, "update", "note", "older")]
    second_run = make_serving_records(*initial_changes, *new_changes, *late_changes)
    expected = {"is_push": "0", "note": "new", "published": "1", "tier": "a"}
    assert (
        dict(
            rows(
                second_run.merge(fields(spark, is_push="0"), mode),
                "field_name",
                "field_value",
            )
        )
        == expected
    )
    assert spark.read.json(second_run.export_json()).first().fields.asDict() == expected
