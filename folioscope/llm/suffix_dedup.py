"""Exact substring deduplication: remove all bytes covered by a long repeated substring, using a distributed suffix sort.

1. Sample about one suffix in fifty as an anchor, such that equal substrings contain the same anchor. Anchors whose
   key (their leading bytes) is unique cannot be part of a repeat and are filtered out before the sort.
2. Each task sorts its anchors into runs, one per bucket, and front-codes them. Buckets are derived from the key
   hash, so no range boundaries need to be sampled.
3. Each bucket merges its runs with a loser tree that tracks longest common prefixes (LCP). From the resulting suffix
   array it induces the order of the unsampled suffixes preceding the anchors, and emits adjacent equal substrings.

The result matches that of a full suffix array, and every repeat is verified by byte comparison. Skew handling bounds
the number of anchors per task: frequent contexts are salted across several buckets, and the text around a key with
too many distinct contexts is sorted in a second pass that uses every suffix as its own key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.arrays import group_indices_by_label, offsets_to_parent_indices
from folioscope.llm.documents import (
    ROW_KEY,
    doc_id,
    to_keyed_rows,
    row_key,
    encode_utf8,
)
from folioscope.llm.repeats import find_duplicate_records
from folioscope.llm.suffix_runs import (
    PaddedTexts,
    AnchorSampling,
    front_code,
    induce_repeats,
    merge_runs,
    argsort_rows,
)
from folioscope.llm.tasks import (
    Columns,
    bucket_count,
    flatten_list_column,
    map_batches,
    map_groups,
    staged,
)
from folioscope.operators.combine import broadcast_if_small, union_tables
from folioscope.sources.workspace import materialize

MIN_LENGTH = 200
ANCHORS_PER_MERGE = 40_000


def find_repeated_spans(
    documents: DataFrame, length: int = MIN_LENGTH, merge_size: int = ANCHORS_PER_MERGE
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the repeated `spans` and `kept` (the bytes outside the spans) for each row.

    Spans are zero-based, half-open [`start`, `end`) ranges of UTF-8 bytes. Each is a maximal range covered by
    substrings of `length` bytes that also occur at another position, in the same text or another. Every occurrence is
    removed, so no tie-breaking is needed, and duplicate rows count as repeats. Null text is treated as empty, null IDs
    are preserved, and empty input returns no rows. Texts are never truncated. `merge_size` affects only the plan.
    """
    texts = documents.select(
        doc_id(), *row_key(documents), encode_utf8("text").alias("data")
    )
    return texts.join(
        _find_spans(documents, length, merge_size), ROW_KEY, "left"
    ).select(
        "doc_id",
        F.expr("bigint(length(data)) as n_bytes"),
        F.expr(
            "coalesce(zip_with(starts, ends, (start, end) -> struct(start, end)), array()) as spans"
        ),
        F.coalesce(
            F.array_join(_slices_outside_spans(), "").cast("binary"), "data"
        ).alias("kept"),
    )


def remove_repeated_spans(
    documents: DataFrame, length: int = MIN_LENGTH, merge_size: int = ANCHORS_PER_MERGE
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, preserving all other columns.

    A character that partially overlaps a span is removed entirely. Documents reduced to whitespace are dropped.
    Documents without spans are returned unchanged, even if their text is null or empty.
    """
    rows = to_keyed_rows(documents).select(
        *ROW_KEY,
        F.expr("binary(row.text) as data"),
        F.col("row").withField("text", F.lit("")).alias("row"),
    )
    text = F.coalesce(
        F.array_join(F.transform(_slices_outside_spans(), _trim_partial_utf8), ""),
        F.col("data").cast("string"),
    )
    deduped = rows.join(
        _find_spans(documents, length, merge_size), ROW_KEY, "left"
    ).withColumn("text", text)
    filtered = deduped.filter(F.col("starts").isNull() | F.col("text").rlike(r"\S"))
    return filtered.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _trim_partial_utf8(part: Column) -> Column:
    return F.coalesce(
        F.try_validate_utf8(part),
        F.btrim(F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}")),
    )


def _slices_outside_spans() -> Column:
    """Return the slices of `data` outside the spans, or null if there are no spans."""
    return F.expr(
        """zip_with(array_prepend(ends, 0L), array_append(starts, bigint(length(data))),
                    (start, end) -> string(substring(data, start + 1, end - start)))"""
    )


def _find_spans(documents: DataFrame, length: int, merge_size: int) -> DataFrame:
    """Return the row key and the `starts` and `ends` arrays for each document with a repeated span."""
    if not 20 <= length < 2**16:
        raise ValueError("length must lie between 20 and 65535")
    texts = documents.select(
        *row_key(documents), F.expr("0L as origin"), encode_utf8("text").alias("data")
    )
    with staged(documents.sparkSession) as persist_result:
        sampling = AnchorSampling(length, reach=length // 2)
        spans, skewed_segments = _sort_pass(
            texts.filter(F.length("data") >= length), sampling, merge_size
        )
        if skewed_segments is not None:
            spans = union_tables(
                [
                    spans,
                    _sort_pass(
                        skewed_segments, AnchorSampling(length, reach=1), merge_size
                    )[0],
                ]
            )
        return persist_result(_merge_overlapping_spans(spans, ROW_KEY))


def _sort_pass(
    texts: DataFrame, sampling: AnchorSampling, merge_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the spans found in this pass, and the text segments deferred to a pass with longer keys (or None)."""
    spark = texts.sparkSession
    texts = texts.withColumn("stretch", F.xxhash64(*ROW_KEY, "origin"))
    with staged(spark) as persist_result:
        anchors = materialize(_find_repeated_anchors(texts, sampling))
        routed = _with_routing_key(anchors, merge_size)
        num_buckets = bucket_count(spark, anchors.count(), merge_size)
        runs = _build_sorted_runs(
            texts, routed.filter("route is not null"), sampling, num_buckets, merge_size
        )
        spans = persist_result(_merge_bucket_runs(runs, sampling))
        skewed = routed.filter("route is null")
        return spans, (
            None
            if skewed.isEmpty()
            else persist_result(_extract_anchor_contexts(texts, skewed, sampling))
        )


def _find_repeated_anchors(texts: DataFrame, sampling: AnchorSampling) -> DataFrame:
    def sample_anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        padded = PaddedTexts(batch["data"].to_pylist(), sampling)
        text_indices, positions = padded.anchors()
        for start in range(0, len(text_indices), 4 * ANCHORS_PER_MERGE):
            chunk = slice(start, start + 4 * ANCHORS_PER_MERGE)
            hashes = [
                values.view(np.int64)
                for values in padded.fingerprints(text_indices[chunk], positions[chunk])
            ]
            yield np.stack(
                [
                    *hashes,
                    batch["stretch"].to_numpy()[text_indices[chunk]],
                    positions[chunk],
                ]
            )

    estimated_count = (
        2 * (texts.agg(F.sum(F.length("data"))).first()[0] or 0) // (sampling.reach + 1)
    )
    sorted_texts = texts.select("stretch", "data").sortWithinPartitions("stretch")
    return find_duplicate_records(
        sorted_texts,
        sample_anchors,
        ["key", "context", "stretch", "position"],
        estimated_count,
    )


def _with_routing_key(anchors: DataFrame, merge_size: int) -> DataFrame:
    """Add `route`, a partitioning key that co-locates anchors to be compared, or null for keys with too many anchors.

    Frequent contexts are salted. Anchors with identical contexts find all their repeats among themselves, so only one
    salt group needs to be co-located with the key's other contexts.
    """
    salt_group_size = max(merge_size // 100, 100)
    context_counts = materialize(anchors.groupBy("key", "context").count())
    frequent_contexts = materialize(
        context_counts.filter(F.col("count") > salt_group_size)
    )
    key_loads = context_counts.groupBy("key").agg(
        F.sum(F.least("count", F.lit(salt_group_size))).alias("load")
    )
    skewed_keys = materialize(
        key_loads.filter(F.col("load") > max(merge_size, salt_group_size))
    )
    salt = F.expr(
        f"coalesce(pmod(xxhash64(stretch, position), count div {salt_group_size}), 0L)"
    )
    return (
        anchors.join(broadcast_if_small(frequent_contexts), ["key", "context"], "left")
        .join(broadcast_if_small(skewed_keys), "key", "left")
        .select(
            "stretch",
            "position",
            F.when(F.col("load").isNull(), F.xxhash64("key", salt)).alias("route"),
        )
    )


def _build_sorted_runs(
    texts: DataFrame,
    anchors: DataFrame,
    sampling: AnchorSampling,
    num_buckets: int,
    chunk_size: int,
) -> DataFrame:
    def sort_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        padded = PaddedTexts(batch["data"].to_pylist(), sampling)
        (all_positions, offsets), (all_buckets, _) = flatten_list_column(
            batch["position"]
        ), flatten_list_column(batch["bucket"])
        all_text_indices = offsets_to_parent_indices(offsets)
        for start in range(0, len(all_text_indices), chunk_size):
            chunk = slice(start, start + chunk_size)
            text_indices, positions = all_text_indices[chunk], all_positions[chunk]
            preceding, suffixes = padded.contexts(text_indices, positions)
            ids, digests, origins = (
                batch[name].to_numpy()[text_indices] for name in [*ROW_KEY, "origin"]
            )
            locations = np.stack(
                [
                    ids,
                    digests,
                    origins + positions,
                    *padded.extents(text_indices, positions),
                ]
            )
            order = argsort_rows(suffixes)
            runs = []
            for bucket, indices in group_indices_by_label(all_buckets[chunk][order]):
                run = order[indices]
                runs.append(
                    (
                        bucket,
                        *front_code(suffixes[run]),
                        preceding[run].tobytes(),
                        locations[:, run].tobytes(),
                    )
                )
            yield list(zip(*runs, strict=True))

    anchor = F.struct("position", F.pmod("route", F.lit(num_buckets)).alias("bucket"))
    anchor_lists = anchors.groupBy("stretch").agg(
        F.sort_array(F.collect_list(anchor)).alias("anchors")
    )
    joined = texts.join(
        anchor_lists.select("stretch", "anchors.position", "anchors.bucket"), "stretch"
    )
    schema = (
        "bucket bigint, shared binary, tails binary, preceding binary, places binary"
    )
    return map_batches(joined.sortWithinPartitions("stretch"), sort_batch, schema)


def _merge_bucket_runs(runs: DataFrame, sampling: AnchorSampling) -> DataFrame:
    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        run_data = pa.Table.from_batches(batches).to_pydict()
        order, lcp_array = merge_runs(
            list(zip(run_data["shared"], run_data["tails"], strict=True)),
            sampling.length,
        )
        preceding = np.frombuffer(b"".join(run_data["preceding"]), np.uint8).reshape(
            len(order), sampling.before()
        )
        locations = np.concatenate(
            [np.frombuffer(run, np.int64).reshape(5, -1) for run in run_data["places"]],
            axis=1,
        )
        ids, digests, positions, left, right = locations[:, order]
        before, after = induce_repeats(
            lcp_array, preceding[order], left, right, sampling
        )
        yield [
            column[after > 0]
            for column in (ids, digests, positions - before, positions + after)
        ]

    return map_groups(
        runs,
        "bucket",
        merge_bucket,
        "id bigint, digest bigint, start bigint, end bigint",
    )


def _extract_anchor_contexts(
    texts: DataFrame, anchors: DataFrame, sampling: AnchorSampling
) -> DataFrame:
    """Extract the text segments that cover the contexts of the given anchors."""
    contexts = anchors.selectExpr(
        "stretch",
        f"greatest(position - {sampling.before()}, 0) as start",
        f"position + {sampling.length} as end",
    )
    segments_sql = "zip_with(starts, ends, (start, end) -> struct(origin + start, substring(data, start + 1, end - start)))"
    joined = texts.join(_merge_overlapping_spans(contexts, ["stretch"]), "stretch")
    return joined.selectExpr(*ROW_KEY, f"inline({segments_sql}) as (origin, data)")


def _merge_overlapping_spans(spans: DataFrame, key: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per key.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """
    sorted_bounds = spans.groupBy(*key).agg(
        F.sort_array(F.collect_list("start")).alias("all_starts"),
        F.sort_array(F.collect_list("end")).alias("all_ends"),
    )
    return sorted_bounds.selectExpr(
        *key,
        "filter(all_starts, (start, i) -> coalesce(start > get(all_ends, i - 1), true)) as starts",
        "filter(all_ends, (end, i) -> coalesce(end < get(all_starts, i + 1), true)) as ends",
    )
