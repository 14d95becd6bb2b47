"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles, using parity sketches.

1. Candidate generation. The cells of a text's sketch are its signatures within a size band (see `parity_sketch`).
   Matching texts must share a known minimum number of signatures, which prunes most texts. Prefix filtering reduces
   the rest to just enough of their rarest signatures to find every match. Exact duplicates are treated as a single
   text throughout.
2. Verification. Texts that share signatures are partitioned into tiles of bounded size. Each task verifies the pairs
   in a tile, first by sketch Hamming distance and then by exact set comparison, and emits only component merges.
3. Cross-tile verification. Step 2 resolves small clusters and partly connects large ones. Where a signature still
   spans several tiles and components, its texts outside the largest component are compared with all the others, again
   in tiles. This preserves connectivity without enumerating all pairs within a cluster of near duplicates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.arrays import lengths_to_offsets
from folioscope.llm.components import connected_components
from folioscope.llm.documents import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    doc_id,
    to_keyed_rows,
    row_key,
    encode_utf8,
)
from folioscope.llm.parity_sketch import band_sketches, merge_classes, shingle_sets
from folioscope.llm.repeats import find_duplicate_records
from folioscope.llm.tasks import (
    Columns,
    flatten_list_column,
    build_list_column,
    map_batches,
    map_groups,
    staged,
)
from folioscope.llm.words import Words
from folioscope.operators.combine import union_tables
from folioscope.sources.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)
SHINGLES_PER_TILE = 400_000

# Identifies exact duplicates by a combined 96-bit hash.
_TEXT_KEY = ["digest", "checksum"]

# Fixed per-text overhead added to the shingle count. Limits the number of short texts in a tile.
_TEXT_WEIGHT = 200


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: Fraction = THRESHOLD,
    tile_size: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum id in its connected component) for each row.

    Two documents match when the Jaccard similarity of their shingle sets is greater than or equal to `threshold`.
    Texts are split on whitespace and ASCII-lowercased; a text with fewer than `shingle_words` words is one shingle.
    Null or blank texts have no shingles and never match. Texts are never truncated. Duplicate rows each produce an
    output row. A document with a null id matches like any other but cannot supply the component id. Empty input
    returns no rows. `tile_size` affects only the execution plan.
    """
    components = _compute_components(documents, shingle_words, threshold, tile_size)
    return components.select(
        "doc_id",
        "n_shingles",
        F.nullif("first.id", F.lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: Fraction = THRESHOLD,
    tile_size: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Keep the row with the minimum id in each `near_duplicate_classes` component, preserving all columns."""
    components = _compute_components(documents, shingle_words, threshold, tile_size)
    representatives = components.filter(
        "id = first.id and digest = first.digest"
    ).select(*ROW_KEY)
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    deduplicated = (
        to_keyed_rows(documents).withColumn("copy_no", row_number).filter("copy_no = 1")
    )
    return deduplicated.join(representatives, ROW_KEY, "left_semi").select("row.*")


def _compute_components(
    documents: DataFrame, shingle_words: int, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return each row's key, its shingle count, and the key of its component's representative row (`first`)."""
    threshold = Fraction(str(threshold))
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must lie above 0 and not above 1"
        )
    texts = documents.select(
        doc_id(), *row_key(documents), encode_utf8("text").alias("data")
    )
    texts = texts.withColumn("checksum", F.crc32("data"))
    with staged(documents.sparkSession) as persist:
        sketch_stats = materialize(
            _compute_sketch_stats(texts, shingle_words, threshold)
        )
        distinct_texts = (
            sketch_stats.filter("n_shingles > 0")
            .groupBy(*_TEXT_KEY, "sketches", "needs")
            .agg(F.min("id").alias("id"))
        )
        distinct_texts = materialize(distinct_texts)
        shared_signatures = _shared_signatures(
            texts,
            shingle_words,
            threshold,
            sketch_stats.agg(F.sum("n_shingles")).first()[0] or 0,
        )
        prefixes = materialize(_prefix_filter(shared_signatures, distinct_texts))
        candidates = materialize(_with_shingles(texts, prefixes, shingle_words))
        nodes = candidates.select("node", "id", *_TEXT_KEY).join(
            _link_candidates(candidates, threshold, tile_size), "node", "left"
        )
        nodes = materialize(nodes.withColumn("root", F.coalesce("root", "node")))
        representatives = nodes.groupBy("root").agg(
            F.min(F.struct(*ROW_KEY)).alias("first")
        )
        representative_key = F.coalesce("first", F.struct(*ROW_KEY)).alias("first")
        text_components = distinct_texts.join(
            nodes.join(representatives, "root").drop("id"), _TEXT_KEY, "left"
        ).select(*_TEXT_KEY, representative_key)
        return persist(
            sketch_stats.join(materialize(text_components), _TEXT_KEY, "left").select(
                "doc_id", *ROW_KEY, "n_shingles", representative_key
            )
        )


def _compute_sketch_stats(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each row's shingle count, sketch ids (`sketches`) and minimum signature overlap per sketch (`needs`)."""

    def compute_batch_stats(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = shingle_sets(batch["data"].to_pylist(), shingle_words)
        bands, min_overlaps, _, _ = zip(*band_sketches(sets, threshold), strict=True)
        sketch_ids, min_overlaps = (
            np.stack(bands) ^ batch["digest"].to_numpy()
        ).T, np.stack(min_overlaps).T
        offsets = lengths_to_offsets((min_overlaps > 0).sum(axis=1))
        list_columns = (
            build_list_column(values[min_overlaps > 0], offsets)
            for values in (sketch_ids, min_overlaps)
        )
        yield *(
            batch[name] for name in ["doc_id", "id", *_TEXT_KEY]
        ), sets.counts(), *list_columns

    key_fields = "doc_id bigint, id bigint, digest bigint, checksum bigint"
    return map_batches(
        texts,
        compute_batch_stats,
        f"{key_fields}, n_shingles bigint, sketches array<bigint>, needs array<bigint>",
    )


def _shared_signatures(
    texts: DataFrame, shingle_words: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return the `signatures` of each `sketch` that also occur in another text."""

    def compute_signatures(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        (digests, _), distinct_indices = np.unique(
            [batch[name].to_numpy() for name in _TEXT_KEY], axis=1, return_index=True
        )
        sketches = band_sketches(
            shingle_sets(
                batch["data"].take(distinct_indices).to_pylist(), shingle_words
            ),
            threshold,
        )
        yield np.hstack(
            [
                [sketch.signatures, (sketch.bands ^ digests)[sketch.owners]]
                for sketch in sketches
            ]
        )

    sorted_texts = texts.select(*_TEXT_KEY, "data").sortWithinPartitions(*_TEXT_KEY)
    duplicates = find_duplicate_records(
        sorted_texts,
        compute_signatures,
        ["signature", "sketch"],
        total_shingles * 2 // 3,
        owner="sketch",
    )
    return duplicates.groupBy("sketch").agg(
        F.collect_set("signature").alias("signatures")
    )


def _prefix_filter(
    shared_signatures: DataFrame, distinct_texts: DataFrame
) -> DataFrame:
    """Drop the `needed - 1` most frequent signatures of each sketch.

    Two texts that share at least `needed` signatures are still guaranteed to share one afterwards.
    """
    sketches = distinct_texts.selectExpr(
        *ROW_KEY, "inline(arrays_zip(sketches, needs)) as (sketch, needed)"
    )
    eligible = materialize(
        sketches.join(shared_signatures, "sketch").filter("size(signatures) >= needed")
    )
    postings = eligible.select(
        *ROW_KEY, "sketch", "needed", F.explode("signatures").alias("signature")
    )
    frequencies = materialize(postings.groupBy("signature").count().filter("count > 1"))
    frequency_rank = F.row_number().over(
        Window.partitionBy(*ROW_KEY, "sketch").orderBy(F.desc("count"), "signature")
    )
    ranked = (
        postings.join(frequencies, "signature")
        .repartition(*ROW_KEY)
        .withColumn("place", frequency_rank)
    )
    return (
        ranked.filter("place >= needed")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("signature").alias("signatures"))
    )


def _with_shingles(
    texts: DataFrame, prefixes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the deduplicated candidate texts with their shingle sets and a unique `node` id."""

    def compute_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = shingle_sets(batch["data"].to_pylist(), shingle_words)
        passthrough_columns = (batch[name] for name in ["id", *_TEXT_KEY, "signatures"])
        yield *passthrough_columns, build_list_column(
            sets.hashes.view(np.int64), sets.offsets
        ), sets.counts() + _TEXT_WEIGHT

    candidates = texts.drop("doc_id").join(prefixes, ROW_KEY).dropDuplicates(ROW_KEY)
    array_fields = "signatures array<bigint>, shingles array<bigint>"
    schema = f"id bigint, digest bigint, checksum bigint, {array_fields}, weight bigint"
    return map_batches(candidates, compute_shingles, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _link_candidates(
    candidates: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return the component `root` of each node that is connected to a node with a smaller id."""
    postings = candidates.select(
        "node", "weight", F.explode("signatures").alias("signature")
    )
    min_nodes = materialize(
        postings.groupBy("signature").agg(F.min("node").alias("least"))
    )
    leaders = (
        postings.join(min_nodes, "signature")
        .groupBy("node", "weight")
        .agg(F.min("least").alias("leader"))
    )
    nodes = _with_partition_count(materialize(leaders), "leader", tile_size)
    # Salt multi-tile groups with two different seeds, so the second partitioning connects the tiles of the first.
    nodes = materialize(
        nodes.withColumn(
            "tiles",
            F.array_distinct(
                F.array(_partition_key("leader", 1), _partition_key("leader", 2))
            ),
        )
    )
    tile_assignments = nodes.selectExpr(
        "node", "node as label", "explode(tiles) as tile", "true as is_row"
    )
    roots = connected_components(
        _verify_candidates(tile_assignments, candidates, threshold)
    )

    labelled = materialize(
        nodes.join(roots, "node", "left").withColumn(
            "label", F.coalesce("root", "node")
        )
    )
    unresolved = _unresolved_signatures(
        labelled.join(candidates.select("node", "signatures"), "node")
    )
    unresolved = materialize(
        labelled.select("node", "weight", "leader", "label").join(unresolved, "node")
    )
    if unresolved.isEmpty():
        return roots
    merges = _verify_candidates(
        _build_remaining_tiles(unresolved, tile_size), candidates, threshold
    )
    return connected_components(union_tables([roots, merges]))


def _with_partition_count(
    nodes: DataFrame, group_col: str, tile_size: int
) -> DataFrame:
    """Add `parts`, the number of partitions needed for each node's group at the target `tile_size`."""
    partition_counts = nodes.groupBy(group_col).agg(
        F.ceil(F.sum("weight") / tile_size).alias("parts")
    )
    return nodes.join(materialize(partition_counts), group_col)


def _partition_key(group_col: str, seed: int) -> Column:
    return F.xxhash64(
        group_col,
        F.when(
            F.col("parts") > 1,
            F.expr(f"array({seed}, pmod(xxhash64(node, {seed}), parts))"),
        ),
    )


def _unresolved_signatures(nodes: DataFrame) -> DataFrame:
    """Return each node's signatures that span multiple tiles and components.

    `is_outside` flags whether the node is outside the largest component for that signature.
    """
    postings = nodes.selectExpr(
        "node", "label", "tiles[0] as tile", "explode(signatures) as signature"
    )
    component_stats = postings.groupBy("signature", "label").agg(
        F.expr("count(*) as holders"),
        F.expr("min(tile) as low"),
        F.expr("max(tile) as high"),
    )
    signature_stats = component_stats.groupBy("signature").agg(
        F.expr("count(*) > 1 and min(low) < max(high) as unsettled"),
        F.expr("max_by(label, holders) as largest"),
    )
    unresolved = postings.join(
        materialize(signature_stats.filter("unsettled")), "signature"
    )
    return unresolved.groupBy("node").agg(
        F.expr(
            "collect_list(struct(signature, label != largest as is_outside)) as held"
        )
    )


def _build_remaining_tiles(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Partition unresolved nodes into chunks and build a tile for each chunk pair that may contain a missed match.

    Large components get dedicated chunks, which do not need to be compared with each other.
    """
    grouped_nodes = _with_partition_count(nodes, "label", tile_size // 2).selectExpr(
        "node",
        "weight",
        "label",
        "held",
        "xxhash64(parts > 1, if(parts > 1, label, leader)) as crowd",
    )
    chunks = _with_partition_count(materialize(grouped_nodes), "crowd", tile_size // 2)
    chunks = materialize(
        chunks.select(
            "node", "label", "held", _partition_key("crowd", 3).alias("chunk")
        )
    )
    chunk_signatures = chunks.groupBy("chunk").agg(
        F.expr("array_distinct(flatten(collect_list(held))) as held")
    )
    chunk_signatures = materialize(chunk_signatures.selectExpr("chunk", "inline(held)"))
    chunk_pairs = chunk_signatures.filter("is_outside").join(
        chunk_signatures.selectExpr("signature", "chunk as other"), "signature"
    )
    tiles = chunk_pairs.selectExpr(
        "least(chunk, other) as low", "greatest(chunk, other) as high"
    ).distinct()
    tile_chunks = tiles.selectExpr(
        "xxhash64(low, high) as tile",
        "low",
        "explode(array_distinct(array(low, high))) as chunk",
    )
    return chunks.join(tile_chunks, "chunk").selectExpr(
        "node", "label", "tile", "chunk = low as is_row"
    )


def _verify_candidates(
    tile_assignments: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify the candidate pairs in each tile and return merged labels as edges from `node` to `root`."""

    def verify_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tile = pa.Table.from_batches(batches).sort_by([("is_row", "descending")])
        shingles, offsets = flatten_list_column(tile["shingles"])
        sets = Words(shingles.view(np.uint64), offsets)
        signatures = Words(*flatten_list_column(tile["signatures"]))
        labels = tile["label"].to_numpy()
        roots = merge_classes(
            sets, signatures, labels, int(tile["is_row"].to_numpy().sum()), threshold
        )
        yield labels[roots != labels], roots[roots != labels]

    tiles = tile_assignments.join(
        candidates.select("node", "signatures", "shingles"), "node"
    )
    return map_groups(tiles, "tile", verify_tile, "node bigint, root bigint")
