"""Encode a corpus as blocks of word IDs, using a vocabulary ordered by descending frequency.

The vocabulary stays distributed as a DataFrame. Each block looks up each of its distinct words once, with one packed
array per hash bucket, so a frequent word costs no more than a rare one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.arrays import group_indices_by_label, compress_arrays, unpack
from folioscope.llm.documents import doc_id, encode_utf8
from folioscope.llm.tasks import (
    Columns,
    bucket_count,
    map_groups,
    map_partitions,
    map_rows,
    records,
)
from folioscope.llm.words import split_on_space
from folioscope.operators.ranking import add_row_numbers
from folioscope.sources.workspace import materialize

BLOCK_SCHEMA = "doc_ids array<bigint>, learned array<boolean>, lengths array<bigint>, tokens binary, size bigint"


class Block(NamedTuple):
    """The concatenated tokens of whole documents, with each document's length and training set flag (`learned`)."""

    tokens: np.ndarray
    lengths: np.ndarray
    learned: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Block":
        return cls(
            unpack(row["tokens"])[0],
            np.array(row["lengths"], np.int64),
            np.array(row["learned"], bool),
        )

    def training_part(self) -> "Block":
        is_training = self.learned
        return Block(
            self.tokens[np.repeat(is_training, self.lengths)],
            self.lengths[is_training],
            is_training[is_training],
        )


def tokenize(
    documents: DataFrame, training_filter: Column, block_size: int
) -> DataFrame:
    """Tokenize documents into blocks. Tokens index the block's sorted `words`; `counts` holds their training counts."""

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks, size = [], 0
        for batch in batches:
            words = split_on_space(
                [text.lower() for text in batch["data"].to_pylist()]
            ).words()
            chunks.append(
                (
                    batch["doc_id"].to_pylist(),
                    batch["learned"].to_pylist(),
                    words.counts(),
                    words.hashes,
                )
            )
            size += len(words.hashes) + len(batch)
            if size >= block_size:
                yield _block(chunks, size)
                chunks, size = [], 0
        if chunks:
            yield _block(chunks, size)

    is_training = F.coalesce(training_filter, F.lit(False)).alias("learned")
    texts = documents.select(doc_id(), is_training, encode_utf8("text").alias("data"))
    blocks = map_partitions(
        texts,
        tokenize_partition,
        f"{BLOCK_SCHEMA}, words binary, counts binary, n_words bigint",
    )
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _block(chunks: list[tuple], size: int) -> Columns:
    id_lists, *columns = zip(*chunks, strict=True)
    is_training, lengths, hashes = map(np.concatenate, columns)
    words, tokens = np.unique(hashes, return_inverse=True)
    counts = np.bincount(
        Block(tokens, lengths, is_training).training_part().tokens, minlength=len(words)
    )
    doc_ids = [value for ids in id_lists for value in ids]
    return (
        [doc_ids],
        [is_training],
        [lengths],
        [compress_arrays(tokens)],
        [size],
        [words.tobytes()],
        [compress_arrays(counts)],
        [len(words)],
    )


def build_vocabulary(blocks: DataFrame, bucket_size: int) -> DataFrame:
    """Return each training `word` with its `count` and a `word_id`, numbered from 1 by descending count."""

    def sum_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        words = np.zeros(0, np.int64)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            batch_words = np.frombuffer(b"".join(batch["words"].to_pylist()), np.int64)
            partial_counts = np.concatenate(
                [counts, *(unpack(packed)[0] for packed in batch["counts"].to_pylist())]
            )
            words, inverse = np.unique(
                np.append(words, batch_words), return_inverse=True
            )
            counts = np.bincount(inverse, partial_counts).astype(np.int64)
        yield words[counts > 0], counts[counts > 0]

    requests, _ = _build_lookup_requests(blocks, bucket_size)
    word_counts = materialize(
        map_groups(requests, "bucket", sum_word_counts, "word bigint, count bigint")
    )
    return add_row_numbers(word_counts, [F.desc("count"), "word"], "word_id")


def encode(
    blocks: DataFrame, vocabulary: DataFrame, unknown_id: int, bucket_size: int
) -> DataFrame:
    """Replace each block's tokens with vocabulary word IDs, using `unknown_id` for out-of-vocabulary words."""

    def look_up_word_ids(bucket_requests: pa.Table, bucket_vocab: pa.Table) -> pa.Table:
        bucket_vocab = bucket_vocab.sort_by("word")
        words = bucket_vocab["word"].to_numpy()
        ids = np.append(bucket_vocab["word_id"].to_numpy(), unknown_id)
        padded_words, results = np.append(words, 0), []
        for request in records(bucket_requests):
            requested_words = np.frombuffer(request["words"], np.int64)
            indices = np.searchsorted(words, requested_words)
            results.append(
                compress_arrays(
                    np.where(
                        padded_words[indices] == requested_words,
                        ids[indices],
                        unknown_id,
                    )
                )
            )
        return bucket_requests.select(["block", "bucket"]).append_column(
            "answer", pa.array(results, pa.binary())
        )

    def encode_block(row: dict) -> Iterator[Columns]:
        tokens = concat_lookup_results(row, 1)[0][unpack(row["tokens"])[0]]
        yield [row["doc_ids"]], [row["learned"]], [row["lengths"]], [
            compress_arrays(tokens)
        ], [row["size"]], [row["block"]]

    requests, num_buckets = _build_lookup_requests(blocks, bucket_size)
    vocab_entries = vocabulary.selectExpr(
        "word", "word_id", f"(word >>> 32) * {num_buckets} >> 32 as bucket"
    )
    cogrouped = (
        requests.drop("counts")
        .groupBy("bucket")
        .cogroup(vocab_entries.groupBy("bucket"))
    )
    lookup_results = materialize(
        cogrouped.applyInArrow(
            look_up_word_ids, "block bigint, bucket bigint, answer binary"
        )
    )
    return map_rows(
        with_lookup_results(blocks.drop("words", "counts"), lookup_results),
        encode_block,
        f"{BLOCK_SCHEMA}, block bigint",
    )


def with_lookup_results(blocks: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Add an `answers` column holding each block's lookup results, sorted by bucket."""
    sorted_results = F.sort_array(F.collect_list(F.struct("bucket", "answer")))
    results_by_block = lookup_results.groupBy("block").agg(
        sorted_results["answer"].alias("answers")
    )
    return blocks.join(results_by_block.hint("merge"), "block", "left")


def concat_lookup_results(row: dict, width: int) -> np.ndarray:
    return np.hstack(
        [np.zeros((width, 0), np.int64), *map(unpack, row["answers"] or [])]
    )


def _build_lookup_requests(
    blocks: DataFrame, bucket_size: int
) -> tuple[DataFrame, int]:
    num_buckets = bucket_count(
        blocks.sparkSession, blocks.agg(F.sum("n_words")).first()[0] or 0, bucket_size
    )

    def split_by_bucket(row: dict) -> Iterator[Columns]:
        words = np.frombuffer(row["words"], np.uint64)
        counts = unpack(row["counts"])[0]
        groups = group_indices_by_label((words >> 32) * np.uint64(num_buckets) >> 32)
        if requests := [
            (
                row["block"],
                bucket,
                words[indices].tobytes(),
                compress_arrays(counts[indices]),
            )
            for bucket, indices in groups
        ]:
            yield list(zip(*requests, strict=True))

    schema = "block bigint, bucket bigint, words binary, counts binary"
    return (
        map_rows(blocks.select("block", "words", "counts"), split_by_bucket, schema),
        num_buckets,
    )
