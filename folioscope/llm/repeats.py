"""Find records with duplicate keys when each document produces hundreds of records.

Nearly all keys are unique, so one Spark row per record would be mostly overhead. Records are instead shuffled as
packed arrays, one per batch and hash bucket, and only duplicates are expanded into rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from folioscope.llm.arrays import (
    changes,
    group_indices_by_label,
    mix64,
    run_offsets,
    segment_sums,
)
from folioscope.llm.tasks import Columns, bucket_count, map_batches, map_groups

RECORDS_PER_BUCKET = 500_000


def find_duplicate_records(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    fields: Sequence[str],
    estimated_count: int,
    owner: str | None = None,
    bucket_size: int = RECORDS_PER_BUCKET,
) -> DataFrame:
    """Return the records whose key occurs at least twice.

    `extract_records` yields 64-bit integer matrices with one row per field and one column per record. The first field
    is the hashed key. `estimated_count` is the approximate total number of records. If `owner` names a field, records
    with the same key and owner count as one, though they may be emitted more than once. In that case, (key, owner)
    pairs must be unique within each matrix.

    Row order within a partition must be deterministic so that a retried task packs the same arrays.
    """
    num_buckets = bucket_count(df.sparkSession, estimated_count, bucket_size)
    owner_index = fields.index(owner) if owner else None

    def pack_records(batch: pa.RecordBatch) -> Iterator[Columns]:
        for records in extract_records(batch):
            packed = {
                bucket: records[:, indices].tobytes()
                for bucket, indices in group_indices_by_label(
                    _assign_buckets(records, num_buckets)
                )
            }
            yield list(packed), list(packed.values())

    def find_bucket_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield a bucket's duplicate records. State grows with the number of distinct keys, not their frequency."""
        unique_records = np.zeros((len(fields), 0), np.int64)
        duplicate_keys = np.zeros(0, np.int64)
        for chunk in _unpack_batches(batches, len(fields), 2 * bucket_size):
            records = np.concatenate([unique_records, *chunk], axis=1)
            records = records.take(np.argsort(records[0]), axis=1)
            is_first = changes(records[0])
            keys = records[0, is_first]
            offsets = run_offsets(is_first)
            owners = (
                np.arange(len(is_first))
                if owner_index is None
                else records[owner_index]
            )
            is_duplicate = (
                segment_sums(changes(owners) & ~is_first, offsets) > 0
            ) | np.isin(keys, duplicate_keys)
            unique_records = records[:, offsets[:-1][~is_duplicate]]
            duplicate_keys = np.union1d(duplicate_keys, keys[is_duplicate])
            yield records.compress(np.repeat(is_duplicate, np.diff(offsets)), axis=1)

    packed = map_batches(df, pack_records, "bucket bigint, records binary")
    return map_groups(
        packed,
        "bucket",
        find_bucket_duplicates,
        ", ".join(f"{field} bigint" for field in fields),
    )


def _assign_buckets(records: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each record to a hash bucket, salting hot keys to reduce skew.

    A bucket needs only two records to detect a duplicate key. If there are at least two more, they are all sent to one
    bucket chosen by a per-batch salt, which spreads a hot key across all buckets.
    """
    keys = records[0].view(np.uint64).copy()
    order = np.argsort(keys)
    offsets = run_offsets(changes(keys[order]))
    counts = np.diff(offsets)
    overflow_indices = order[
        (np.repeat(counts, counts) >= 4)
        & (np.arange(len(keys)) - np.repeat(offsets[:-1], counts) >= 2)
    ]
    keys[overflow_indices] = mix64(
        keys[overflow_indices] + records.view(np.uint64).sum()
    )
    return (keys % np.uint64(num_buckets)).astype(np.int64)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], num_fields: int, chunk_size: int
) -> Iterator[list[np.ndarray]]:
    chunk, num_records = [], 0
    for batch in batches:
        for packed in batch["records"].to_pylist():
            chunk.append(np.frombuffer(packed, np.int64).reshape(num_fields, -1))
            num_records += chunk[-1].shape[1]
            if num_records >= chunk_size:
                yield chunk
                chunk, num_records = [], 0
    if chunk:
        yield chunk
