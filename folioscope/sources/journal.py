"""An append-only table for small, frequent streaming writes."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folioscope.sources import files
from folioscope.sources.warehouse import PartitionedTable

_NUM_BUCKETS = 4096
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class Journal:
    """An append-only log in which each row records the `version` that wrote it.

    Appending the latest version again overwrites it, so micro-batch replays are idempotent. Tiered compaction keeps
    the partition count low: every `fan_in`-th write merges the partitions written since the previous compaction, every
    `fan_in`-th compaction also merges those of the next tier, and so on. Later versions reuse the freed slots.

    Files are sorted by a hash bucket of `lookup_cols`, so Parquet's page index lets a lookup of a few keys skip nearly
    all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookup_cols: Sequence[str],
        fan_in: int = 4,
    ):
        if fan_in < 2:
            raise ValueError("a partition must absorb at least one other")
        self.fan_in = fan_in
        self._table = PartitionedTable(spark, path, "slot", _SMALL_PAGE_OPTIONS)
        self._bucket = F.pmod(F.hash(*lookup_cols), F.lit(_NUM_BUCKETS))

    def declare(self, schema: StructType) -> None:
        """Initialize the schema so the journal can be read before its first write."""
        if not self._table.exists():
            self._table.declare(
                StructType(
                    [*schema, *StructType.fromDDL("version int, bucket int, slot int")]
                )
            )

    def live_partitions(self, before: int | None = None) -> list[int]:
        """Return the last version of each partition not superseded by compaction, newest first."""
        live_versions = []
        for version in sorted(self._slots(), reverse=True):
            if before is None or version < before:
                live_versions.append(version)
                before = self._first_absorbed(version)
        return live_versions

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows, or only those older than `before`, which must be the latest version or a later one.

        If `near` is given, only the hash buckets of its keys are read.
        """
        df = self._read(live_versions := self.live_partitions(before))
        if near is not None and live_versions:
            buckets = [
                str(bucket)
                for (bucket,) in near.select(self._bucket).distinct().collect()
            ]
            df = df.filter(f"bucket in ({', '.join(buckets) or 'null'})")
        return df.drop("bucket")

    def append(
        self,
        df: DataFrame,
        version: int | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda merged_df: merged_df,
    ) -> None:
        """Append rows as `version`, by default the next one. `compact` may reduce the rows of merged partitions."""
        slots = self._slots()
        prior_versions = self.live_partitions(before=version)
        if version is None:
            version = max(prior_versions, default=-1) + 1
        if version < max(slots, default=0):
            raise ValueError(
                f"{self._table.path} is past version {version}; only the latest can be written again"
            )
        output_df = df.withColumn("version", F.lit(version))
        if versions_to_compact := [
            prior for prior in prior_versions if prior >= self._first_absorbed(version)
        ]:
            output_df = compact(
                output_df.unionByName(self._read(versions_to_compact).drop("bucket"))
            )
        # Reuse the replayed version's slot, or else the newest one freed by compaction; otherwise allocate a new one.
        stale_versions = slots.keys() - set(prior_versions)
        slot = (
            slots[max(stale_versions)]
            if stale_versions
            else min(set(range(len(slots) + 1)) - set(slots.values()))
        )
        self._table.replace_partition(
            output_df.withColumn("bucket", self._bucket), slot, order=["bucket"]
        )
        files.write_text(
            self._table.spark, f"{self._table.path}/slot={slot}/_through_{version}", ""
        )

    def _slots(self) -> dict[int, int]:
        """Map each partition's last version to its slot.

        Commit markers are written last, so incomplete writes are ignored.
        """
        markers = files.matching(
            self._table.spark, self._table.path, "slot=*/_through_*"
        )
        matches = (
            re.search(r"slot=(\d+)/_through_(\d+)$", marker) for marker in markers
        )
        return {int(match[2]): int(match[1]) for match in matches}

    def _read(self, versions: list[int]) -> DataFrame:
        return self._table.read_partitions(*map(self._slots().get, versions)).drop(
            "slot"
        )

    def _first_absorbed(self, version: int) -> int:
        span = 1
        while (version + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return version + 1 - span
