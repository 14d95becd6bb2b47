"""Upserts and deletes on plain Parquet, for the streaming jobs and the serving records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folioscope.sources.journal import Journal


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a change log with last-write-wins semantics.

    Write cost scales with the number of changed rows rather than the table size. Reads can skip data using
    `lookup_cols`, which defaults to the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        lookup_cols: Sequence[str] = (),
        fan_in: int = 4,
    ):
        self.keys = list(keys)
        self.changes = Journal(spark, path, lookup_cols or self.keys[:1], fan_in)

    def declare(self, schema: StructType) -> None:
        """Initialize the schema so the table can be read before its first write."""
        self.changes.declare(StructType(list(schema)).add("is_deleted", "boolean"))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the snapshot from `before` the latest version.

        `matching` contains the lookup columns and filters the read to those values before versions are merged.
        """
        changes_df = self.changes.read(before, near=matching)
        if matching is not None:
            changes_df = changes_df.join(matching, matching.columns, "left_semi")
        return (
            self._newest(changes_df)
            .filter("not is_deleted")
            .drop("is_deleted", "version")
        )

    def upsert(
        self, df: DataFrame, version: int | None = None, deleted: str = "false"
    ) -> None:
        """Upsert `df` by key as `version`, by default the next one.

        Rows matching the SQL predicate `deleted` are written as tombstones, which delete their keys.
        """
        self.changes.append(
            df.withColumn("is_deleted", F.expr(deleted)), version, self._newest
        )

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Replace `old_df`, previously read from this table, with `new_df`. Only the differences are written."""
        value_struct = F.struct(
            *(name for name in new_df.columns if name not in self.keys)
        )
        diff_df = (
            old_df.select(*self.keys, value_struct.alias("old"))
            .join(
                new_df.select(*self.keys, value_struct.alias("new")), self.keys, "full"
            )
            .filter("old is distinct from new")
            .selectExpr(*self.keys, "new.*", "new is null as is_deleted")
        )
        self.changes.append(diff_df, version, self._newest)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        return (
            changes_df.withColumn("_age", F.row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )
