"""Partitioned Parquet output tables. Writes overwrite whole partitions, which makes them idempotent."""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folioscope.sources import files
from folioscope.sources.workspace import local_table, new_folder

logger = logging.getLogger(__name__)


class PartitionedTable:
    """A Parquet table partitioned by one column. The schema is stored with the data so an empty table is readable."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.column = column
        self._schema_path = f"{path}/_schema.json"
        self._write_options = {
            **(write_options or {}),
            "partitionOverwriteMode": "dynamic",
        }

    def exists(self) -> bool:
        return files.exists(self.spark, self._schema_path)

    @property
    def schema(self) -> StructType:
        schema_json = files.read_text(self.spark, self._schema_path)
        if not schema_json:
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(json.loads(schema_json))

    def declare(self, schema: StructType) -> None:
        """Store the schema, creating the table if it does not exist."""
        schema_json = schema.toNullable().json()
        if files.read_text(self.spark, self._schema_path) != schema_json:
            files.write_text(self.spark, self._schema_path, schema_json)

    def partition_values(self) -> list[str]:
        prefix = f"{self.column}="
        names = files.list_visible_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self) -> DataFrame:
        schema = self.schema
        return (
            self.spark.read.schema(schema).parquet(self.path).selectExpr(*schema.names)
        )

    def read_partitions(self, *values: object) -> DataFrame:
        """Read the given partitions without listing the others. Missing partitions are treated as empty."""
        schema = self.schema
        folders = [
            folder
            for folder in map(self._folder, values)
            if files.exists(self.spark, folder)
        ]
        if not folders:
            return local_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .selectExpr(*schema.names)
        )

    def write_partitions(self, df: DataFrame, replacing: Iterable = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `replacing`.

        The rebalance hint coalesces a small partition into one file while splitting a large one across many tasks.
        """
        self._overwrite(df.hint("rebalance", self.column), replacing)

    def replace_partition(
        self, df: DataFrame, value: object, order: Sequence[str] = ()
    ) -> None:
        """Overwrite one partition with `df`, even if `df` is empty. Each file is sorted by `order`."""
        output_df = df.withColumn(self.column, F.lit(value))
        self._overwrite(
            output_df.sortWithinPartitions(self.column, *order) if order else output_df,
            [value],
        )

    def _overwrite(self, df: DataFrame, replacing: Iterable) -> None:
        """Run a dynamic partition overwrite, then truncate the partitions in `replacing` that received no rows.

        A dynamic overwrite stages its files and commits them at the end, so a failed job changes no rows. It skips
        partitions with no new rows, which are detected here by their unchanged file names.
        """
        old_files = {
            folder: files.list_visible_names(self.spark, folder)
            for folder in map(self._folder, replacing)
        }
        df.write.partitionBy(self.column).options(**self._write_options).mode(
            "overwrite"
        ).parquet(self.path)
        self.declare(df.schema)
        for folder, file_names in old_files.items():
            if files.list_visible_names(self.spark, folder) == file_names:
                local_table(self.spark, [], df.schema).drop(self.column).write.mode(
                    "overwrite"
                ).parquet(folder)

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.column}={value}"


class DatedTable(PartitionedTable):
    """A table with one partition per `init_date`: a batch date, a load date or the last day of a week."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "init_date")

    def write_snapshot(self, df: DataFrame, as_of: date) -> None:
        """Overwrite the snapshot for one batch date. An empty `df` clears it; other dates are unaffected."""
        self.replace_partition(df, as_of)

    def clear_snapshot(self, as_of: date) -> None:
        self.write_snapshot(self.read_partitions(), as_of)

    def read_snapshot(self, as_of: date) -> DataFrame:
        return self.read_partitions(as_of).drop(self.column)

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order, including those of empty partitions."""
        return sorted(map(date.fromisoformat, self.partition_values()))

    def latest_date(self) -> date | None:
        """Return the date of the latest non-empty partition, if any."""
        return next(
            (
                day
                for day in reversed(self.dates())
                if not self.read_partitions(day).isEmpty()
            ),
            None,
        )


class Warehouse:
    """A folder of output tables. Defaults to a new folder in the shared workspace."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder(spark, "warehouse")
        logger.info("output tables are in %s", self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DatedTable:
        return DatedTable(self.spark, self.path(name))
