"""Read raw tables from a directory of files or a database in the session's catalog."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.sources import files
from folioscope.sources.schemas import SCHEMAS


class Inputs(ABC):
    """Base class for reading raw input tables by name."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""

    @abstractmethod
    def as_stored(self, table_name: str) -> DataFrame | None:
        """Read a table with its stored schema, or return None if it is missing. Intended for data quality checks."""


class FileInputs(Inputs):
    """Tables stored at `<folder>/<table>.<format>`, each a single file or an optionally partitioned directory."""

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.{self.file_format}"

    def largest_table_bytes(self) -> int:
        return max(
            files.size_in_bytes(self.spark, self.path(table_name))
            for table_name in SCHEMAS
        )

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.load(
            self.path(table_name), self.file_format, SCHEMAS[table_name]
        )

    def as_stored(self, table_name: str) -> DataFrame | None:
        if not files.list_visible_names(self.spark, self.path(table_name)):
            return None
        return self.spark.read.load(self.path(table_name), self.file_format)


class CatalogInputs(Inputs):
    """Tables or views of one database in the session's catalog, such as a Hive metastore.

    Columns are cast to their declared types because dates are often stored as strings. Failed casts produce null.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def read(self, table_name: str) -> DataFrame:
        columns = (
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in SCHEMAS[table_name]
        )
        return self.spark.table(f"{self.database}.{table_name}").select(*columns)

    def as_stored(self, table_name: str) -> DataFrame | None:
        qualified_name = f"{self.database}.{table_name}"
        return (
            self.spark.table(qualified_name)
            if self.spark.catalog.tableExists(qualified_name)
            else None
        )


Source = str | Inputs


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Return `source` as an `Inputs` instance, treating a path as a directory of Parquet tables."""
    return source if isinstance(source, Inputs) else FileInputs(spark, source)
