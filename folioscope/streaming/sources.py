"""Streaming file sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.operators.combine import union_tables
from folioscope.sources import files
from folioscope.sources.inputs import FileInputs, Inputs
from folioscope.sources.schemas import SCHEMAS
from folioscope.sources.warehouse import PartitionedTable
from folioscope.sources.workspace import materialize, scratch_scope

MAX_BYTES_PER_BATCH = 64 * 1024**3

# Columns that record when a row arrived. Which one is present depends on the table.
_ARRIVAL_COLUMNS = ("etl_dt", "ds", "changed_at")


class RewrittenInputError(Exception):
    """Raised when rows already staged for a stream have been modified or deleted in its input table."""


def watch_folder(
    spark: SparkSession,
    table: str,
    folder: str,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files that arrive in a folder, using the table's declared schema."""
    # By default, Spark would ignore an incoming file whose modification time is more than a week old.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    return reader.load(folder, file_format).select(*SCHEMAS[table].names)


def replay_as_stream(
    inputs: Inputs, table: str, staging_folder: str, num_batches: int
) -> DataFrame:
    """Replay a stored table as a stream, so that a streaming job can backfill from it in several micro-batches.

    A folder with enough files is streamed in place. Other inputs cannot be streamed or split directly, so each run
    copies their new rows to a subfolder of `staging_folder`. A job keeps using the mode chosen on its first run.
    """
    spark = inputs.spark
    staging_path = f"{staging_folder}/{table}"
    is_folder = isinstance(inputs, FileInputs) and files.is_folder(
        spark, inputs.path(table)
    )
    if is_folder and not files.exists(spark, staging_path):
        input_files = spark.read.load(inputs.path(table), "binaryFile")
        if (
            files.exists(spark, f"{staging_path}.watched")
            or input_files.limit(num_batches).count() == num_batches
        ):
            files.write_text(spark, f"{staging_path}.watched", inputs.path(table))
            return _watch_in_batches(
                spark, table, inputs.path(table), num_batches, inputs.file_format
            )
    _stage_new_rows(inputs.read(table), staging_path, num_batches)
    return _watch_in_batches(spark, table, staging_path, num_batches, "parquet")


def _watch_in_batches(
    spark: SparkSession, table: str, folder: str, num_batches: int, file_format: str
) -> DataFrame:
    batch_bytes = min(
        files.size_in_bytes(spark, folder) // num_batches + 1, MAX_BYTES_PER_BATCH
    )
    return watch_folder(spark, table, folder, batch_bytes, file_format)


def _stage_new_rows(df: DataFrame, folder: str, num_batches: int) -> None:
    """Atomically append the rows not yet staged as a new partition, split across several files."""
    spark = df.sparkSession
    staging_table = PartitionedTable(spark, folder, "run")
    with scratch_scope(spark):
        num_runs = len(staging_table.partition_values())
        staging_table.declare(df.withColumn("run", F.lit(num_runs)).schema)
        new_rows = _find_unstaged_rows(df, staging_table) if num_runs else df
        if row_count := new_rows.count():
            write_options = {
                "maxRecordsPerFile": str(math.ceil(row_count / num_batches))
            }
            PartitionedTable(spark, folder, "run", write_options).replace_partition(
                new_rows, num_runs
            )


def _find_unstaged_rows(df: DataFrame, staging_table: PartitionedTable) -> DataFrame:
    """Return the rows missing from the staging table. Only days with mismatched checksums are compared row by row."""
    day = F.col(next(name for name in _ARRIVAL_COLUMNS if name in df.columns)).cast(
        "date"
    )
    day = F.coalesce(day, F.expr("date '0001-01-01'"))
    signed_rows = union_tables(
        [
            df.withColumn("sign", F.lit(1)),
            staging_table.read().withColumn("sign", F.lit(-1)),
        ]
    )
    checksum = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
        "decimal(20, 0)"
    )
    checksum_diffs = signed_rows.groupBy(day.alias("day")).agg(
        F.sum(F.col("sign") * checksum).alias("balance")
    )
    changed_days = [row.day for row in checksum_diffs.filter("balance != 0").collect()]
    count_diffs = (
        signed_rows.filter(day.isin(changed_days))
        .groupBy(*df.columns)
        .agg(F.sum("sign").alias("surplus"))
    )
    mismatches = materialize(count_diffs.filter("surplus != 0"))
    if not mismatches.filter("surplus < 0").isEmpty():
        raise RewrittenInputError(
            f"rows copied to {staging_table.path} were since changed or removed; use a new warehouse"
        )
    return mismatches.selectExpr("*", "explode(sequence(1, surplus))").select(
        *df.columns
    )
