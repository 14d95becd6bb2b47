"""Intermediate results stored in the cluster's shared folder, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folioscope.sources import files

_scope_tables: ContextVar[list[str] | None] = ContextVar("scope_tables", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="folioscope-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Eagerly write `rows` to a new scratch table and read it back, so that they are computed only once.

    This truncates the lineage like `checkpoint()`, but still allows column pruning and lets Spark choose join
    strategies from the table's actual size. Pass `schema` to read the same files with different logical types. The
    table is deleted when the application ends, or earlier by an enclosing `scratch_scope`.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "scratch")
    rows.write.mode("errorifexists").parquet(path)
    _register_cleanup(spark, path)
    return spark.read.schema(schema or rows.schema).parquet(path)


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors. It is cleaned up like a scratch table."""
    file_system, hadoop_path = files.resolve_hadoop_path(
        spark, new_folder(spark, "scratch")
    )
    file_system.mkdirs(hadoop_path)
    path = file_system.makeQualified(hadoop_path).toString()
    _register_cleanup(spark, path)
    return path


def _register_cleanup(spark: SparkSession, path: str) -> None:
    if (scope_tables := _scope_tables.get()) is not None:
        scope_tables.append(path)
    else:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables this thread created in the block, so they do not accumulate in long runs.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    outer_context = copy_context()
    scratch_paths: list[str] = []
    token = _scope_tables.set(scratch_paths)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _scope_tables.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of parameters or metadata that has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
