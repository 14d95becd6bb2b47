"""Helpers for comparing results and building small test DataFrames."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegerType, StructType

from folioscope.config import DEFAULTS, Settings
from folioscope.plans.profiling import ProfilePlan
from folioscope.sources.inputs import Inputs
from folioscope.sources.schemas import SCHEMAS
from folioscope.sources.workspace import local_table

AS_OF = date(2020, 9, 11)


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days=days)


def data_files(directory: str | Path) -> set[Path]:
    """Return all Parquet files under a directory. Each write generates new file names."""
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_sql(input_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, ignoring small floating-point differences when ordering."""

    def sort_key(row: tuple) -> list:
        return [
            (
                value is None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _same_value(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, converting decimals to floats for comparison with numeric literals."""
    table = (result.select(*columns) if columns else result).toArrow()
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in to_sorted_tuples(table)
    ]


def rows_scanned(result: DataFrame) -> int:
    """Execute a query and return the number of rows its file scan decodes. The plan must not contain a shuffle."""
    result.collect()
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def make_table(
    spark: SparkSession, schema: StructType | str, records: Iterable[tuple]
) -> DataFrame:
    """Build a small DataFrame, converting numbers to decimals and dates to `yyyyMMdd` integers to match the schema."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def convert(value: object, data_type: object) -> object:
        if isinstance(data_type, DecimalType) and value is not None:
            return Decimal(str(value))
        if isinstance(data_type, IntegerType) and isinstance(value, date):
            return int(value.strftime("%Y%m%d"))
        return value

    typed_rows = [
        [
            convert(value, field.dataType)
            for value, field in zip(row, struct, strict=True)
        ]
        for row in records
    ]
    return local_table(spark, typed_rows, struct)


# Default column values for test input rows. In addition, amounts default to 0 and the load date to the business date.
_DEFAULT_VALUES = {
    "cust_no": "a",
    "open_date": "20100104",
    "cust_status": "0",
    "is_org": "0",
    "risk_tolerance": "C3",
    "max_net_asset": 1000,
    "sec_code": "S",
    "sec_type": "66",
    "fund_code": "F",
    "business_code": "122",
    "request_type": "01",
    "return_info": "交易成功",
    "category": "基金",
    "species_type": "fund",
    "weight": 1,
    "secucode": "IX0001",
    "occur_date": AS_OF,
    "request_date": AS_OF,
    "tradedate": AS_OF,
    "init_date": AS_OF,
    "ds": AS_OF,
}


def make_raw_table(
    spark: SparkSession, name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build an input table from partial records, filling omitted columns with defaults or nulls."""
    schema = SCHEMAS[name]
    zeros = {
        field.name: 0 for field in schema if isinstance(field.dataType, DecimalType)
    }
    complete_rows = []
    for record in records:
        assert set(record) <= set(schema.names)
        business_date = record.get("occur_date", record.get("request_date"))
        values = {
            **zeros,
            **_DEFAULT_VALUES,
            "etl_dt": business_date if isinstance(business_date, date) else AS_OF,
            **record,
        }
        complete_rows.append(tuple(values.get(column) for column in schema.names))
    return make_table(spark, schema, complete_rows)


class MadeUpInputs(Inputs):
    """In-memory inputs built from records or DataFrames. Unspecified tables are empty."""

    def __init__(self, spark: SparkSession, **tables: Iterable[Mapping] | DataFrame):
        super().__init__(spark)
        self.tables = tables

    def read(self, table: str) -> DataFrame:
        data = self.tables.get(table, [])
        return (
            data
            if isinstance(data, DataFrame)
            else make_raw_table(self.spark, table, data)
        )

    def as_stored(self, table: str) -> DataFrame:
        return self.read(table)


def make_plan(
    spark: SparkSession, as_of: date = AS_OF, settings: Settings = DEFAULTS, **tables
) -> ProfilePlan:
    return ProfilePlan(MadeUpInputs(spark, **tables), as_of, settings)
