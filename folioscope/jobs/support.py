"""Shared defaults and helpers for jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from folioscope.config import Settings
from folioscope.functions.numbers import cast_decimals_to_double
from folioscope.plans.profiling import ProfilePlan
from folioscope.sources.inputs import Source, open_inputs
from folioscope.sources.warehouse import DatedTable, Warehouse

# Default batch date for jobs.
BATCH_DATE = date(2020, 9, 11)

# Default lookback period for jobs that compare two dates.
FOUR_WEEKS = timedelta(weeks=4)


def build_profile_plan(
    spark: SparkSession, source: Source, as_of: date, settings: Settings
) -> ProfilePlan:
    return ProfilePlan(open_inputs(spark, source), as_of, settings)


def get_output_table(spark: SparkSession, name: str, settings: Settings) -> DatedTable:
    return Warehouse(spark, settings.warehouse).table(name)


def publish_snapshot(plan: ProfilePlan, name: str, df: DataFrame) -> DataFrame:
    """Overwrite an output table's snapshot for the batch date with `df` and read it back. Other dates are unchanged."""
    table = get_output_table(plan.inputs.spark, name, plan.settings)
    table.write_snapshot(df, plan.as_of)
    return cast_decimals_to_double(table.read_snapshot(plan.as_of))
