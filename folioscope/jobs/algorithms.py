"""Jobs that assemble an algorithm's declared factors and run the algorithm on them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioscope.config import DEFAULTS, Settings
from folioscope.functions.numbers import cast_decimals_to_double
from folioscope.jobs.support import BATCH_DATE, build_profile_plan
from folioscope.operators import algorithms
from folioscope.operators.algorithms import WEALTH_INTEREST, Algorithm
from folioscope.operators.factors import Factor
from folioscope.plans.factors import FACTORS, customer_factors, fund_factors
from folioscope.sources.inputs import Source


def customer_factor_table(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    factors: Sequence[Factor] = FACTORS,
) -> DataFrame:
    """Return one row per customer in the customer master, with a column for each declared customer factor."""
    return cast_decimals_to_double(
        customer_factors(build_profile_plan(spark, source, as_of, settings), factors)
    )


def fund_factor_table(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    factors: Sequence[Factor] = FACTORS,
) -> DataFrame:
    """Return one row per tagged fund on offer, with a column for each declared fund factor."""
    return cast_decimals_to_double(
        fund_factors(build_profile_plan(spark, source, as_of, settings), factors)
    )


def apply_algorithm(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    algorithm: Algorithm = WEALTH_INTEREST,
    factors: Sequence[Factor] = FACTORS,
) -> DataFrame:
    """Run a user-defined scoring algorithm on the full customer factor table."""
    return algorithms.apply_algorithm(
        customer_factor_table(spark, source, as_of, settings, factors), algorithm
    )
