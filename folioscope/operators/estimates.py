"""Approximate aggregates that use small mergeable sketches to avoid a global sort or an expensive distinct count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.dates import ONE_YEAR
from folioscope.operators.activity import sum_net_assets
from folioscope.operators.combine import union_tables
from folioscope.operators.vectors import instrument_tag_keys
from folioscope.sources.scans import FACT_DATES, scan_window
from folioscope.sources.workspace import materialize

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_percentiles(
    df: DataFrame, column: str, num_quantiles: int = 200
) -> DataFrame:
    """Add each row's `percentile` rank in `column`, accurate to `100 / num_quantiles` points plus the sketch error.

    The rank is the percentage of evenly spaced quantiles strictly below the value, so ties share the lowest percentile.
    """
    materialized = materialize(df)
    fractions = ", ".join(f"{(i + 0.5) / num_quantiles}d" for i in range(num_quantiles))
    cut_points = materialized.selectExpr(
        f"approx_percentile(double({column}), array({fractions}), {_QUANTILE_ACCURACY})"
    ).scalar()
    return (
        materialized.withColumn("_cuts", cut_points)
        .withColumn(
            "percentile",
            F.expr(
                f"100 * size(filter(_cuts, cut -> cut < double({column}))) / {num_quantiles}"
            ),
        )
        .drop("_cuts")
    )


def asset_quantiles(
    assets: DataFrame, as_of: date, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate net asset quantiles per day, with the exact count of customers who have net assets."""
    sorted_percents = sorted(set(percents))
    quantiles = F.approx_percentile(
        F.col("net_asset").cast("double"),
        [percent / 100 for percent in sorted_percents],
        _QUANTILE_ACCURACY,
    )
    return (
        sum_net_assets(scan_window(assets, as_of), "uid", "occur_date")
        .filter("net_asset is not null")
        .groupBy("occur_date")
        .agg(F.expr("count(*) as customers"), quantiles.alias("net_asset"))
        .withColumn("percent", F.lit(sorted_percents))
        .selectExpr("occur_date", "customers", "inline(arrays_zip(percent, net_asset))")
        .select("occur_date", "percent", "customers", "net_asset")
    )


def tag_reach(
    stock_holdings: DataFrame, fund_holdings: DataFrame, tags: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the number of distinct customers who held an instrument with each tag during the past year.

    HyperLogLog sketches are built per instrument and merged per tag, so the tag join never fans out customer rows.
    """
    stocks = stock_holdings.selectExpr(
        "'stock' as species_type", "sec_code as code", "uid", *FACT_DATES
    )
    funds = fund_holdings.selectExpr(
        "'fund' as species_type", "fund_code as code", "uid", *FACT_DATES
    )
    holder_sketches = (
        scan_window(union_tables([stocks, funds]), as_of, ONE_YEAR)
        .drop(*FACT_DATES)
        .distinct()
        .groupBy("species_type", "code")
        .agg(F.hll_sketch_agg("uid", _SKETCH_BITS).alias("holders"))
    )
    return (
        holder_sketches.join(
            instrument_tag_keys(tags).drop("weight").distinct(),
            ["species_type", "code"],
        )
        .groupBy("tag")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("holders")).alias("customers"))
    )
