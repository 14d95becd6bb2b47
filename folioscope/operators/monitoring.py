"""Monitoring across batch dates: segment migration, score backtesting and factor drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.activity import is_qualifying_purchase
from folioscope.operators.combine import union_tables
from folioscope.sources.scans import scan_window
from folioscope.sources.workspace import local_table, materialize


def segment_migration(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Count customers per segment transition. Segments are formatted as `fund-stock-new`, or `none` if missing."""
    segment = "concat_ws('-', is_fund_user, is_stock_user, is_new_user)"
    transitions = previous.selectExpr("uid", f"{segment} as from_segment").join(
        current.selectExpr("uid", f"{segment} as to_segment"), "uid", "full"
    )
    return (
        transitions.fillna("none")
        .groupBy("from_segment", "to_segment")
        .agg(F.expr("count(*) as customers"))
    )


def label_buyers(
    customers: DataFrame,
    fund_trades: DataFrame,
    business_codes: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Add the label `bought`: whether the customer bought a fund in (`start_date`, `end_date`], as of `end_date`."""
    trades = scan_window(fund_trades, end_date).filter(F.col("occur_date") > start_date)
    buyers = (
        trades.filter(is_qualifying_purchase(*business_codes))
        .select("uid")
        .distinct()
        .withColumn("bought", F.lit(True))
    )
    return customers.join(buyers, "uid", "left").fillna({"bought": False})


def propensity_backtest(labelled_scores: DataFrame) -> DataFrame:
    """Compute the purchase rate of each integer score band and its lift over the overall rate."""
    bands = materialize(
        labelled_scores.groupBy(F.expr("int(floor(score))").alias("score_band")).agg(
            F.expr("count(*) as customers"), F.expr("count_if(bought) as buyers")
        )
    )
    overall_rate = bands.selectExpr("sum(buyers) / sum(customers)").scalar()
    band_rates = bands.withColumn("buy_rate", F.expr("buyers / customers"))
    return band_rates.withColumn("lift", F.try_divide("buy_rate", overall_rate))


def scorecard_drift(
    previous: DataFrame, current: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Compare each factor's points on two dates by mean and by total variation distance (`shift`)."""
    combined = union_tables(
        [
            previous.withColumn("is_after", F.lit(False)),
            current.withColumn("is_after", F.lit(True)),
        ]
    )
    histograms = (
        combined.unpivot("is_after", list(factors), "factor", "points")
        .groupBy("factor", "points")
        .agg(
            F.expr("count_if(not is_after) as before"),
            F.expr("count_if(is_after) as after"),
        )
    )
    distributions = histograms.selectExpr(
        "factor",
        "coalesce(double(points), 0) as points",
        "try_divide(before, sum(before) over (partition by factor)) as before",
        "try_divide(after, sum(after) over (partition by factor)) as after",
    )
    drift = distributions.groupBy("factor").agg(
        F.expr("sum(points * before) as mean_before"),
        F.expr("sum(points * after) as mean_after"),
        F.expr("sum(abs(before - after)) / 2 as shift"),
    )
    all_factors = local_table(
        previous.sparkSession, [(name,) for name in factors], "factor string"
    )
    return all_factors.join(drift, "factor", "left")


def information_value(labelled_scores: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute each factor's information value (IV) for `bought`. Below about 0.02, a factor is not predictive.

    Each distinct points value, including null, is a bin. Counts are smoothed by adding 0.5, so that the IV stays
    finite when a bin contains only one class.
    """
    bins = (
        labelled_scores.unpivot("bought", list(factors), "factor", "points")
        .groupBy("factor", "points")
        .agg(
            F.expr("count_if(bought) + 0.5d as buyers"),
            F.expr("count_if(not bought) + 0.5d as others"),
        )
    )
    distributions = bins.selectExpr(
        "factor",
        "buyers / sum(buyers) over (partition by factor) as of_buyers",
        "others / sum(others) over (partition by factor) as of_others",
    )
    return distributions.groupBy("factor").agg(
        F.expr("count(*) as bins"),
        F.expr(
            "sum((of_buyers - of_others) * ln(of_buyers / of_others)) as information_value"
        ),
    )
