"""Compare the sketch-based approximate jobs with exact results."""

import numpy as np
import pytest

from folioscope.jobs import customers, interests, propensity, sql
from folioscope.operators import estimates
from tests.support import AS_OF, make_plan, rows, run_sql


def assert_close_percentiles(result_df, column):
    sorted_pdf = result_df.toPandas().sort_values(column)
    exact = 100 * sorted_pdf[column].rank(method="min") / len(sorted_pdf)
    assert (sorted_pdf.percentile - exact).abs().max() <= 1 + 100 / len(sorted_pdf)
    assert sorted_pdf.percentile.is_monotonic_increasing
    assert sorted_pdf.percentile.between(0, 100).all()
    assert sorted_pdf.groupby(column).percentile.nunique().max() == 1


@pytest.mark.parametrize("size", [1, 60_000])
def test_percentiles_stay_within_tolerance_with_many_ties(spark, size):
    values_df = spark.range(0, size, 1, 6).selectExpr(
        "if(id % 4 < 2, 100 * (id % 4), sqrt(id)) as value"
    )
    assert_close_percentiles(estimates.approx_percentiles(values_df, "value"), "value")


def test_risk_percentiles(spark, dirty_tables):
    result_df = customers.approx_risk_percentile(spark, dirty_tables)
    exact = run_sql(dirty_tables, sql.build_statement("drawdown_ranks")).to_pandas()
    assert rows(result_df, "uid", "max_retracement") == sorted(
        zip(exact.uid, exact.max_retracement, strict=True)
    )
    assert_close_percentiles(result_df, "max_retracement")


def test_tag_reach(spark, dirty_tables):
    exact = (
        run_sql(dirty_tables, sql.build_statement("exact_tag_reach"))
        .to_pandas()
        .set_index("tag")
        .customers.to_dict()
    )
    assert dict(rows(interests.approx_tag_reach(spark, dirty_tables))) == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_tag_reach_deduplicates_customers_across_instruments(spark):
    holdings_df = spark.range(300_000).selectExpr(
        "string(id % 199999) as uid",
        "string(id % 2) as fund_code",
        f"date '{AS_OF}' as occur_date",
        "occur_date as etl_dt",
    )
    plan = make_plan(
        spark, instrument_tags=[{"code": code, "tag_value": "both"} for code in "01"]
    )
    reach_df = estimates.tag_reach(plan.stock_holdings, holdings_df, plan.tags, AS_OF)
    assert rows(reach_df) == [("both", pytest.approx(199_999, rel=0.05))]


def test_asset_quantiles(spark, dirty_tables):
    statement = f"""
        SELECT occur_date, sum(asset_jz + net_asset_rz)::DOUBLE AS value FROM ({sql.build_statement("clean_assets")})
        WHERE occur_date <= '{AS_OF}' AND etl_dt <= '{AS_OF}' GROUP BY uid, occur_date HAVING value IS NOT NULL
    """
    daily_groups = run_sql(dirty_tables, statement).to_pandas().groupby("occur_date")
    assets_by_day = {day: group.value.to_numpy() for day, group in daily_groups}
    quantiles = rows(propensity.approx_asset_quantiles(spark, dirty_tables))
    assert len(quantiles) == 6 * len(assets_by_day)
    for day, percentile, count, estimate in quantiles:
        assert count == len(assets_by_day[day])
        assert estimate in assets_by_day[day]
        assert 100 * np.mean(assets_by_day[day] < estimate) <= percentile + 0.5
        assert 100 * np.mean(assets_by_day[day] <= estimate) >= percentile - 0.5
