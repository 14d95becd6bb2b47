from datetime import datetime
from decimal import Decimal

import pytest

from folioscope.operators import activity, monitoring, profile, scorecard
from folioscope.operators.scorecard import FactorInput, Scorecard
from folioscope.sources.inputs import FileInputs
from tests.support import AS_OF, days_ago, make_plan, make_raw_table, rows, make_table

CUSTOMER = {
    "education_level": "硕士",
    "profession": "14",
    "open_date": f"{days_ago(400):%Y%m%d}",
    "risk_tolerance": "C5",
}
CARDS = [
    scorecard.NEW_FUND_CARD,
    scorecard.EXISTING_FUND_CARD,
    scorecard.LEGACY_NEW_FUND_CARD,
    scorecard.LEGACY_EXISTING_FUND_CARD,
]


@pytest.fixture(scope="module")
def bands(spark, tables):
    return FileInputs(spark, tables).read("score_bands")


def test_trade_features(spark):
    trades = [
        {"cust_no": "buyer", "occur_date": days_ago(365), "app_amt": 1000},
        {
            "cust_no": "buyer",
            "business_code": "120",
            "occur_date": days_ago(92),
            "app_amt": 20,
        },
        {
            "cust_no": "buyer",
            "business_code": "120",
            "occur_date": days_ago(93),
            "app_amt": 20,
        },
        {"cust_no": "subscriber", "business_code": "120", "app_amt": 10.01},
        {"cust_no": "subscriber", "business_code": "120", "app_amt": 10},
        {"cust_no": "tried one", "app_amt": None},
        {"cust_no": "tried one", "business_code": "120", "app_amt": 1000},
        {
            "cust_no": "redeemer",
            "business_code": "142",
            "occur_date": days_ago(14),
            "app_amt": None,
        },
        {
            "cust_no": "earlier redeemer",
            "business_code": "124",
            "occur_date": days_ago(15),
            "etl_dt": AS_OF,
        },
    ]
    cleaned_df = make_plan(spark, fund_trades=trades).fund_trades
    assert rows(activity.purchase_activity(cleaned_df, AS_OF)) == [
        ("buyer", 1, 1, 20, None, None)
    ]
    assert rows(activity.subscription_only_buyers(cleaned_df, AS_OF)) == [
        ("subscriber", 1)
    ]
    assert rows(activity.recent_redeemers(cleaned_df, AS_OF)) == [("redeemer",)]


def test_inflows_and_clicks_use_eight_day_lookback(spark):
    transfers = [
        {"request_date": days_ago(7), "occur_bal": 100},
        {"return_info": "交易成功  ", "occur_bal": -30},
        {"request_date": days_ago(8), "etl_dt": AS_OF, "occur_bal": 1},
        {"return_info": "交易成功待确认", "occur_bal": 1},
        {"request_type": "02", "occur_bal": 1},
    ]
    noon = datetime(2020, 9, 11, 12)
    clicks = [{"event_time": noon, "ds": days_ago(age)} for age in (-1, 0, 7, 8)] + [
        {"cust_no": "untimed"}
    ]
    plan = make_plan(spark, bank_transfers=transfers, app_clicks=clicks)
    assert rows(plan.bank_inflow) == [("a", 70)]
    assert rows(plan.click_activity) == [("a", 2), ("untimed", 0)]


def test_missing_input_scores_no_points_and_null_input_uses_else_band(spark, bands):
    customer_ids = ["never bought", "past buyer"]
    plan = make_plan(
        spark,
        customer_info=[
            {**CUSTOMER, "cust_no": customer_id} for customer_id in customer_ids
        ],
        stock_holdings=[{"cust_no": customer_id} for customer_id in customer_ids],
        fund_trades=[
            {"cust_no": "past buyer", "occur_date": days_ago(365), "app_amt": 1000}
        ],
        score_bands=bands,
    )
    assert rows(plan.new_fund_propensity, "score", "hfscore", "amts") == [
        (1.3, None, None),
        (3.2, 0.9, 1),
    ]
    assert rows(plan.existing_fund_propensity, "score") == [(1.4,), (3.4,)]


def first_match(bands, value):
    for band in bands:
        if band.op == "else" or (band.op == "is" and value == band.text_value):
            return band.points
        if band.op != "is" and value is not None:
            if (">" in band.op and value > band.num_value) or (
                "=" in band.op and value == band.num_value
            ):
                return band.points
    return None


@pytest.mark.parametrize("card", CARDS, ids=lambda card: card.name)
def test_scores_match_reference_at_all_band_boundaries(spark, bands, card):
    sorted_bands = bands.filter(bands.card == card.name).orderBy("band_id").collect()
    bands_by_factor = {
        factor: [band for band in sorted_bands if band.factor == factor]
        for factor in card.factors
    }
    assert {band.factor for band in sorted_bands} == card.factors.keys()
    input_columns = {
        factor: "text" if factor_bands[0].op == "is" else "number"
        for factor, factor_bands in bands_by_factor.items()
    }
    thresholds = {band.num_value for band in sorted_bands} - {None}
    cases = [
        (None, threshold + Decimal(offset))
        for threshold in thresholds
        for offset in ("-0.0001", "0", "0.0001")
    ]
    cases += [
        (text, None)
        for text in {band.text_value for band in sorted_bands} | {"unlisted"}
    ]
    features_df = make_table(
        spark,
        "uid int, text string, number decimal(18,4)",
        [(i, *values) for i, values in enumerate(cases)],
    )
    test_card = Scorecard(
        card.name,
        {factor: FactorInput(column) for factor, column in input_columns.items()},
    )
    for row in (
        scorecard.apply_scorecard(features_df, bands, test_card)
        .join(features_df, "uid")
        .collect()
    ):
        expected = {
            factor: first_match(bands_by_factor[factor], row[column])
            for factor, column in input_columns.items()
        }
        assert {factor: row[factor] for factor in input_columns} == expected
        assert row.score == sum(points or 0 for points in expected.values())


def test_bands_are_evaluated_in_id_order(spark):
    base_band = {"card": "test", "factor": "size"}
    unsorted_bands = [
        {**base_band, "band_id": 4, "op": ">=", "num_value": 0, "points": 4},
        {**base_band, "band_id": 3, "op": "else", "points": 3},
        {**base_band, "band_id": 2, "op": ">", "num_value": 5, "points": 2},
        {**base_band, "band_id": 1, "op": ">=", "num_value": None, "points": 1},
    ]
    features_df = make_table(
        spark, "uid string, size int", [("a", 6), ("b", 5), ("c", None)]
    )
    card = Scorecard(
        "test", {"size": FactorInput("size"), "unbanded": FactorInput("size")}
    )
    scores_df = scorecard.apply_scorecard(
        features_df, make_raw_table(spark, "score_bands", unsorted_bands), card
    )
    assert rows(scores_df) == [("a", 2, 2, None), ("b", 3, 3, None), ("c", 3, 3, None)]


def test_profile_sets_push_flag_at_or_above_threshold(spark):
    scores_df = make_table(
        spark,
        "uid string, score decimal(12,2)",
        [("holder", 2.45), ("idle", 2.45), ("keen", 2.5)],
    )
    result_df = profile.customer_profile(
        make_table(
            spark, "uid string, tags_preference_vector string", [("tagged", "")]
        ),
        make_table(
            spark,
            "uid string, buy_fund_type_vector string, user_like_fund_type_vector string",
            [],
        ),
        make_table(spark, "uid string, holdday_avg decimal(18,2)", [("holder", 45)]),
        profile.pushed_customers(scores_df, Decimal("2.5")),
    )
    assert rows(result_df) == [
        ("holder", None, 0, 1.5, None, None, 0),
        ("keen", None, 2.5, 0, None, None, 1),
        ("tagged", "", 0, 0, None, None, 0),
    ]


def test_backtest_lift(spark):
    outcomes_df = make_table(
        spark,
        "score decimal(12,2), bought boolean",
        [(0.99, False)] * 2 + [(1, False), (1.5, True)],
    )
    assert rows(monitoring.propensity_backtest(outcomes_df)) == [
        (0, 2, 0, 0, 0),
        (1, 2, 1, 0.5, 2),
    ]
    assert rows(
        monitoring.propensity_backtest(outcomes_df.filter("not bought")), "lift"
    ) == [(None,), (None,)]


def test_drift_treats_null_as_distinct_value(spark):
    baseline_df = make_table(spark, "points decimal(6,2)", [(0,), (1,)]).toDF("rds")
    current_df = make_table(spark, "points decimal(6,2)", [(None,), (1,)]).toDF("rds")
    assert rows(monitoring.scorecard_drift(baseline_df, current_df, ["rds"])) == [
        ("rds", 0.5, 0.5, 0.5)
    ]
    assert rows(
        monitoring.scorecard_drift(baseline_df.limit(0), current_df, ["rds"])
    ) == [("rds", None, 0.5, None)]


def test_score_reasons_rank_by_lift_over_mean_instead_of_raw_points(spark):
    card = Scorecard(
        "test", dict.fromkeys(["common", "rare", "weak"], FactorInput(None))
    )
    schema = "uid string, score decimal(12,2), common decimal(6,2), rare decimal(6,2), weak decimal(6,2)"
    scores_df = make_table(
        spark, schema, [("pushed", 4, 3, 1, 0), ("other", 3, 2.5, None, 0.5)]
    )
    assert rows(scorecard.score_reasons(scores_df, card, Decimal(4), 3)) == [
        ("pushed", 1, "rare", 1, 0.5),
        ("pushed", 2, "common", 3, 0.25),
    ]


def test_profile_changes_exclude_unchanged_profiles(spark):
    schema = "uid string, vector string, is_push int"
    previous_df = make_table(
        spark, schema, [("left", None, None), ("moved", None, 0), ("same", None, 1)]
    )
    current_df = make_table(
        spark, schema, [("came", "", 0), ("moved", "", 1), ("same", None, 1)]
    )
    previous_df, current_df = (
        profile.prepare_profile_comparison(df, df.select("uid"))
        for df in (previous_df, current_df)
    )
    assert rows(profile.profile_changes(previous_df, current_df)) == [
        ("came", "added", None),
        ("left", "removed", None),
        ("moved", "changed", "is_push@vector"),
    ]
