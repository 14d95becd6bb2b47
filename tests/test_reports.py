"""Test reports and legacy rules against hand-calculated cases covering boundary values and nulls."""

import math
from datetime import date

import pytest

from folioscope.jobs import algorithms, customers, funds, profile, propensity, quality
from folioscope.operators import fund_types, monitoring, suitability
from tests.support import AS_OF, MadeUpInputs, days_ago, make_plan, rows, make_table


def test_lookback_window_filters_on_business_date_and_load_date(spark):
    trades = [
        {"occur_date": date(2020, 8, 28), "app_amt": None},
        {"occur_date": date(2020, 8, 27), "etl_dt": AS_OF, "app_amt": 1},
        {"occur_date": date(2020, 6, 11), "app_amt": 2},
        {"occur_date": AS_OF, "etl_dt": date(2020, 6, 10), "app_amt": 4},
        {"occur_date": date(2019, 9, 11), "app_amt": 8},
        {"occur_date": date(2019, 9, 10), "app_amt": 16},
        *(
            {"app_amt": 99, **overrides}
            for overrides in (
                {"occur_date": None},
                {"etl_dt": days_ago(-1)},
                {"fund_code": "863001"},
            )
        ),
    ]
    assert rows(
        propensity.lookback_window_scan(spark, MadeUpInputs(spark, fund_trades=trades))
    ) == [
        ("14D", "a", 1, None),
        ("1Y", "a", 5, 15),
        ("3M", "a", 3, 3),
        ("ALL", "a", 6, 31),
    ]


def test_segment_migration_counts_customers_per_transition(spark):
    open_dates = {
        "still new": "20200812",
        "just old": "20200811",
        "undated": None,
        "investor": "20100104",
    }
    inputs = MadeUpInputs(
        spark,
        customer_info=[
            {"cust_no": uid, "open_date": day} for uid, day in open_dates.items()
        ],
        stock_holdings=[{"cust_no": "investor", "occur_date": days_ago(27)}],
        fund_holdings=[
            {"cust_no": "unknown", "occur_date": date(2019, 9, 10), "stock_asset": 11}
        ],
    )
    assert rows(customers.segment_migration(spark, inputs)) == [
        ("0-0-0", "0-0-0", 1),
        ("0-0-0", "0-1-0", 1),
        ("0-0-1", "0-0-0", 1),
        ("0-0-1", "0-0-1", 1),
        ("2-0-0", "none", 1),
    ]


def test_suitability_mismatch_flags_only_conservative_equity_fund_holders(spark):
    schema = "uid string, cust_fundtype string"
    suitable_types = make_table(
        spark, schema, [("a", "104"), ("b", "102"), ("c", None), ("d", "106")]
    )
    held_types = [
        ("a", "108"),
        ("a", "102"),
        ("a", "105"),
        ("d", "104"),
        ("d", None),
        *((uid, "100") for uid in "bce"),
    ]
    scores = make_table(
        spark, "uid string, score double", [(uid, 30.0) for uid in "abcde"]
    )
    mismatches = suitability.suitability_mismatch(
        suitable_types, make_table(spark, schema, held_types), scores
    )
    assert rows(mismatches) == [("a", "104", "102@108", 30)]


def test_fund_factors_use_distinct_counts_and_default_to_zero(spark):
    fund_type_tags = [
        {"code": "F", "tag_type": "dfType", "tag_value": name}
        for name in ("bond", "equity", "equity")
    ]
    fund_type_lookup = [
        {
            "species_type": "fund_type",
            "tag_type": "dfType",
            "tag_value": name,
            "code": code,
        }
        for name, code in (("bond", "104"), ("equity", "100"))
    ]
    inputs = MadeUpInputs(
        spark,
        instrument_tags=[
            *fund_type_tags,
            *fund_type_lookup,
            {"code": "G "},
            {"code": "863001"},
            {"code": "H", "init_date": days_ago(7)},
        ],
        fund_trades=[
            {"app_amt": 5},
            {"app_amt": 6},
            {"cust_no": "trial", "app_amt": 1},
        ],
        fund_holdings=[
            *[{"stock_asset": 2}] * 2,
            {"cust_no": "b", "stock_asset": None},
            {"cust_no": "late", "occur_date": days_ago(1), "etl_dt": AS_OF},
        ],
    )
    assert rows(algorithms.fund_factor_table(spark, inputs)) == [
        ("F", "100@104", 2, 1, 2, 4),
        ("G", None, 1, 0, 0, 0),
    ]


def test_legacy_tag_affinity_decays_and_uses_shorter_stop_list(spark):
    stock_tags = [
        {"species_type": "stock", "code": "S", "tag_value": value}
        for value in ("沪深300", "中证800", None)
    ]
    fund_tags = [
        {"code": "F", "tag_value": "中证800", "weight": 0.5},
        {"code": "F", "tag_value": "x", "weight": None},
    ]
    plan = make_plan(
        spark,
        instrument_tags=stock_tags + fund_tags,
        stock_holdings=[{"stock_asset": 1}, {"sec_code": "T", "stock_asset": 3}],
        fund_holdings=[{"occur_date": days_ago(50), "stock_asset": 9}],
    )
    # The stock scores 3 * (1 + 1/4). The fund, sold 50 days ago, scores 3 * (1 - 50/100).
    assert rows(plan.tag_affinity_legacy, "tag_value", "score") == [
        ("x", 0),
        ("中证800", 0.75),
        ("沪深300", 3.75),
    ]


def test_fund_net_flows_aggregate_by_monday_to_sunday_week(spark):
    sunday = date(2020, 9, 6)
    monday = date(2020, 9, 7)
    trades = [
        {"occur_date": sunday, "business_code": "120", "cfm_amt": 10},
        {"occur_date": monday, "cfm_amt": None, "app_amt": 50},
        {"occur_date": monday, "business_code": "142", "cfm_amt": 3},
        {"business_code": "143", "cfm_amt": 99},
        {"etl_dt": days_ago(-1), "cfm_amt": 99},
    ]
    flows = funds.fund_net_flows(spark, MadeUpInputs(spark, fund_trades=trades))
    assert rows(flows) == [
        ("F", date(2020, 8, 31), 10, 0, 10, 10),
        ("F", monday, 0, 3, -3, 7),
    ]


def test_position_reconciliation_requires_match_to_the_cent(spark):
    closing_positions = [
        ("S", 1),
        ("S", 2),
        ("cent", 5),
        ("null", None),
        ("pnl", 7),
        (None, 1),
    ]
    holdings = [("S", 3), ("cent", 5.01), ("null", 0), ("holdings", None)]
    inputs = MadeUpInputs(
        spark,
        security_pnl=[
            {"sec_code": code, "current_position_asset": value}
            for code, value in closing_positions
        ],
        stock_holdings=[
            {"sec_code": code, "stock_asset": value} for code, value in holdings
        ],
    )
    assert rows(quality.position_reconciliation(spark, inputs)) == [
        (AS_OF, 2, 1, 1, 1, 0.01)
    ]


def test_information_value_treats_null_as_a_bin_and_stays_finite(spark):
    scores = make_table(
        spark,
        "bought boolean, telling int, flat int",
        [(True, 1, 0), *[(False, None, 0)] * 3],
    )
    # With additive smoothing of 0.5 per count, the bins hold 3/4 and 1/4 of buyers and 1/8 and 7/8 of non-buyers.
    expected = [("flat", 1, 0), ("telling", 2, pytest.approx(5 / 8 * math.log(21)))]
    assert rows(monitoring.information_value(scores, ["telling", "flat"])) == expected


def test_legacy_scorecard_eligibility_and_scores(spark):
    risk_labels = {"holder": "C5", "lapsed": "C1", "unlabelled": " "}
    customer_rows = [
        {"cust_no": uid, "risk_tolerance": "C1", "evaluate_value": label}
        for uid, label in risk_labels.items()
    ]
    customer_rows += [
        {"cust_no": "cent", "max_net_asset": 0.01},
        {"cust_no": "company", "is_org": "1"},
    ]
    customer_rows += [
        {"cust_no": "penniless", "max_net_asset": 0},
        {"cust_no": "unknown", "max_net_asset": None},
    ]
    bands = [
        {"op": "is", "text_value": "C5", "points": 0.5, "band_id": 1},
        {"op": "else", "points": 0.1, "band_id": 2},
    ]
    plan = make_plan(
        spark,
        customer_info=customer_rows,
        stock_holdings=[
            {"cust_no": uid} for uid in ("unlabelled", "penniless", "company")
        ],
        fund_holdings=[
            {"cust_no": "holder", "occur_date": date(2020, 3, 11), "stock_asset": 11},
            {"cust_no": "lapsed", "occur_date": date(2020, 3, 10), "stock_asset": 11},
        ],
        score_bands=[
            {**band, "card": card, "factor": "risks"}
            for band in bands
            for card in ("new_legacy", "existing_legacy")
        ],
    )
    active_customers = [("holder", 0.5, 0.5), ("unlabelled", 0, None)]
    assert (
        rows(plan.existing_fund_propensity_legacy, "uid", "score", "risks")
        == active_customers
    )
    funded_customers = sorted(
        [*active_customers, ("cent", 0, None), ("lapsed", 0.1, 0.1)]
    )
    assert (
        rows(plan.new_fund_propensity_legacy, "uid", "score", "risks")
        == funded_customers
    )


def test_equity_experience_requires_more_than_ten_units_of_a_qualifying_type(spark):
    type_names = {
        "exact": "普通股票型基金",
        "part": "某QDII基金",
        "longer": "普通股票型基金A",
        "nameless": None,
    }
    holdings = [
        {
            "cust_no": code,
            "fund_code": code,
            "stock_balance": 10.01,
            "occur_date": days_ago(900),
        }
        for code in type_names
    ]
    holdings += [
        {"cust_no": "longer", "fund_code": "exact", "stock_balance": units}
        for units in (10, None)
    ]
    tags = [
        {"code": code, "tag_type": "dfType", "tag_value": name}
        for code, name in type_names.items()
    ]
    plan = make_plan(spark, fund_holdings=holdings, instrument_tags=tags)
    experience = fund_types.equity_fund_experience(plan.fund_holdings, plan.tags, AS_OF)
    assert rows(experience) == [("exact", 1), ("longer", 0), ("part", 1)]


def test_profile_changes_distinguish_tag_reindexing_from_value_changes(spark):
    # The new tag "a" moves "b" from position 1 to 2, where "c" used to be.
    tags_by_date = {
        days_ago(7): {"F": "b", "G": "c"},
        AS_OF: {"E": "a", "F": "b", "G": "b"},
    }
    inputs = MadeUpInputs(
        spark,
        instrument_tags=[
            {"code": code, "tag_value": tag, "init_date": day}
            for day in tags_by_date
            for code, tag in tags_by_date[day].items()
        ],
        fund_holdings=[
            {"cust_no": code, "fund_code": code, "stock_asset": 5, "occur_date": day}
            for day in tags_by_date
            for code in "FG"
        ],
    )
    assert rows(profile.profile_changes(spark, inputs)) == [
        ("F", "renumbered", "tags_preference_vector"),
        ("G", "changed", "tags_preference_vector"),
    ]
