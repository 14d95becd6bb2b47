import random
from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from folioscope.operators import baskets, funds, suitability, vectors
from tests.support import AS_OF, days_ago, make_plan, rows, make_table

TYPE_TAGS = [
    {"code": "F", "tag_type": "dfType", "tag_value": "equity"},
    {"code": "F", "tag_type": "dfType", "tag_value": "bond"},
    {"code": "G", "tag_type": "dfType", "tag_value": "no code"},
    {"code": "100", "species_type": "fund_type", "tag_value": "equity"},
    {"code": "100", "species_type": "fund_type", "tag_value": "equity "},
    {"code": "104", "species_type": "fund_type", "tag_value": "bond"},
]

# Expected fund types for risk scores 0, 5, ..., 75, keyed by (stock position, return), with a benchmark return of 5.
TYPES_BY_SCORE = {
    (50, 4.9999): "106 106 106 106 106 105 104 104 102 102 101 101 101 108 100 100",
    (50, 5): "106 106 106 106 105 105 104 104 104 104 102 102 101 101 100 100",
    (49.9999, 5): "106 106 106 106 106 105 104 104 102 102 101 101 100 100 100 100",
    (0.0001, -20): "106 106 105 105 104 104 104 104 102 102 101 101 108 108 100 100",
    (0, None): "106 106 106 106 106 105 104 104 104 102 101 101 100 100 100 100",
}


def test_latest_purchase_is_selected_by_load_date(spark):
    trades = [
        {"occur_date": days_ago(2), "app_amt": 900},
        {
            "occur_date": days_ago(9),
            "etl_dt": days_ago(1),
            "app_amt": 50,
            "cfm_amt": None,
        },
        {
            "occur_date": days_ago(9),
            "etl_dt": days_ago(1),
            "app_amt": 50,
            "cfm_amt": -1,
        },
        {"app_amt": 1},
        {"app_amt": 70, "business_code": "124"},
        {"app_amt": 70, "occur_date": None},
    ]
    assert rows(make_plan(spark, fund_trades=trades).latest_purchases) == [
        ("a", "F", 50, -1, days_ago(9))
    ]


def test_fund_maps_to_all_matching_type_codes(spark):
    trades = [{"fund_code": code, "app_amt": 5} for code in "FGH"]
    holdings = [
        {"stock_balance": 11, "occur_date": None},
        {"cust_no": "leftover", "stock_balance": 10, "stock_asset": 99},
    ]
    plan = make_plan(
        spark, fund_trades=trades, fund_holdings=holdings, instrument_tags=TYPE_TAGS
    )
    assert rows(plan.purchased_fund_types) == [("a", "F", "100"), ("a", "F", "104")]
    assert rows(plan.held_fund_types) == [("a", "hold", "100"), ("a", "hold", "104")]
    assert rows(plan.fund_type_index) == [("100", 1), ("104", 2)]


def test_suitability_rules_at_score_bucket_boundaries(spark):
    expected = {
        (position, profit, 5 * bucket + offset): fund_type
        for (position, profit), types in TYPES_BY_SCORE.items()
        for bucket, fund_type in enumerate(types.split())
        for offset in (0, 4.99)
    }
    expected |= dict.fromkeys(
        [(50, None, 65), (10, None, 65), (-1, 5, 65), (None, 5, 65)]
    )
    investors_df = make_table(
        spark,
        "uid string, stock_position double, profit_ratio double, score double",
        [(str(case), *case) for case in expected] + [("unscored", 0, 0, None)],
    )
    result_df = suitability.suitable_fund_types(
        investors_df.select("uid", "score"), investors_df, investors_df, F.lit(5)
    )
    assert dict(rows(result_df, "uid", "cust_fundtype")) == {
        str(case): fund_type for case, fund_type in expected.items()
    }


def test_benchmark_return_filters_by_index_and_batch_date(spark):
    quotes = [
        {"chg_1y": 3},
        {"chg_1y": 4, "secucode": "IX0001 "},
        {"chg_1y": 9, "secucode": "IX0002"},
        {"chg_1y": 9, "tradedate": days_ago(1)},
        {"chg_1y": 9, "init_date": days_ago(-4)},
    ]
    benchmark = suitability.benchmark_return(
        make_plan(spark, index_returns=quotes).index_returns, "IX0001", AS_OF
    )
    assert rows(spark.range(1).select(benchmark)) == [(4,)]


def test_fund_type_vectors_distinguish_null_from_empty(spark):
    index_df = make_table(
        spark, "fund_type string, position int", [("100", 1), ("104", 4)]
    )
    purchased_df = make_table(
        spark,
        "uid string, fund_type string",
        [("a", "104"), ("a", "100"), ("a", "100")],
    )
    suitable_df = make_table(
        spark,
        "uid string, cust_fundtype string",
        [("b", None), ("c", "104"), ("c", "100"), ("c", "104")],
    )
    assert rows(vectors.fund_type_vectors(purchased_df, suitable_df, index_df)) == [
        ("a", "1#1,4#1", None),
        ("b", None, ""),
        ("c", None, "100@104"),
    ]


def test_conversion_window_spans_view_date_through_seven_days_later(spark):
    purchase_ages = {"same day": 8, "last day": 1, "too late": 0, "before": 9}
    views = [
        {"cust_no": uid, "item_code": "F", "event_time": datetime(2020, 9, 3, 23, 59)}
        for uid in purchase_ages
    ]
    trades = [
        {"cust_no": uid, "occur_date": days_ago(age), "app_amt": 5}
        for uid, age in purchase_ages.items()
    ]
    plan = make_plan(
        spark,
        app_clicks=views * 2,
        fund_trades=[*trades, {"cust_no": "never looked", "app_amt": 5}],
    )
    assert rows(
        funds.click_purchase_conversion(plan.clicks, plan.fund_trades, AS_OF, 7)
    ) == [("F", 4, 2, 0.5)]


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(3)
    purchases = {
        f"c{i}": sorted(rng.sample("ABCDEFG", rng.randint(1, 6))) for i in range(100)
    }
    support_counts = Counter(
        "@".join(subset)
        for basket in purchases.values()
        for size in range(1, 7)
        for subset in combinations(basket, size)
    )
    pairs_df = make_table(
        spark,
        "uid string, fund_code string",
        [(uid, fund) for uid in purchases for fund in purchases[uid]],
    )
    itemsets_df = baskets.find_frequent_itemsets(
        pairs_df, min_customers=3, min_share=Fraction(7, 100)
    )
    assert 7 in support_counts.values()
    assert dict(rows(itemsets_df, "funds", "customers")) == {
        key: count for key, count in support_counts.items() if count >= 7
    }


def test_frequent_itemsets_handle_basket_with_thousand_frequent_funds(spark):
    single_fund_df = spark.range(3000).selectExpr(
        "string(id) as uid", "string(id % 1000) as fund_code"
    )
    nominee_df = spark.range(1000).selectExpr(
        "'nominee' as uid", "string(id) as fund_code"
    )
    itemsets_df = baskets.find_frequent_itemsets(
        single_fund_df.union(nominee_df), min_customers=3, min_share=Fraction(0)
    )
    assert rows(itemsets_df, "set_size", "customers") == [(1, 4)] * 1000
