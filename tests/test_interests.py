from pytest import approx

from folioscope.config import Settings
from folioscope.operators import affinity, vectors
from tests.support import days_ago, make_plan, rows, make_table

FUNDS = [
    {"fund_code": "large", "stock_asset": 300},
    {"fund_code": "small", "stock_asset": 100},
    {"fund_code": "sold", "occur_date": days_ago(20), "stock_asset": 900},
    {"fund_code": "sold long ago", "occur_date": days_ago(100), "stock_asset": 900},
    {"fund_code": "forgotten", "occur_date": days_ago(101), "stock_asset": 900},
]


def make_tag_scores_df(spark, records):
    return make_table(
        spark, "uid string, tag_type string, tag_value string, score double", records
    )


def test_fund_affinities(spark):
    plan = make_plan(spark, fund_holdings=FUNDS)
    expected_base = {"large": 0.75, "small": 0.25, "sold": 0, "sold long ago": 0}
    expected_boosted = {"large": 5.25, "small": 3.75, "sold": 2.4, "sold long ago": 0}
    assert dict(rows(plan.fund_affinity, "fund_code", "score")) == expected_base
    assert dict(rows(plan.fund_affinity_boosted, "fund_code", "score")) == approx(
        expected_boosted
    )


def test_stock_affinities(spark):
    stocks = [
        {"stock_asset": 200},
        {"sec_code": "bond", "sec_type": "61", "stock_asset": 500},
        {"cust_no": "no assets", "stock_asset": 200},
        {"cust_no": "no asset row", "stock_asset": 200},
        {"cust_no": "faded", "occur_date": days_ago(100)},
    ]
    assets = [{"asset_jz": 1000, "asset_rz": None}, {"cust_no": "no assets"}]
    plan = make_plan(spark, stock_holdings=stocks, account_assets=assets)
    assert dict(rows(plan.stock_affinity, "uid", "score")) == {
        "a": approx(3.6),
        "no assets": 3,
        "no asset row": None,
    }
    expected_legacy = {"a": 6, "no assets": 6, "no asset row": 6, "faded": 0}
    assert dict(rows(plan.stock_affinity_portfolio, "uid", "score")) == expected_legacy


def test_tag_affinity_sums_funds_and_stocks_and_applies_stop_tags_to_stocks_only(spark):
    tags = [
        {"code": "large", "tag_type": "industry", "tag_value": "steel"},
        {"code": "large", "tag_type": "index", "tag_value": "沪深300"},
        {"code": "small", "tag_type": "industry", "tag_value": None, "weight": None},
        {
            "code": "large",
            "tag_type": "industry",
            "tag_value": "outdated",
            "init_date": days_ago(7),
        },
        {
            "code": "large",
            "species_type": "stock",
            "tag_type": "industry",
            "tag_value": "same code",
        },
        {
            "code": "S",
            "species_type": "stock",
            "tag_type": "industry",
            "tag_value": "steel ",
            "weight": 0.5,
        },
        {
            "code": "S",
            "species_type": "stock",
            "tag_type": "index",
            "tag_value": "沪深300",
        },
        {
            "code": "S",
            "species_type": "stock",
            "tag_type": "concept",
            "tag_value": None,
        },
    ]
    inputs = {
        "fund_holdings": FUNDS,
        "stock_holdings": [{"stock_asset": 200}],
        "account_assets": [{"asset_jz": 1000}],
        "instrument_tags": tags,
    }

    def collect_scores(**settings):
        return dict(
            rows(
                make_plan(spark, settings=Settings(**settings), **inputs).tag_affinity,
                "tag_type",
                "score",
            )
        )

    assert collect_scores() == approx(
        {"steel#industry": 2.55, "沪深300#index": 0.75, "industry": 0}
    )
    assert collect_scores(stop_tags=()) == approx(
        {"steel#industry": 2.55, "沪深300#index": 4.35, "industry": 0}
    )
    assert collect_scores(tag_snapshot=days_ago(7)) == {"outdated#industry": 0.75}


def test_tag_index_is_ordered_by_code_point(spark):
    values = ["𠮷", "ｚ", "b", "B", "b", None]
    plan = make_plan(spark, instrument_tags=[{"tag_value": value} for value in values])
    assert rows(plan.tag_index, "position", "tag") == [
        (1, ""),
        (2, "B"),
        (3, "b"),
        (4, "ｚ"),
        (5, "𠮷"),
    ]


def test_tag_vectors_round_twice_and_drop_overflowing_or_unindexed_entries(spark):
    index_df = make_table(
        spark, "tag string, position int", [("x", 10), ("y", 9), ("z", 11)]
    )
    scores = [
        ("a", "x", None, 0.124999999999),
        ("a", "y", None, -0.001),
        ("a", "z", None, -1.005),
        ("b", "x", None, 99999999.995),
        ("b", "unindexed", None, 1.0),
    ]
    assert rows(vectors.tag_vectors(make_tag_scores_df(spark, scores), index_df)) == [
        ("a", "9#0.00,10#0.13,11#-1.01"),
        ("b", ""),
    ]


def test_top_tags_ignore_floating_point_error_in_ties(spark):
    scores = [
        ("a", "p", "p", 0.1 + 0.2),
        ("a", "q", None, 0.3),
        ("a", "q", "q", 0.3),
        ("a", "r", "r", -1.0),
    ]
    assert rows(
        affinity.top_tags(make_tag_scores_df(spark, scores), 3),
        "rank_no",
        "tag_type",
        "tag_value",
        "set_size",
    ) == [
        (1, "q", "q", 4),
        (2, "q", None, 4),
        (3, "p", "p", 4),
    ]
