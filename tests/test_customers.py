from datetime import date

from folioscope.operators import risk
from tests.support import days_ago, make_plan, rows, make_table


def make_drawdowns_df(spark, **drawdown_by_uid):
    return make_table(
        spark, "uid string, max_retracement decimal(18,4)", drawdown_by_uid.items()
    )


def test_customer_master_deduplicates_and_casts_types(spark):
    customers = [
        {"cust_no": "01", "risk_tolerance": "C1"},
        {
            "cust_no": " 01",
            "risk_tolerance": " C2 ",
            "open_date": " 20200102",
            "close_date": "   ",
        },
        {
            "cust_no": "1",
            "open_date": "2020-01-02",
            "close_date": "never",
            "is_org": None,
            "risk_tolerance": "",
        },
        {"cust_no": "  "},
    ]
    master_df = make_plan(spark, customer_info=customers).customer_master
    assert rows(
        master_df,
        "uid",
        "open_date",
        "is_open",
        "is_active_individual",
        "risk_tolerance",
    ) == [
        ("01", date(2020, 1, 2), True, True, "C2"),
        ("1", None, False, False, None),
    ]


def test_fund_flag_does_not_require_master_record(spark):
    holdings = [
        {"cust_no": "current", "occur_date": date(2020, 3, 11), "stock_asset": 11},
        {"cust_no": "lapsed", "occur_date": date(2020, 3, 10), "stock_asset": 11},
        {"cust_no": "gone", "occur_date": date(2019, 9, 10), "stock_asset": 11},
        {"cust_no": "leftover", "stock_asset": 10},
        {"cust_no": "sweep", "fund_code": "863001 ", "stock_asset": 500},
    ]
    assert rows(make_plan(spark, fund_holdings=holdings).customer_segments) == [
        ("current", 1, 0, 0),
        ("lapsed", 2, 0, 0),
    ]


def test_stock_and_new_customer_flags(spark):
    customers = [
        {"cust_no": "closed", "close_date": "20200901"},
        {
            "cust_no": "closed and new",
            "open_date": "20200901",
            "close_date": "20200902",
        },
        {"cust_no": "company", "is_org": "1"},
        {"cust_no": "established", "open_date": "20200811"},
        {"cust_no": "new", "open_date": "20200812"},
        {"cust_no": "undated", "open_date": None},
    ]
    holdings = [{"cust_no": customer["cust_no"]} for customer in customers]
    assert rows(
        make_plan(
            spark, customer_info=customers, stock_holdings=holdings
        ).customer_segments
    ) == [
        ("closed", 0, 1, 0),
        ("established", 0, 1, 0),
        ("new", 0, 0, 1),
        ("undated", 0, 0, 0),
    ]


def test_legacy_fund_flag_counts_trades_before_batch_date(spark):
    trades = [
        {
            "cust_no": "earlier",
            "occur_date": days_ago(900),
            "business_code": "143",
            "app_amt": 2,
        },
        {"cust_no": "today", "app_amt": 2},
        {"cust_no": "trial", "occur_date": days_ago(1), "app_amt": 1},
    ]
    assert rows(make_plan(spark, fund_trades=trades).customer_segments_by_trade) == [
        ("earlier", 1, 0, 0)
    ]


def test_eligible_audience_requires_risk_grade_assets_and_segment(spark):
    customers = [
        {"cust_no": "eligible", "open_date": "20200901"},
        {"cust_no": "cautious", "open_date": "20200901", "risk_tolerance": "C2"},
        {"cust_no": "lower case", "open_date": "20200901", "risk_tolerance": "c4"},
        {"cust_no": "unfunded", "open_date": "20200901", "max_net_asset": 0},
        {"cust_no": "idle"},
    ]
    assert rows(
        make_plan(spark, customer_info=customers).eligible_audience, "uid", "tradeday"
    ) == [("eligible", 10)]


def test_tied_drawdowns_share_lowest_percentile(spark):
    master_df = make_plan(
        spark, customer_info=[{"cust_no": uid} for uid in "abcd"]
    ).customer_master
    scores_df = risk.risk_tolerance(
        make_drawdowns_df(spark, a=5, b=5, c=10, d=20),
        risk.declared_risk_scores(master_df),
    )
    assert rows(scores_df) == [
        ("a", 50, 25, 37.5),
        ("b", 50, 25, 37.5),
        ("c", 50, 75, 62.5),
        ("d", 50, 100, 75),
    ]


def test_percentile_population_includes_ungraded_investors(spark):
    customers = [
        {"cust_no": "a", "risk_tolerance": "C1-最低", "evaluate_value": "C1-最低"},
        {"cust_no": "b", "max_net_asset": 0, "evaluate_value": "C5"},
    ]
    master_df = make_plan(spark, customer_info=customers).customer_master
    drawdowns_df = make_drawdowns_df(spark, a=1, b=2, c=3)
    assert rows(
        risk.risk_tolerance(drawdowns_df, risk.declared_risk_scores(master_df))
    ) == [
        ("a", 50, 33.33, 41.67),
        ("b", None, 66.67, None),
        ("c", None, 100, None),
    ]
    assert rows(
        risk.risk_tolerance(drawdowns_df, risk.legacy_risk_scores(master_df)),
        "uid",
        "score",
    ) == [
        ("a", 16.67),
        ("b", 83.33),
        ("c", None),
    ]
