"""Verify that amounts at the limit of their declared type cause neither job failures nor precision loss."""

from decimal import Decimal

from folioscope.operators import quality, returns
from folioscope.operators.money_weighted import money_weighted_return
from folioscope.sources.schemas import STOCK_VALUES
from tests.support import AS_OF, days_ago, make_plan

MAX_AMOUNT = Decimal("9999999999999999.99")
CENT = Decimal("0.01")


def test_daily_totals_and_rates(spark):
    pnl = [
        {"d_profit": 10**10, "d_begin_position": CENT},
        *[{"cust_no": "b", "d_profit": 6 * 10**15}] * 2,
    ]
    daily_pnl_df = make_plan(spark, security_pnl=pnl).daily_pnl.select(
        "cust_no", "d_profit", "d_profit_rate"
    )
    assert sorted(daily_pnl_df.collect()) == [
        ("a", 10**10, 10**14),
        ("b", 12 * 10**15, 0),
    ]


def test_return_and_drawdown(spark):
    pnl = [
        {"occur_date": days_ago(1), "d_begin_position": CENT},
        *[{"d_profit": -MAX_AMOUNT}] * 20,
    ]
    plan = make_plan(spark, security_pnl=pnl)
    loss_pct = 20 * MAX_AMOUNT * 10_000
    assert plan.performance.collect() == [("a", -loss_pct, loss_pct)]
    assert (
        min(row.sum_profit for row in returns.return_curve(plan.pnl_days).collect())
        == -20 * MAX_AMOUNT
    )
    assert money_weighted_return(plan.pnl_days).first().total_profit == -20 * MAX_AMOUNT


def test_exposure(spark):
    leveraged = {"asset_jz": CENT, **dict.fromkeys(STOCK_VALUES, MAX_AMOUNT)}
    high_net_worth = {
        "cust_no": "b",
        "asset_jz": MAX_AMOUNT,
        "asset_rz": MAX_AMOUNT,
        "stk_rz": MAX_AMOUNT,
    }
    exposure_df = make_plan(
        spark, account_assets=[leveraged, high_net_worth] * 20, index_returns=[{}]
    ).weekly_exposure
    assert sorted(exposure_df.select("uid", "stock_position").collect()) == [
        ("a", 6 * MAX_AMOUNT * 10_000),
        ("b", 50),
    ]


def test_one_cent_change_in_large_position_ends_holding_period_and_fails_reconciliation(
    spark,
):
    position = {
        "stock_balance": MAX_AMOUNT,
        "cost_amount": MAX_AMOUNT,
        "stock_asset": MAX_AMOUNT,
    }
    holdings = [{"occur_date": days_ago(age), **position} for age in (5, 2, 0)] * 20
    holdings.append({"stock_balance": CENT, "stock_asset": CENT})
    plan = make_plan(
        spark,
        stock_holdings=holdings,
        security_pnl=[{"current_position_asset": MAX_AMOUNT}] * 20,
    )
    assert plan.holding_spells.collect() == [("a", "S", days_ago(5), days_ago(2), 3)]
    report_df = quality.reconcile_positions(plan.pnl, plan.stock_holdings, AS_OF)
    assert report_df.filter("differing = 1").first().gap_amount == CENT
