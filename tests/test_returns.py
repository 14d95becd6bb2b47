from datetime import date, timedelta

import pytest

from folioscope.jobs import returns as jobs
from folioscope.jobs import sql
from folioscope.operators import returns
from folioscope.operators.money_weighted import money_weighted_return
from tests.support import AS_OF, days_ago, make_plan, rows, run_sql


def make_daily_profit_rows(customer, opening_position, *profits):
    """Build one P&L row per profit value, on consecutive days ending on the batch date."""
    return [
        {
            "cust_no": customer,
            "occur_date": days_ago(age),
            "d_begin_position": opening_position,
            "d_profit": profit,
        }
        for age, profit in enumerate(reversed(profits))
    ]


def test_daily_return_rate_uses_aggregated_amounts_including_debt(spark):
    pnl = [
        {"d_begin_position": 600, "d_profit": 30},
        {
            "cust_no": " a ",
            "d_begin_position": 100,
            "d_begin_debt": 200,
            "d_asset_in": 100,
            "d_profit": -10,
        },
        {"cust_no": "no base", "d_profit": 5},
        {"cust_no": "no profit", "d_begin_position": 10, "d_profit": None},
        {"cust_no": "null base", "d_begin_position": None, "d_profit": 5},
        {"cust_no": "  "},
        {"occur_date": 20200231},
        {"etl_dt": days_ago(-1), "d_profit": 999},
    ]
    assert rows(
        make_plan(spark, security_pnl=pnl).daily_pnl,
        "cust_no",
        "d_profit",
        "d_profit_rate",
    ) == [
        ("a", 20, 2),
        ("no base", 5, 0),
        ("no profit", None, None),
        ("null base", 5, 0),
    ]


def test_return_curve_period_return_and_max_drawdown(spark):
    plan = make_plan(
        spark, security_pnl=make_daily_profit_rows("a", 1000, 100, -220, 70)
    )
    assert rows(returns.return_curve(plan.pnl_days).drop("uid")) == [
        (days_ago(2), 100, 10, 10, 0),
        (days_ago(1), -120, -12, 10, 20),
        (AS_OF, -50, -5, 10, 13.6364),
    ]
    assert rows(plan.period_return) == [("a", date(2019, 9, 11), AS_OF, "1Y", -5)]
    assert rows(plan.max_drawdown) == [("a", date(2019, 9, 11), AS_OF, "1Y", 20)]


def test_drawdown_peak_handles_initial_losses_and_nulls(spark):
    pnl = [
        *make_daily_profit_rows("single loss", 1000, -100),
        *make_daily_profit_rows("total loss first", 1000, -1000, -50),
        *make_daily_profit_rows("unknown at first", 1000, None, -100, -90),
        *make_daily_profit_rows("unknown throughout", 1000, None, None),
    ]
    assert rows(make_plan(spark, security_pnl=pnl).performance) == [
        ("single loss", -10, 0),
        ("total loss first", -105, 0),
        ("unknown at first", -19, 10),
        ("unknown throughout", None, 0),
    ]


def test_late_arriving_rows_are_aggregated_by_business_date(spark):
    late_row = {
        "occur_date": days_ago(1),
        "etl_dt": AS_OF,
        "d_begin_position": 1000,
        "d_profit": 100,
    }
    plan = make_plan(
        spark, security_pnl=[*make_daily_profit_rows("a", 1000, 100, 0), late_row]
    )
    assert plan.daily_pnl.count() == 3
    assert rows(plan.performance) == [("a", 10, 0)]


def test_very_large_account_does_not_lose_precision(spark):
    trillion = 10**12
    plan = make_plan(
        spark,
        security_pnl=make_daily_profit_rows(
            "a", 1000 * trillion, 100 * trillion, -220 * trillion, 70 * trillion
        ),
    )
    assert rows(plan.performance) == [("a", -5, 20)]


def test_performance_history_matches_single_date_runs(spark):
    pnl = [
        {"occur_date": days_ago(370), "d_begin_position": 500, "d_profit": 50},
        {"occur_date": days_ago(9), "etl_dt": days_ago(2), "d_profit": -300},
        *make_daily_profit_rows("a", 1000, *range(-6, 6)),
    ]
    batch_dates = [days_ago(7), days_ago(3), AS_OF]
    expected = [
        (day, *row)
        for day in batch_dates
        for row in rows(make_plan(spark, day, security_pnl=pnl).performance)
    ]
    assert (
        rows(
            returns.performance_history(
                make_plan(spark, security_pnl=pnl).pnl, batch_dates + [AS_OF]
            )
        )
        == expected
    )


def test_money_weighted_return_accounts_for_cash_flow_timing(spark):
    pnl = [
        *make_daily_profit_rows("no flows", 1000, 40, 60),
        *make_daily_profit_rows("on the border", 100, -99),
        *make_daily_profit_rows("out of range", 1, 500),
        {
            "cust_no": "topped up",
            "occur_date": days_ago(1),
            "d_begin_position": 1000,
            "d_asset_in": 1000,
        },
        {"cust_no": "topped up", "d_profit": 310},
    ]
    assert rows(money_weighted_return(make_plan(spark, security_pnl=pnl).pnl_days)) == [
        ("no flows", 2, 100, pytest.approx(0.1)),
        ("on the border", 1, -99, None),
        ("out of range", 1, 500, None),
        ("topped up", 2, 310, pytest.approx(0.21)),
    ]


def test_money_weighted_rates_satisfy_irr_equation(spark, dirty_tables):
    pnl = run_sql(dirty_tables, sql.build_statement("daily_pnl")).to_pandas().fillna(0)
    trailing_year_pnl = pnl[
        pnl.occur_date.between(days_ago(366), AS_OF) & (pnl.init_date >= days_ago(366))
    ]
    results = {
        row.uid: row
        for row in jobs.money_weighted_return(spark, dirty_tables).collect()
    }
    assert results.keys() == set(trailing_year_pnl.cust_no)
    for uid, customer_pnl in trailing_year_pnl.groupby("cust_no"):
        daily_totals = customer_pnl.groupby("occur_date").sum(numeric_only=True)
        capital = daily_totals.eval(
            "d_begin_position + d_begin_midway_asset - d_begin_debt"
        ).iloc[0]
        flows, end_date = (
            daily_totals.d_asset_in - daily_totals.d_asset_out,
            daily_totals.index[-1],
        )
        span = end_date - daily_totals.index[0] + timedelta(days=1)
        residuals = {
            rate: capital * rate
            + sum(
                flow * ((1 + rate) ** ((end_date - day) / span) - 1)
                for day, flow in flows.items()
            )
            - daily_totals.d_profit.sum()
            for rate in (-0.99, 10, results[uid].rate or 0)
        }
        assert results[uid].span_days == span.days
        assert results[uid].total_profit == pytest.approx(
            daily_totals.d_profit.sum(), abs=1e-6
        )
        if residuals[-0.99] * residuals[10] < 0:
            assert abs(residuals[results[uid].rate]) <= 1e-6 * (
                abs(capital) + flows.abs().sum()
            )
        else:
            assert results[uid].rate is None
