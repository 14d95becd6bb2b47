from datetime import date

from folioscope.operators import holdings
from tests.support import AS_OF, days_ago, make_plan, rows, make_table


def make_snapshots(*records):
    """Build snapshots of one position from (days before the batch date, balance, cost) tuples."""
    return [
        {"occur_date": days_ago(age), "stock_balance": balance, "cost_amount": cost}
        for age, balance, cost in records
    ]


def collect_holding_spells(spark, stock_holdings):
    return rows(
        make_plan(spark, stock_holdings=stock_holdings).holding_spells, "bdate", "edate"
    )


def test_trading_week_is_not_split_at_year_boundary(spark):
    calendar = [
        {"tradedate": day}
        for day in (date(2024, 12, 31), date(2025, 1, 2), date(2025, 1, 2), None)
    ]
    assert rows(make_plan(spark, index_returns=calendar).trading_weeks) == [
        (date(2024, 12, 30), date(2024, 12, 31), date(2025, 1, 2))
    ]


def test_daily_exposure_handles_null_and_zero_amounts(spark):
    assets = [
        {
            "cust_no": "geared",
            "asset_jz": 200,
            "asset_rz": 100,
            "stk_gp_jz": 300,
            "stk_rz": 100,
        },
        {"cust_no": "no assets", "stk_gp_jz": 5},
        {"cust_no": "unknown assets", "asset_rz": None, "stk_gp_jz": 5},
        {"cust_no": "unknown stocks", "asset_jz": 10, "amend_amt": None},
    ]
    assert rows(
        make_plan(spark, account_assets=assets).daily_exposure, "uid", "stk_position"
    ) == [
        ("geared", 133.33),
        ("no assets", 0),
        ("unknown assets", 0),
        ("unknown stocks", None),
    ]


def test_weekly_exposure_is_asset_weighted_and_excludes_non_trading_weeks(spark):
    assets = [
        {"occur_date": days_ago(1), "asset_jz": 100 * 10**13, "stk_gp_jz": 50 * 10**13},
        {"asset_jz": 300 * 10**13, "stk_gp_jz": 300 * 10**13},
        {"occur_date": days_ago(7), "asset_jz": 1, "stk_gp_jz": 1},
    ]
    plan = make_plan(
        spark, account_assets=assets, index_returns=[{"tradedate": days_ago(3)}, {}]
    )
    assert (
        rows(plan.weekly_exposure)
        == rows(plan.current_exposure)
        == [("a", days_ago(3), AS_OF, "1W", 87.5, 100, 50)]
    )


def test_balance_change_ends_holding_spell(spark):
    snapshots = make_snapshots(
        (10, 100, 1), (9, 100, 1), (8, 100, 1), (7, 200, 2), (4, 200, 2)
    )
    assert collect_holding_spells(spark, snapshots) == [
        (days_ago(10), days_ago(8)),
        (days_ago(7), days_ago(4)),
    ]
    assert rows(
        make_plan(spark, stock_holdings=snapshots).holding_cycle,
        "holdday_avg",
        "hold_stock",
    ) == [(2.5, 0)]


def test_ineligible_positions_produce_no_holding_spells(spark):
    assert collect_holding_spells(spark, make_snapshots((5, 100, 1), (0, 100, 1))) == []
    assert collect_holding_spells(spark, make_snapshots((5, 100, 1))) == []
    assert (
        collect_holding_spells(spark, make_snapshots((5, 100, None), (4, 100, None)))
        == []
    )
    assert (
        collect_holding_spells(spark, make_snapshots((400, 100, 1), (367, 100, 1)))
        == []
    )


def test_recurring_balance_and_cost_reuse_earliest_start_date(spark):
    assert collect_holding_spells(
        spark, make_snapshots((500, 100, 1), (20, 200, 2), (10, 100, 1))
    ) == [(days_ago(500), days_ago(10))]


def test_cost_change_resets_start_date_without_ending_holding_spell(spark):
    assert collect_holding_spells(
        spark, make_snapshots((9, 100, 1), (8, 100, 1), (7, 100, 2), (6, 100, 2))
    ) == [(days_ago(7), days_ago(6))]


def test_sub_accounts_are_aggregated_before_detecting_holding_spells(spark):
    assert collect_holding_spells(
        spark, make_snapshots((5, 30, 1), (5, 70, 1), (3, 100, 2))
    ) == [(days_ago(5), days_ago(3))]


def test_holding_class_uses_unrounded_mean(spark):
    holding_days = {
        "a": [90],
        "b": [90] * 300 + [91],
        "c": [270] * 300 + [269],
        "d": [270],
    }
    spells_df = make_table(
        spark,
        "uid string, holdday int",
        [(uid, days) for uid in holding_days for days in holding_days[uid]],
    )
    assert rows(
        holdings.holding_cycle(spells_df, AS_OF), "uid", "holdday_avg", "hold_stock"
    ) == [
        ("a", 90, 0),
        ("b", 90, 1),
        ("c", 270, 1),
        ("d", 270, 2),
    ]
