"""Build the wide feature table used by scorecards and models."""

from pyspark.sql import DataFrame

from folioscope.operators.combine import left_join_all

# Maps each optional measure to the flag indicating whether the customer has a row for it.
MEASURE_FLAGS = {
    "stock_position": "has_exposure",
    "net_asset": "has_assets",
    "bnk_in": "has_inflow",
    "profit_ratio": "has_return",
    "max_retracement": "has_drawdown",
    "holdday_avg": "has_cycle",
    "vtimes": "has_clicks",
    "held_equity_fund": "has_typed_funds",
}
TRADE_FLAGS = ("has_purchases", "has_subscriptions", "has_redemption")


def propensity_features(
    audience: DataFrame, trades: DataFrame, *tables: DataFrame
) -> DataFrame:
    """Left-join trade activity and per-customer measures to an audience without adding or dropping rows.

    Each input has a presence flag because scorecards treat a missing row differently from a null value.
    """
    flag_columns = list(TRADE_FLAGS)
    flagged_tables = []
    for table in tables:
        columns = []
        for measure in (name for name in table.columns if name in MEASURE_FLAGS):
            flag_columns.append(MEASURE_FLAGS[measure])
            columns += [f"true as {MEASURE_FLAGS[measure]}", measure]
        flagged_tables.append(table.selectExpr("uid", *columns))
    features = left_join_all("uid", audience, trades.drop("stimes"), *flagged_tables)
    return features.fillna(False, flag_columns)
