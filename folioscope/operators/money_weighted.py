"""Money-weighted return: the rate at which a customer's capital and dated cash flows yield their actual profit."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions.numbers import as_decimal

MIN_RATE = Decimal("-0.99")
MAX_RATE = Decimal("10")

# Narrows the search interval to about 1e-11.
_BISECTION_STEPS = 40


def money_weighted_return(daily_pnl: DataFrame) -> DataFrame:
    """Solve for each customer's `rate` over their full span of `pnl_days`.

    The rate is null unless `MIN_RATE` and `MAX_RATE` bracket the root. A customer has at most one cash flow per day of
    the year, so the flows fit in an array column and the bisection runs as a column expression. This takes one pass
    over the data instead of one per iteration.
    """
    cash_flows = daily_pnl.withColumn("flow", F.expr("inflow - outflow"))
    accounts = cash_flows.groupBy("uid").agg(
        F.expr("min_by(capital, occur_date) as capital"),
        F.expr("coalesce(sum(profit), 0) as profit"),
        F.expr("max(occur_date) as last_day"),
        F.expr("datediff(max(occur_date), min(occur_date)) + 1 as span_days"),
        F.expr(
            "sort_array(collect_list(struct(occur_date, double(flow) as amount)) filter (where flow != 0)) flows"
        ),
    )
    bracketed = accounts.withColumns(
        {
            "low_sign": F.signum(_profit_residual(F.lit(MIN_RATE))),
            "high_sign": F.signum(_profit_residual(F.lit(MAX_RATE))),
        }
    )
    rate = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
        F.lit(float(MIN_RATE)),
        _update_lower_bound,
    )
    return bracketed.select(
        "uid",
        "span_days",
        F.expr(as_decimal("profit")).alias("total_profit"),
        F.when(F.expr("low_sign * high_sign < 0"), rate).alias("rate"),
    )


def _profit_residual(rate: Column) -> Column:
    """Return the profit that capital and cash flows would earn at `rate`, minus the actual profit."""

    def add_earnings(total: Column, flow: Column) -> Column:
        time_invested = F.datediff("last_day", flow.occur_date) / F.col("span_days")
        return total + flow.amount * (F.pow(1 + rate, time_invested) - 1)

    return (
        F.col("capital") * rate
        - F.col("profit")
        + F.aggregate("flows", F.lit(0.0), add_earnings)
    )


def _update_lower_bound(lower: Column, step: Column) -> Column:
    midpoint = lower + float(MAX_RATE - MIN_RATE) / F.pow(2.0, step)
    return F.when(
        F.signum(_profit_residual(midpoint)) == F.col("low_sign"), midpoint
    ).otherwise(lower)
