"""Build the customer and fund factor tables for scoring algorithms from a batch date's results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from folioscope.operators import funds
from folioscope.operators.factors import Factor, assemble_factors
from folioscope.plans.profiling import ProfilePlan

# Plan results with one row per customer that can be used as sources for customer factors.
CUSTOMER_TABLES = (
    "customer_master",
    "customer_segments",
    "risk_tolerance",
    "eligible_audience",
    "purchase_activity",
    "net_assets",
    "bank_inflow",
    "click_activity",
    "performance",
    "period_return",
    "max_drawdown",
    "current_exposure",
    "holding_cycle",
    "propensity_features",
    "new_fund_propensity",
    "existing_fund_propensity",
    "tag_vectors",
    "fund_type_vectors",
    "customer_profile",
)

FACTORS = (
    Factor("grade", "customer", "customer_master", "risk_tolerance"),
    Factor("net_asset", "customer", "net_assets", "net_asset"),
    Factor("return_1y", "customer", "performance", "profit_ratio"),
    Factor("drawdown_1y", "customer", "performance", "max_retracement"),
    Factor("hold_days", "customer", "holding_cycle", "holdday_avg"),
    Factor("fund_views", "customer", "click_activity", "vtimes"),
    Factor("fund_types", "fund", "fund_types", "fund_types"),
    Factor("tag_count", "fund", "fund_tags", "tag_count", default=0),
    Factor("buyers", "fund", "fund_buyers", "buyers", default=0),
    Factor("holders", "fund", "fund_holders", "holders", default=0),
    Factor("held_value", "fund", "fund_holders", "held_value", default=0),
)


def customer_factors(
    plan: ProfilePlan, factors: Sequence[Factor] = FACTORS
) -> DataFrame:
    """Return one row of factors per customer in the master table.

    Factors may reference any of `CUSTOMER_TABLES` or the default factor table, `customer_factor_table`.
    """
    required_tables = {factor.table for factor in factors}
    tables = {
        name: getattr(plan, name)
        for name in required_tables.intersection(CUSTOMER_TABLES)
    }
    if "customer_factor_table" in required_tables:
        tables["customer_factor_table"] = customer_factors(plan)
    return assemble_factors(plan.customer_master, tables, factors, "customer")


def fund_factors(plan: ProfilePlan, factors: Sequence[Factor] = FACTORS) -> DataFrame:
    """Return one row of factors per offered fund that has tags."""
    tables = {
        "fund_types": funds.fund_type_lists(plan.fund_type_codes),
        "fund_tags": funds.fund_tag_counts(plan.offered_fund_tags),
        "fund_buyers": funds.fund_buyers(plan.latest_purchases),
        "fund_holders": funds.fund_holders(plan.fund_holdings, plan.as_of),
    }
    if any(factor.table == "fund_factor_table" for factor in factors):
        tables["fund_factor_table"] = fund_factors(plan)
    return assemble_factors(
        plan.offered_fund_tags.select("fund_code").distinct(), tables, factors, "fund"
    )
