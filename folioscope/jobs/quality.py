"""Data quality jobs for the input tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.config import DEFAULTS, Settings
from folioscope.functions.numbers import cast_decimals_to_double
from folioscope.jobs.support import BATCH_DATE, get_output_table, build_profile_plan
from folioscope.operators import quality
from folioscope.operators.combine import union_tables
from folioscope.sources.inputs import Source, open_inputs

# Columns requested by downstream consumers. The readiness report also flags those missing from the feeds.
REQUIRED_COLUMNS = {
    "customer_info": ("cust_no", "open_date", "gender"),
    "account_assets": ("cust_no", "asset_jz"),
    "security_pnl": ("cust_no", "d_profit", "d_profit_rate"),
    "stock_holdings": ("sec_code", "stock_balance"),
    "fund_holdings": ("fund_code", "stock_asset"),
    "fund_trades": ("business_code", "app_amt"),
    "bank_transfers": ("occur_bal",),
    "app_clicks": ("event_time",),
    "instrument_tags": ("weight",),
    "index_returns": ("chg_1y",),
}

# Business date column of each fact table.
BUSINESS_DATES = {
    "account_assets": "occur_date",
    "security_pnl": "occur_date",
    "stock_holdings": "occur_date",
    "fund_holdings": "occur_date",
    "fund_trades": "occur_date",
    "bank_transfers": "request_date",
}


def input_readiness(
    spark: SparkSession,
    source: Source,
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Report whether each required column of each input table exists and is populated."""
    return quality.check_input_readiness(open_inputs(spark, source), required)


def pnl_reconciliation(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile every load of the P&L feed against its accounting identity.

    Failing rows are written to `pnl_quarantine` with their classification, in the `as_of` snapshot.
    """
    pnl = open_inputs(spark, source).read("security_pnl")
    quarantine = get_output_table(spark, "pnl_quarantine", settings)
    quarantine.write_snapshot(
        quality.classify_pnl(pnl).filter("row_class != 'balanced'"), as_of
    )
    return cast_decimals_to_double(
        quality.reconcile_pnl(pnl, quarantine.read_snapshot(as_of))
    )


def late_load_report(
    spark: SparkSession,
    source: Source,
    business_dates: Mapping[str, str] = BUSINESS_DATES,
) -> DataFrame:
    """Count the late-arriving, undated and duplicate rows in each load of each fact table."""
    inputs = open_inputs(spark, source)
    return union_tables(
        quality.compute_load_quality_metrics(inputs.read(table), date_col).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, date_col in business_dates.items()
    )


def position_reconciliation(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile positions between the P&L feed and the holdings feed for each business day."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return cast_decimals_to_double(
        quality.reconcile_positions(plan.pnl, plan.stock_holdings, as_of)
    )
