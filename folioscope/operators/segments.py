"""Build the customer master table, customer segments and target audiences."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.dates import ONE_YEAR, Lookback, date_from_text
from folioscope.functions.text import trim_to_null
from folioscope.operators.combine import full_outer_join_all
from folioscope.operators.ranking import top_n_per_group
from folioscope.sources.cleaning import clean_text
from folioscope.sources.scans import in_window, scan_window

NEW_CUSTOMER_PERIOD = Lookback(months=1)
CURRENT_FUND_USER_PERIOD = Lookback(months=6)

# Declared risk grades that make a customer eligible for fund offers.
OFFERABLE_GRADES = ("C3", "C4", "C5")

IS_FUNDED_INDIVIDUAL = "is_active_individual and max_net_asset > 0"


def customer_master(customer_info: DataFrame) -> DataFrame:
    """Return one typed row per customer, deduplicating on the trimmed `cust_no` and keeping the lowest raw value."""
    valid_records = customer_info.withColumn("uid", trim_to_null("cust_no")).filter(
        "uid is not null"
    )
    deduplicated = top_n_per_group(valid_records, ["uid"], ["cust_no"], 1)
    return (
        clean_text(deduplicated, keep=["uid"])
        .withColumn("open_date", date_from_text("open_date"))
        .selectExpr(
            "uid",
            "open_date",
            "close_date is null as is_open",
            "cust_status <=> '0' and is_org <=> '0' as is_active_individual",
            "education_level",
            "profession",
            "risk_tolerance",
            "evaluate_value",
            "max_net_asset",
        )
    )


def stock_activity(stock_holdings: DataFrame, as_of: date) -> DataFrame:
    """Return the customers who held any security during the past year."""
    return (
        scan_window(stock_holdings, as_of, ONE_YEAR)
        .select("uid")
        .distinct()
        .withColumn("has_trade", F.lit(1))
    )


def fund_users_by_holding(fund_holdings: DataFrame, as_of: date) -> DataFrame:
    """Flag customers who held a fund worth over 10 in the past year: 1 if within the past six months, otherwise 2."""
    holdings = scan_window(fund_holdings, as_of, ONE_YEAR).filter("stock_asset > 10")
    recency = F.when(in_window(as_of, CURRENT_FUND_USER_PERIOD), 1).otherwise(2)
    return holdings.groupBy("uid").agg(F.min(recency).alias("is_fund_user"))


def fund_users_by_trade(fund_trades: DataFrame, as_of: date) -> DataFrame:
    """Flag fund users by the legacy definition: any fund trade with an amount above 1 before the batch date."""
    trades = scan_window(fund_trades, Lookback(days=1).start(as_of)).filter(
        "app_amt > 1"
    )
    return trades.select("uid").distinct().withColumn("is_fund_user", F.lit(1))


def customer_segments(
    master: DataFrame, fund_users: DataFrame, stock_holders: DataFrame, as_of: date
) -> DataFrame:
    """Return fund, stock and new-user flags for active individuals with open accounts and any other flagged user."""
    individuals = master.filter("is_active_individual").select(
        "uid", "open_date", "is_open"
    )
    is_established = f"open_date <= date '{NEW_CUSTOMER_PERIOD.start(as_of)}'"
    return (
        full_outer_join_all("uid", individuals, fund_users, stock_holders)
        .selectExpr(
            "uid",
            "is_open",
            "coalesce(is_fund_user, 0) as is_fund_user",
            f"if(has_trade = 1 and {is_established}, 1, 0) as is_stock_user",
            f"if(is_open and not {is_established}, 1, 0) as is_new_user",
        )
        .filter("is_open or is_fund_user > 0 or is_stock_user > 0")
        .drop("is_open")
    )


def funded_audience(master: DataFrame, as_of: date) -> DataFrame:
    """Return active individuals who have ever had assets, with the attributes used by scorecards."""
    return master.filter(IS_FUNDED_INDIVIDUAL).selectExpr(
        "uid",
        "education_level",
        "profession",
        "risk_tolerance",
        f"datediff(date '{as_of}', open_date) as tradeday",
        "evaluate_value is not null as has_label",
        "evaluate_value",
    )


def eligible_audience(master: DataFrame, segments: DataFrame, as_of: date) -> DataFrame:
    """Return funded individuals whose risk grade allows fund offers and who are current or past investors, or new."""
    risk_eligible = funded_audience(master, as_of).filter(
        F.col("risk_tolerance").isin(*OFFERABLE_GRADES)
    )
    engaged_users = segments.filter(
        "is_fund_user > 0 or is_stock_user = 1 or is_new_user = 1"
    )
    return risk_eligible.join(engaged_users, "uid", "left_semi").drop(
        "has_label", "evaluate_value"
    )


def active_audience(master: DataFrame, segments: DataFrame, as_of: date) -> DataFrame:
    """Return the legacy existing-fund audience: funded individuals of any grade who are current investors or new."""
    active_users = segments.filter(
        "is_fund_user = 1 or is_stock_user = 1 or is_new_user = 1"
    )
    return funded_audience(master, as_of).join(active_users, "uid", "left_semi")
