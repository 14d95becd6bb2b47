"""Data cleaning applied once at ingestion. All functions support both batch and streaming DataFrames.

Strings are trimmed of spaces and blank strings become null. In fact tables, the customer key is renamed to `uid` and
rows without one are dropped. The operators expect their inputs in this form.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions.dates import date_from_number
from folioscope.functions.text import trim_to_null


def clean_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim string columns and convert blanks to null, skipping the columns in `keep`."""
    string_cols = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in keep
    ]
    return df.withColumns({name: trim_to_null(name) for name in string_cols})


def clean_facts(df: DataFrame) -> DataFrame:
    """Clean string columns, rename `cust_no` to `uid` and drop rows without a customer ID."""
    return clean_text(df).withColumnRenamed("cust_no", "uid").filter("uid is not null")


def clean_pnl(df: DataFrame) -> DataFrame:
    """Return cleaned P&L rows with a customer ID and a valid business date."""
    return (
        clean_facts(df)
        .withColumn("occur_date", date_from_number("occur_date"))
        .filter("occur_date is not null")
    )


def clean_transfers(df: DataFrame) -> DataFrame:
    """Return cleaned bank transfers with a customer ID and a valid request date."""
    parsed_df = clean_facts(df).withColumn(
        "request_date", date_from_number("request_date")
    )
    return parsed_df.filter("request_date is not null")


def clean_fund_facts(df: DataFrame, excluded_funds: Sequence[str]) -> DataFrame:
    """Return cleaned fund holdings or trades with a customer ID and a marketable fund."""
    return clean_facts(df).filter(is_marketable(F.col("fund_code"), excluded_funds))


def is_marketable(fund_code: Column, excluded_funds: Sequence[str]) -> Column:
    return fund_code.isNotNull() & ~fund_code.isin(list(excluded_funds))
