"""Fund type lookups and the types customers buy and hold. `tags` is a single snapshot of the instrument tags."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.config import FUND_TYPE_TAG
from folioscope.operators.combine import union_tables
from folioscope.sources.scans import scan_window, snapshot_at

# Exact names and substrings that identify equity fund types.
EQUITY_TYPE_NAMES = (
    "偏股混合型基金",
    "增强指数型基金",
    "平衡混合型基金",
    "普通股票型基金",
    "被动指数型基金",
)
EQUITY_NAME_FRAGMENTS = ("权益类", "QDII基金", "创新封闭式基金")

# Ten units or fewer are treated as a residual balance from a redemption.
_IS_HELD = "stock_balance > 10"


def fund_type_names(tags: DataFrame) -> DataFrame:
    """Return each fund's type names. A fund may have none or several."""
    type_tags = tags.filter(
        f"species_type = 'fund' and tag_type = '{FUND_TYPE_TAG}' and tag_value is not null"
    )
    return type_tags.selectExpr(
        "code as fund_code", "tag_value as type_name"
    ).distinct()


def fund_type_code_lookup(tags: DataFrame) -> DataFrame:
    """Return the lookup table from type name to type code."""
    entries = tags.filter("species_type = 'fund_type' and code is not null")
    return entries.selectExpr("tag_value as type_name", "code as fund_type").distinct()


def fund_type_codes(tags: DataFrame) -> DataFrame:
    """Return each fund's type codes, dropping type names that have no code."""
    joined = fund_type_names(tags).join(fund_type_code_lookup(tags), "type_name")
    return joined.select("fund_code", "fund_type").distinct()


def purchased_fund_types(purchases: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Return one row per customer, purchased fund and fund type."""
    return purchases.join(type_codes, "fund_code").select(
        "uid", "fund_code", "fund_type"
    )


def held_fund_types(
    fund_holdings: DataFrame, type_codes: DataFrame, as_of: date
) -> DataFrame:
    """Return the fund types each customer holds in the snapshot loaded on the batch date."""
    current_holdings = snapshot_at(fund_holdings, as_of, "etl_dt").filter(_IS_HELD)
    held_types = (
        current_holdings.join(type_codes, "fund_code")
        .select("uid", "fund_type")
        .distinct()
    )
    return held_types.selectExpr("uid", "'hold' as type", "fund_type as cust_fundtype")


def preferred_fund_types(held_types: DataFrame, suitable_types: DataFrame) -> DataFrame:
    """Union held and suitable fund types. The inputs differ in `type`, so no deduplication is needed."""
    return union_tables([held_types, suitable_types])


def equity_fund_experience(
    fund_holdings: DataFrame, tags: DataFrame, as_of: date
) -> DataFrame:
    """Flag (0/1) whether each customer ever held an equity fund, among those who ever held a fund of a named type."""
    type_name = F.col("type_name")
    is_equity = type_name.isin(*EQUITY_TYPE_NAMES) | type_name.rlike(
        "|".join(EQUITY_NAME_FRAGMENTS)
    )
    funds = (
        fund_type_names(tags)
        .groupBy("fund_code")
        .agg(F.max(is_equity.cast("int")).alias("is_equity"))
    )
    ever_held = (
        scan_window(fund_holdings, as_of)
        .filter(_IS_HELD)
        .select("uid", "fund_code")
        .distinct()
    )
    return (
        ever_held.join(funds, "fund_code")
        .groupBy("uid")
        .agg(F.max("is_equity").alias("held_equity_fund"))
    )
