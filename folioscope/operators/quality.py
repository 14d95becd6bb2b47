"""Data quality checks on the input tables. Parameters prefixed with `raw` take tables as stored, without cleaning."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.dates import date_from_number
from folioscope.functions.numbers import as_decimal, to_cents, overflow_safe_sum
from folioscope.functions.text import trim_to_null
from folioscope.operators.combine import union_tables
from folioscope.sources.inputs import Inputs
from folioscope.sources.scans import scan_window
from folioscope.sources.schemas import PNL_MEASURES
from folioscope.sources.workspace import local_table

PNL_CLASSES = ("unusable", "incomplete", "unbalanced", "balanced")

_EXPECTED_PROFIT = """
    (current_position_asset - d_begin_position) + (current_midway_asset - d_begin_midway_asset)
    - (current_debt - d_begin_debt) - (d_asset_in - d_asset_out)
"""


def check_input_readiness(
    inputs: Inputs, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report whether each required column exists and has a non-null value, without raising. Scans each table once."""
    table_counts, missing = [], []
    for table, columns in required_columns.items():
        df = inputs.as_stored(table)
        stored_columns = set() if df is None else {name.lower() for name in df.columns}
        present = [
            name for name in dict.fromkeys(columns) if name.lower() in stored_columns
        ]
        missing += [
            (table, name, False, 0)
            for name in dict.fromkeys(columns)
            if name not in present
        ]
        if present:
            counts = df.agg(*(F.count(name).alias(name) for name in present))
            by_column = counts.unpivot([], present, "column_name", "non_null")
            table_counts.append(
                by_column.withColumns(
                    {"table_name": F.lit(table), "present": F.lit(True)}
                )
            )
    missing_df = local_table(
        inputs.spark,
        missing,
        "table_name string, column_name string, present boolean, non_null long",
    )
    return union_tables([missing_df, *table_counts]).withColumn(
        "ok", F.expr("non_null > 0")
    )


def classify_pnl(raw_pnl: DataFrame) -> DataFrame:
    """Add `gap` (reported minus expected profit) and `row_class` (the first matching class in `PNL_CLASSES`)."""
    row_class = (
        F.when(
            trim_to_null("cust_no").isNull() | date_from_number("occur_date").isNull(),
            "unusable",
        )
        .when(
            F.expr(" or ".join(f"{name} is null" for name in PNL_MEASURES)),
            "incomplete",
        )
        .when(F.expr("gap != 0"), "unbalanced")
        .otherwise("balanced")
    )
    return raw_pnl.withColumn(
        "gap", F.expr(f"d_profit - ({_EXPECTED_PROFIT})")
    ).withColumn("row_class", row_class)


def reconcile_pnl(raw_pnl: DataFrame, invalid_pnl: DataFrame) -> DataFrame:
    """Count the rows in each class and sum the absolute gaps of unbalanced rows, per load date.

    `invalid_pnl` holds the classified rows that are not balanced. Only the load date is read from `raw_pnl`.
    """
    return (
        union_tables(
            [raw_pnl.select("etl_dt"), invalid_pnl.select("etl_dt", "row_class", "gap")]
        )
        .groupBy("etl_dt")
        .agg(
            *(
                F.expr(f"count_if(row_class = '{name}') as {name}")
                for name in PNL_CLASSES[:-1]
            ),
            F.expr("count_if(row_class is null) - count(row_class) as balanced"),
            F.expr(
                "coalesce(sum(abs(gap)) filter (where row_class = 'unbalanced'), 0) as gap_amount"
            ),
        )
    )


def reconcile_positions(
    pnl: DataFrame, stock_holdings: DataFrame, as_of: date
) -> DataFrame:
    """Reconcile the P&L feed's closing positions with the market values of the holdings, per business day.

    Returns come from one feed and affinities from the other, so a mismatch means they describe different portfolios.
    """
    keys = ["uid", "sec_code", "occur_date"]
    closing = scan_window(pnl, as_of).selectExpr(
        *keys, f"coalesce({to_cents('current_position_asset')}, 0) as closing"
    )
    holdings = scan_window(stock_holdings, as_of).selectExpr(
        *keys, f"coalesce({to_cents('stock_asset')}, 0) as held"
    )
    return (
        union_tables([closing, holdings])
        .filter("sec_code is not null")
        .groupBy(*keys)
        .agg(
            F.expr(overflow_safe_sum("closing")).alias("closing"),
            F.expr(overflow_safe_sum("held")).alias("held"),
        )
        .groupBy("occur_date")
        .agg(
            F.expr("count_if(closing = held) as agreeing"),
            F.expr("count_if(closing != held) as differing"),
            F.expr("count_if(held is null) as only_in_pnl"),
            F.expr("count_if(closing is null) as only_in_holdings"),
            F.expr(as_decimal("coalesce(sum(abs(closing - held)), 0)")).alias(
                "gap_amount"
            ),
        )
    )


def compute_load_quality_metrics(
    raw_df: DataFrame, business_date_col: str
) -> DataFrame:
    """Count a fact table's undated, late-arriving and exact duplicate rows per load date.

    Identical rows are aggregated map-side first, so even a heavily duplicated row is shuffled only once per task.
    """
    is_int_date = dict(raw_df.dtypes)[business_date_col] == "int"
    lag = F.datediff(
        "etl_dt",
        date_from_number(business_date_col) if is_int_date else business_date_col,
    )
    return (
        raw_df.groupBy(*raw_df.columns)
        .agg(F.expr("count(*) as copies"))
        .withColumn("lag", lag)
        .groupBy("etl_dt")
        .agg(
            F.expr("sum(copies) as row_count"),
            F.expr("sum(if(lag is null, copies, 0)) as undated"),
            F.expr("sum(if(lag > 0, copies, 0)) as late"),
            F.expr("max(lag) as max_lag_days"),
            F.expr("sum(copies - 1) as repeated"),
        )
    )
