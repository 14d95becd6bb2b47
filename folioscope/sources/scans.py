"""Point-in-time reads that return only the data known on the batch date.

Literal bounds are applied to both the business date and the load date. Spark cannot infer one from the other, and
partition pruning depends on the load date filter.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions.dates import Lookback

FACT_DATES = ("occur_date", "etl_dt")


def in_window(
    as_of: date, lookback: Lookback | None = None, dates: Sequence[str] = FACT_DATES
) -> Column:
    """Build a predicate that checks whether all `dates` columns fall in the window ending on `as_of`.

    If `lookback` is None, the window covers all history.
    """
    predicates = [f"`{name}` <= date '{as_of}'" for name in dates]
    if lookback is not None:
        predicates += [f"`{name}` >= date '{lookback.start(as_of)}'" for name in dates]
    return F.expr(" and ".join(predicates))


def scan_window(
    facts_df: DataFrame,
    as_of: date,
    lookback: Lookback | None = None,
    dates: Sequence[str] = FACT_DATES,
) -> DataFrame:
    """Filter facts to the window ending on `as_of`, by default on both business date and load date."""
    return facts_df.filter(in_window(as_of, lookback, dates))


def snapshot_at(
    df: DataFrame, snapshot_date: date, date_col: str = "init_date"
) -> DataFrame:
    """Return the snapshot for exactly `snapshot_date`, with no fallback to an earlier one."""
    return df.filter(F.col(date_col) == snapshot_date)
