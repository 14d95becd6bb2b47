"""Lookback windows and parsing for the source systems' `yyyyMMdd` dates."""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

Period = Literal["week", "month"]


@dataclass(frozen=True)
class Lookback:
    """The length of a lookback window ending on the batch date. Both bounds are inclusive."""

    days: int = 0
    months: int = 0
    years: int = 0

    def start(self, as_of: date) -> date:
        """Return the window's start date. Month subtraction clamps to the last day of a shorter month."""
        year, month = divmod(
            12 * (as_of.year - self.years) + as_of.month - 1 - self.months, 12
        )
        day = min(as_of.day, calendar.monthrange(year, month + 1)[1])
        return date(year, month + 1, day) - timedelta(days=self.days)


SAME_DAY = Lookback()
ONE_YEAR = Lookback(years=1)


def past_year_columns(as_of: date) -> list[Column]:
    """Return the `start_time`, `end_time` and `type` columns for a trailing one-year metric."""
    return [
        F.lit(ONE_YEAR.start(as_of)).alias("start_time"),
        F.lit(as_of).alias("end_time"),
        F.lit("1Y").alias("type"),
    ]


def period_bounds(day: date, period: Period) -> tuple[date, date]:
    """Return the first and last dates of the month or Monday-to-Sunday week containing `day`."""
    if period == "month":
        return day.replace(day=1), day.replace(
            day=calendar.monthrange(day.year, day.month)[1]
        )
    monday = day - timedelta(days=day.weekday())
    return monday, monday + timedelta(days=6)


def week_start(date_col: Column | str) -> Column:
    """Truncate a date column to Monday. Unlike a (year, week number) key, this does not split weeks across years."""
    return F.trunc(date_col, "week")


def date_from_number(col_name: str) -> Column:
    """Parse an integer column as a date, returning null unless it is a valid eight-digit `yyyyMMdd` value."""
    return F.expr(_date_from_digits(col_name, first_year=1000))


def date_from_text(col_name: str) -> Column:
    """Parse a string column as a date, returning null unless it is a valid eight-digit `yyyyMMdd` value."""
    date_expr = _date_from_digits(f"try_cast({col_name} as int)", first_year=1)
    return F.expr(
        f"if(length({col_name}) = 8 and {col_name} rlike '[0-9]{{8}}', {date_expr}, null)"
    )


def _date_from_digits(int_expr: str, first_year: int) -> str:
    """Build the date expression arithmetically, since a date parser would dominate the largest table's scan time."""
    timestamp_expr = f"try_make_timestamp_ntz({int_expr} div 10000, {int_expr} div 100 % 100, {int_expr} % 100, 0, 0, 0)"
    return f"if({int_expr} >= {first_year}0101 and {int_expr} <= 99991231, date({timestamp_expr}), null)"
