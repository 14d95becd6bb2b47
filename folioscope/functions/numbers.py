"""Exact arithmetic on monetary amounts.

Ratios feed thresholds, ranks and other ratios, so they must avoid floating-point arithmetic. However, a decimal sum
does not fit in 64 bits and makes Spark allocate an object per row. Large tables are therefore summed as integer cents
in two 64-bit accumulators, and only the totals are cast to decimal. Totals and ratios use Spark's maximum precision
of 38 digits.

The arithmetic helpers take and return SQL expression strings so that they can be composed.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Three values of this magnitude can be summed without overflowing a 64-bit integer.
_MAX_SAFE_INTEGER = 2**61

_SPLIT_BASE = 10**9


def to_cents(amount: str) -> str:
    """Convert an amount with two decimal places to integer cents."""
    return f"bigint(({amount}) * 100)"


def overflow_safe_sum(int_expr: str) -> str:
    """Sum 64-bit integers exactly as a decimal, without overflowing even on billions of maximum-size amounts."""
    high = f"sum(({int_expr}) div {_SPLIT_BASE})"
    low = f"sum(({int_expr}) % {_SPLIT_BASE})"
    return f"(cast({high} as decimal(19, 0)) * {_SPLIT_BASE} + {low})"


def as_decimal(unscaled: str, scale: int = 2) -> str:
    """Convert an unscaled integer (cents by default) to a decimal with the given scale."""
    return f"cast(({unscaled}) * {Decimal(10) ** -scale:f} as decimal(38, {scale}))"


def scaled_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Compute `10**scale * numerator / denominator` for integers, rounded half away from zero to an integer.

    The result is 0 when the denominator is 0 or null. Operands too large for integer arithmetic fall back to the same
    formula in decimal arithmetic.
    """

    def build_operands(data_type: str) -> tuple[str, str]:
        num = f"cast({numerator} as {data_type})"
        denom = f"cast({denominator} as {data_type})"
        return (
            f"({2 * 10**scale} * {num} + if({num} < 0, -1, 1) * abs({denom}))",
            f"(2 * {denom})",
        )

    (num, denom), (decimal_num, decimal_denom) = build_operands(
        "bigint"
    ), build_operands("decimal(38, 0)")
    return f"""case
        when coalesce({denominator}, 0) = 0 then 0
        when abs({numerator}) < {10 ** (18 - scale)} and abs({denominator}) < {_MAX_SAFE_INTEGER} then {num} div {denom}
        else cast(({decimal_num} - {decimal_num} % {decimal_denom}) / {decimal_denom} as decimal(38, 0))
    end"""


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Compute the quotient of two integers as a decimal, rounded as in `scaled_ratio`."""
    return as_decimal(scaled_ratio(numerator, denominator, scale), scale)


def percent(part: str, total: str, scale: int) -> str:
    """Compute `100 * part / total` for two integers as a decimal, rounded as in `scaled_ratio`."""
    return as_decimal(scaled_ratio(part, total, scale + 2), scale)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for consumers that expect floating-point values."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        df.withColumns({name: F.expr(f"double(`{name}`)") for name in decimal_cols})
        if decimal_cols
        else df
    )
