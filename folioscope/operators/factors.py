"""Wide feature tables assembled from the factors that an algorithm declares."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.combine import left_join_all

FactorType = Literal["customer", "fund"]

ENTITY_KEYS = {"customer": "uid", "fund": "fund_code"}


@dataclass(frozen=True)
class Factor:
    """A customer or fund feature, read from a column of a table with one row per entity.

    `default` is used when the row is missing or the value is null.
    """

    name: str
    type: FactorType
    table: str
    column: str
    default: object = None

    def __post_init__(self):
        if self.type not in ENTITY_KEYS:
            raise ValueError(f"factor {self.name!r} has the unknown type {self.type!r}")


def assemble_factors(
    entities: DataFrame,
    tables: Mapping[str, DataFrame],
    factors: Sequence[Factor],
    factor_type: FactorType,
) -> DataFrame:
    """Return one row per entity with a column for each factor of the given type. Each source table is joined once."""
    key = ENTITY_KEYS[factor_type]
    selected_factors = [factor for factor in factors if factor.type == factor_type]
    _validate_factors(selected_factors, tables, key)
    columns_by_table = defaultdict(list)
    for factor in selected_factors:
        columns_by_table[factor.table].append(F.col(factor.column).alias(factor.name))
    joined = left_join_all(
        key,
        entities.select(key),
        *(
            tables[name].select(key, *columns)
            for name, columns in columns_by_table.items()
        ),
    )
    return joined.select(
        key,
        *(
            F.coalesce(factor.name, F.lit(factor.default)).alias(factor.name)
            for factor in selected_factors
        ),
    )


def _validate_factors(
    factors: Sequence[Factor], tables: Mapping[str, DataFrame], key: str
) -> None:
    for name, count in Counter([key, *(factor.name for factor in factors)]).items():
        if count > 1:
            raise ValueError(f"the name {name!r} is used twice")
    for factor in factors:
        if factor.table not in tables:
            raise ValueError(
                f"factor {factor.name!r} refers to the unknown table {factor.table!r}"
            )
        for column in (key, factor.column):
            if column not in tables[factor.table].columns:
                raise ValueError(
                    f"factor {factor.name!r} refers to the unknown column {factor.table}.{column}"
                )
