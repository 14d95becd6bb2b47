"""Apply user-defined scoring code to a factor table in Arrow batches on the executors."""

import runpy
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folioscope.functions.numbers import cast_decimals_to_double
from folioscope.operators.segments import OFFERABLE_GRADES


@dataclass(frozen=True)
class Algorithm:
    """A row-wise scoring function and its metadata.

    Attributes:
        output_schema: DDL schema of the output of `score`, e.g. `"score double, advice string"`.
        score: Takes any batch of factor rows, with decimals cast to floats, and returns one row per input row in the
            same order.
    """

    name: str
    version: str
    output_schema: str
    score: Callable[[pd.DataFrame], pd.DataFrame]


def load_algorithm(path: str) -> Algorithm:
    """Load an algorithm by executing a Python file or a zip archive containing `__main__.py`.

    The module must define `NAME`, `VERSION`, `OUTPUT_SCHEMA` and `score`. `score` is serialized and sent to the
    executors with the objects it references, such as a model loaded by the module.
    """
    namespace = runpy.run_path(path)
    required_names = ("NAME", "VERSION", "OUTPUT_SCHEMA", "score")
    if missing := [name for name in required_names if name not in namespace]:
        raise ValueError(f"{path} does not define {', '.join(missing)}")
    return Algorithm(*(namespace[name] for name in required_names))


def apply_algorithm(
    factors: DataFrame, algorithm: Algorithm, keys: Sequence[str] = ("uid",)
) -> DataFrame:
    """Score every row and add the algorithm's name and version. Invalid output fails the job."""
    output_schema = StructType.fromDDL(algorithm.output_schema)
    if reserved := {*keys, "algorithm_name", "algorithm_version"} & set(
        output_schema.names
    ):
        raise ValueError(f"an algorithm cannot return the columns {sorted(reserved)}")
    arrow_schema = to_arrow_schema(output_schema)
    score = algorithm.score

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _conform_to_schema(
                score(batch.to_pandas()), arrow_schema, batch.num_rows
            )
            yield pa.record_batch(
                [*batch.select(keys).columns, *columns],
                names=[*keys, *arrow_schema.names],
            )

    schema = StructType([*factors.select(*keys).schema, *output_schema])
    scored = cast_decimals_to_double(factors).mapInArrow(score_batches, schema)
    metadata_columns = F.lit(algorithm.name).alias("algorithm_name"), F.lit(
        algorithm.version
    ).alias("algorithm_version")
    return scored.select(*keys, *metadata_columns, *output_schema.names)


def _conform_to_schema(
    output: object, schema: pa.Schema, row_count: int
) -> list[pa.Array]:
    """Validate the output and convert its columns to the declared Arrow types, rejecting unsafe casts."""
    if not isinstance(output, pd.DataFrame) or sorted(
        map(str, output.columns)
    ) != sorted(schema.names):
        raise ValueError(
            f"algorithm output must be a pandas DataFrame with exactly the columns {schema.names}"
        )
    if len(output) != row_count:
        raise ValueError(
            f"algorithm output has {len(output)} rows for {row_count} input rows"
        )
    columns = []
    for field in schema:
        try:
            column = pa.array(
                output[field.name], field.type, from_pandas=True, safe=True
            )
        except (pa.ArrowException, OverflowError) as error:
            raise ValueError(
                f"algorithm output {field.name!r} is not of type {field.type}: {error}"
            ) from error
        if column.null_count and not field.nullable:
            raise ValueError(f"algorithm output {field.name!r} must not be null")
        columns.append(column)
    return columns


def _score_wealth_interest(factors: pd.DataFrame) -> pd.DataFrame:
    """Score customers higher for larger net assets, more fund views and smaller drawdowns."""
    features = (
        factors[["net_asset", "fund_views", "drawdown_1y"]].astype(float).fillna(0)
    )
    wealth = np.log1p(features["net_asset"].clip(lower=0))
    interest = 1 + features["fund_views"].clip(upper=10) / 10
    needs_review = ~factors["grade"].isin(OFFERABLE_GRADES)
    return pd.DataFrame(
        {
            "score": wealth * interest / (1 + features["drawdown_1y"] / 100),
            "advice": np.select(
                [needs_review, features["fund_views"] > 0],
                ["review", "contact"],
                "wait",
            ),
        }
    )


WEALTH_INTEREST = Algorithm(
    "wealth_interest", "1.0", "score double, advice string", _score_wealth_interest
)


def _score_ticket_fit(pairs: pd.DataFrame) -> pd.DataFrame:
    """Score customer-fund pairs by view count and by how close wealth is to the fund's average investment."""
    features = pairs.reindex(columns=["wealth", "investors", "money", "views"]).astype(
        float
    )
    valid_features = features.where(
        (features[["wealth", "investors", "money"]] > 0).all(axis=1), axis=0
    )
    mismatch = np.abs(
        np.log(
            valid_features["wealth"]
            * valid_features["investors"]
            / valid_features["money"]
        )
    )
    return pd.DataFrame(
        {"score": (1 + valid_features["views"].fillna(0)) / (1 + mismatch)}
    )


# Scores customer-fund pairs. Its versions and their factors are listed in the `algorithms` table.
TICKET_FIT = Algorithm("ticket_fit", "any", "score double", _score_ticket_fit)
