import math
import zipfile

import pandas as pd
import pytest
from pyspark.errors import PythonException

from folioscope.operators.algorithms import (
    WEALTH_INTEREST,
    Algorithm,
    apply_algorithm,
    load_algorithm,
)
from folioscope.operators.factors import Factor, assemble_factors
from tests.support import rows, make_table

USER_CODE = """
import pandas as pd

NAME, VERSION, OUTPUT_SCHEMA = "doubler", "0.1", "twice double"
MULTIPLIER = 2


def score(factors):
    return pd.DataFrame({"twice": factors["net_asset"] * MULTIPLIER})
"""


@pytest.fixture
def factors(spark):
    return make_table(
        spark,
        "uid string, grade string, net_asset decimal(18,2), drawdown_1y double, fund_views bigint",
        [
            ("a", "C3", 99, 25.0, 50),
            ("b", "C5", -5, None, None),
            ("c", None, None, 0.0, 1),
        ],
    )


def test_assemble_factors_preserves_entity_rows(spark, factors):
    entities_df = make_table(spark, "uid string", [("a",), ("only here",)])
    declared = [
        Factor("views", "customer", "source", "fund_views", default=0),
        Factor("size", "fund", "elsewhere", "size"),
        Factor("wealth", "customer", "source", "net_asset"),
    ]
    result_df = assemble_factors(entities_df, {"source": factors}, declared, "customer")
    assert result_df.columns == ["uid", "views", "wealth"]
    assert rows(result_df) == [("a", 50, 99), ("only here", 0, None)]


@pytest.mark.parametrize(
    ("declared", "complaint"),
    [
        ([Factor("x", "customer", "nowhere", "grade")], "unknown table 'nowhere'"),
        ([Factor("x", "customer", "source", "height")], "unknown column source.height"),
        ([Factor("x", "customer", "source", "grade")] * 2, "used twice"),
    ],
)
def test_rejects_invalid_factors(factors, declared, complaint):
    with pytest.raises(ValueError, match=complaint):
        assemble_factors(factors, {"source": factors}, declared, "customer")


@pytest.mark.parametrize("partitions", [1, 5])
def test_builtin_algorithm_is_independent_of_partitioning(factors, partitions):
    assert rows(
        apply_algorithm(factors.repartition(partitions), WEALTH_INTEREST),
        "uid",
        "score",
        "advice",
    ) == [
        ("a", pytest.approx(math.log(100) * 2 / 1.25), "contact"),
        ("b", 0, "wait"),
        ("c", 0, "review"),
    ]


@pytest.mark.parametrize(
    ("output", "complaint"),
    [
        ({"points": [1, 2, 3], "extra": 1}, "exactly the columns"),
        ({"points": [1, 2]}, "2 rows for 3 input rows"),
        ({"points": ["1", "2", "3"]}, "not of type int32"),
        ({"points": [1, 2, 2.5]}, "not of type int32"),
        ({"points": [1, 2, None]}, "must not be null"),
    ],
)
def test_rejects_output_with_schema_or_row_count_mismatch(factors, output, complaint):
    algorithm = Algorithm(
        "unfit", "1", "points int not null", lambda _: pd.DataFrame(output)
    )
    with pytest.raises(PythonException, match=complaint):
        apply_algorithm(factors.coalesce(1), algorithm).collect()


def test_loads_algorithm_from_python_file_or_zip(factors, tmp_path):
    (tmp_path / "doubler.py").write_text(USER_CODE)
    with zipfile.ZipFile(tmp_path / "doubler.zip", "w") as archive:
        archive.writestr("__main__.py", USER_CODE)
    for name in ("doubler.py", "doubler.zip"):
        scored_df = apply_algorithm(factors, load_algorithm(str(tmp_path / name)))
        assert rows(scored_df) == [
            ("a", "doubler", "0.1", 198),
            ("b", "doubler", "0.1", -10),
            ("c", "doubler", "0.1", None),
        ]
