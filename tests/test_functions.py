import random
from datetime import date
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from folioscope.functions import dates, numbers, text
from folioscope.functions.dates import Lookback
from tests.support import rows, make_table


def evaluate(spark, data_type, values, expression):
    df = make_table(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


@pytest.mark.parametrize(
    ("lookback", "as_of", "start"),
    [
        (Lookback(days=14), date(2020, 9, 11), date(2020, 8, 28)),
        (Lookback(months=3), date(2020, 5, 31), date(2020, 2, 29)),
        (Lookback(months=6), date(2021, 3, 31), date(2020, 9, 30)),
        (Lookback(months=1), date(2021, 1, 15), date(2020, 12, 15)),
        (Lookback(years=1), date(2020, 2, 29), date(2019, 2, 28)),
    ],
)
def test_lookback_start_is_clamped_to_month_end(lookback, as_of, start):
    assert lookback.start(as_of) == start


def test_date_from_number_parses_only_valid_yyyymmdd(spark):
    valid = {
        20200229: date(2020, 2, 29),
        99991231: date(9999, 12, 31),
        20200906: date(2020, 9, 6),
    }
    invalid = dict.fromkeys(
        [
            0,
            -20200101,
            200911,
            2020091,
            20190229,
            20200231,
            20201301,
            20200100,
            120200101,
            None,
        ]
    )
    assert (
        evaluate(spark, "int", valid | invalid, dates.date_from_number("value"))
        == valid | invalid
    )


def test_date_from_text_parses_only_valid_yyyymmdd(spark):
    invalid = dict.fromkeys(
        [
            "2020-09-11",
            "2020911",
            "+2020911",
            "20200911\n",
            "２０２００９１１",
            "20200931",
            "",
            None,
        ]
    )
    expected = {"20200911": date(2020, 9, 11)} | invalid
    assert (
        evaluate(spark, "string", expected, dates.date_from_text("value")) == expected
    )


def test_trim_to_null_strips_only_ascii_spaces(spark):
    expected = {
        "  007 ": "007",
        "a b": "a b",
        "\ta": "\ta",
        "　": "　",
        "   ": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, "string", expected, text.trim_to_null("value")) == expected


@pytest.mark.parametrize("value", ["", "硕士", "it's \\ ${quoted}\n"])
def test_text_literal_round_trips_arbitrary_strings(spark, value):
    assert rows(spark.range(1).selectExpr(text.text_literal(value))) == [(value,)]


def test_tag_key_skips_null_parts(spark):
    tags_df = make_table(
        spark,
        "value string, type string",
        [("a#b", "c"), (None, "c"), ("a", None), (None, None)],
    )
    assert rows(tags_df.select(text.tag_key("value", "type"))) == [
        ("",),
        ("a",),
        ("a#b#c",),
        ("c",),
    ]


def test_vector_entries_are_sorted_numerically_and_deduplicated(spark):
    entries = [(10, 1), (2, 0.5), (2, -3), (2, 0.5), (None, 1), (7, None)]
    df = make_table(spark, "position int, score decimal(10,2)", entries)
    assert rows(
        df.agg(text.concat_vector_entries(F.col("position"), F.col("score")))
    ) == [("2#-3.00,2#0.50,10#1.00",)]


def exact_millionths(numerator, denominator):
    if not denominator:
        return 0
    if numerator is None:
        return None
    exact = Fraction(numerator * 10**6, denominator)
    magnitude = int(abs(exact) + Fraction(1, 2))
    return magnitude if exact > 0 else -magnitude


def test_ratios_are_exact_at_every_magnitude(spark):
    rng = random.Random(1)

    def generate_operand():
        return rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(1, 18))

    rounding_cases = [
        (sign * (2 * integer_part + 1) * scale + offset, 2 * 10**6 * scale)
        for sign, integer_part, scale, offset in product(
            (-1, 1), (0, 7, 12345), (1, 10**6, 10**12), (-1, 0, 1)
        )
    ]
    limit_cases = [
        (2**63 - 1, 2**63 - 1),
        (10**12 - 1, 2**61 - 1),
        (10**12 - 1, -1),
        (10**12, 1),
        (1, 2**62),
    ]
    undefined_cases = [(1, 0), (1, None), (None, 0), (None, 3)]
    pairs = (
        [(generate_operand(), generate_operand()) for _ in range(2000)]
        + rounding_cases
        + limit_cases
        + undefined_cases
    )
    ratios_df = make_table(spark, "n bigint, d bigint", pairs).selectExpr(
        "n", "d", numbers.scaled_ratio("n", "d", 6)
    )
    for numerator, denominator, result in ratios_df.collect():
        assert result == exact_millionths(numerator, denominator), (
            numerator,
            denominator,
        )


def test_percent_rounds_half_away_from_zero(spark):
    df = make_table(
        spark,
        "part bigint, whole bigint",
        [(1005, 100000), (-1005, 100000), (1005, -100000), (1, 3)],
    )
    assert rows(df.selectExpr(numbers.percent("part", "whole", 2))) == [
        (-1.01,),
        (-1.01,),
        (1.01,),
        (33.33,),
    ]
