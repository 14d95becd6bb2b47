"""Index tags and fund types, and encode customer interests as sparse vectors over those indexes.

A vector has one entry per tag or type, so its size is bounded by the vocabulary rather than by customer activity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.text import (
    concat_distinct_codes,
    concat_vector_entries,
    tag_key,
)
from folioscope.operators.combine import full_outer_join_all
from folioscope.operators.fund_types import fund_type_code_lookup
from folioscope.operators.ranking import add_row_numbers

# Round to 8 places first to remove floating-point error caused by summation order. Scores that overflow become null.
_ENTRY_SCORE = "try_cast(try_cast(score as decimal(18,8)) as decimal(10,2))"


def instrument_tag_keys(tags: DataFrame) -> DataFrame:
    """Return fund and stock tags with their composite key in the `tag` column."""
    return tags.filter("species_type in ('fund', 'stock')").select(
        "species_type", "code", tag_key("tag_value", "tag_type").alias("tag"), "weight"
    )


def tag_index(tags: DataFrame) -> DataFrame:
    """Assign each distinct tag a 1-based position in code point order."""
    return _build_index(instrument_tag_keys(tags), "tag")


def fund_type_index(tags: DataFrame) -> DataFrame:
    """Assign each distinct fund type code a 1-based position in code point order."""
    return _build_index(fund_type_code_lookup(tags), "fund_type")


def tag_entries(tag_scores: DataFrame, index: DataFrame) -> DataFrame:
    """Return the entries of `tag_vectors` in long format: `uid`, `position` and a two-decimal `score`."""
    return _join_tag_positions(tag_scores, index).dropna().distinct()


def tag_vectors(tag_scores: DataFrame, index: DataFrame) -> DataFrame:
    """Encode each customer's tag scores as `position#score,...`; empty if none of their tags is in the index."""
    vector = concat_vector_entries(F.col("position"), F.col("score"))
    return (
        _join_tag_positions(tag_scores, index)
        .groupBy("uid")
        .agg(vector.alias("tags_preference_vector"))
    )


def fund_type_vectors(
    purchased_types: DataFrame, preferred_types: DataFrame, index: DataFrame
) -> DataFrame:
    """Encode purchased fund types as `position#1,...` and preferred fund types as `code@code`.

    A vector is null if the customer has no rows in the corresponding input.
    """
    purchased_vectors = (
        purchased_types.join(index, "fund_type", "left")
        .groupBy("uid")
        .agg(
            concat_vector_entries(F.col("position"), F.lit(1)).alias(
                "buy_fund_type_vector"
            )
        )
    )
    preferred_vectors = preferred_types.groupBy("uid").agg(
        concat_distinct_codes("cust_fundtype").alias("user_like_fund_type_vector")
    )
    return full_outer_join_all("uid", purchased_vectors, preferred_vectors)


def semantic_vectors(tag_scores: DataFrame, purchased_types: DataFrame) -> DataFrame:
    """Build the tag and purchase vectors keyed by tag and type code instead of position, with the same column names."""
    entry_expr = (
        f"if({_ENTRY_SCORE} is null, null, struct(tag_type, {_ENTRY_SCORE} as score))"
    )
    tags = tag_scores.groupBy("uid").agg(
        F.expr(f"sort_array(collect_set({entry_expr})) as tags_preference_vector")
    )
    return full_outer_join_all(
        "uid",
        tags,
        purchased_types.groupBy("uid").agg(
            concat_distinct_codes("fund_type").alias("buy_fund_type_vector")
        ),
    )


def _build_index(df: DataFrame, column: str) -> DataFrame:
    numbered = add_row_numbers(df.select(column).distinct(), [column], "position")
    return numbered.selectExpr(column, "int(position) as position")


def _join_tag_positions(tag_scores: DataFrame, index: DataFrame) -> DataFrame:
    scores = tag_scores.selectExpr("uid", "tag_type as tag", f"{_ENTRY_SCORE} as score")
    return scores.join(index, "tag", "left").select("uid", "position", "score")
