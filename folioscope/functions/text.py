"""Text cleaning, and string serialization of sets and sparse vectors for export."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(col_name: str) -> Column:
    """Trim leading and trailing spaces from a string column, returning null if the result is empty."""
    return F.expr(f"nullif(trim(`{col_name}`), '')")


def text_literal(text: str) -> str:
    """Build a SQL constant from any string. Hex encoding avoids escaping, whose rules depend on the session config."""
    return f"string(x'{text.encode().hex()}')"


def has_content(text: Column) -> Column:
    """Check whether the text contains any character other than spaces, tabs and line breaks."""
    return text.rlike(r"[^ \t\r\n]")


def tag_key(value: Column | str, tag_type: Column | str) -> Column:
    """Build the tag key `value#type`. A null component is omitted along with the separator."""
    return F.concat_ws("#", value, tag_type)


def concat_distinct_codes(code: Column | str) -> Column:
    """Aggregate the distinct non-null codes of a group into `a@b@c`, in ascending order."""
    return F.array_join(F.sort_array(F.collect_set(code)), "@")


def concat_vector_entries(position: Column, value: Column) -> Column:
    """Aggregate the distinct entries of a group into `position#value,...`, in numeric order.

    Entries with a null position or value are skipped, so a group with no complete entries yields an empty string.
    """
    entries = F.sort_array(
        F.collect_set(F.struct(position.alias("position"), value.alias("value")))
    )
    return F.array_join(
        F.transform(
            entries, lambda entry: F.concat(entry.position, F.lit("#"), entry.value)
        ),
        ",",
    )
