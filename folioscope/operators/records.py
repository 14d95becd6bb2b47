"""Field-level merges of serving records, stored as rows of `cache_key`, `field_name` and `field_value`."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.text import has_content
from folioscope.operators.change_log import ENTRY_KEYS, changes_since_last_reset

FIELD_KEYS = ["cache_key", "field_name"]

# Customer profile columns published to the serving layer.
PUBLISHED_FIELDS = (
    "tags_preference_vector",
    "buy_fund_type_vector",
    "user_like_fund_type_vector",
    "is_push",
    "buy_possibility",
)

MergeMode = Literal["update", "fill"]


def merge_profile_fields(change_log: DataFrame) -> DataFrame:
    """Replay `update`, `fill` and `delete` commands and return the remaining fields."""
    return (
        resolve_field_changes(change_log)
        .filter("field_value is not null")
        .drop("change_id")
    )


def resolve_field_changes(change_log: DataFrame) -> DataFrame:
    """Return each changed field's final value (null if deleted) and the `change_id` that produced it.

    An update overwrites the field unless its value is blank. A fill writes any non-null value, but only if the field
    is missing. The final value is therefore the first one written at or after the last update or delete.
    """
    command = F.col("command")
    value = F.col("field_value")
    valid_changes = change_log.filter(
        (command == "delete")
        | ((command == "update") & has_content(value))
        | ((command == "fill") & value.isNotNull())
    )
    active_changes = changes_since_last_reset(
        valid_changes.select(*ENTRY_KEYS, "change_id", "command", "field_value"),
        "command != 'fill'",
    )
    return active_changes.groupBy("cache_key", F.col("member").alias("field_name")).agg(
        F.expr(
            "min_by(field_value, change_id) filter (where command != 'delete') as field_value"
        ),
        F.expr(
            "coalesce(min(change_id) filter (where command != 'delete'), min(change_id)) as change_id"
        ),
    )


def to_profile_fields(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns of a per-customer table into string fields keyed by `profile:<uid>`."""
    strings = customers.selectExpr(
        "'profile:' || uid as cache_key",
        *(f"string({name}) as {name}" for name in columns),
    )
    return strings.unpivot("cache_key", list(columns), "field_name", "field_value")


def default_profile_fields(master: DataFrame) -> DataFrame:
    """Return the default profile fields for every active individual with an open account."""
    eligible = master.filter("is_open and is_active_individual").withColumn(
        "is_push", F.lit(0)
    )
    return to_profile_fields(eligible, ["risk_tolerance", "education_level", "is_push"])


def merge_profiles(base: DataFrame, patch: DataFrame, mode: MergeMode) -> DataFrame:
    """Merge `patch` into `base` and return every field with its `action`: inserted, updated or kept.

    `update` upserts the patch's non-blank values; `fill` only inserts missing fields. Neither mode deletes fields.
    """
    if mode not in ("update", "fill"):
        raise ValueError(f"unknown merge mode {mode!r}")
    incoming = patch.withColumnRenamed("field_value", "offer")
    is_valid = (
        has_content(F.col("offer")) if mode == "update" else F.col("offer").isNotNull()
    )
    should_write = "offer is not null" if mode == "update" else "field_value is null"
    return base.join(incoming.filter(is_valid), FIELD_KEYS, "full").selectExpr(
        *FIELD_KEYS,
        f"if({should_write}, offer, field_value) as field_value",
        f"case when not ({should_write}) then 'kept' when field_value is null then 'inserted' else 'updated' end as action",
    )


def to_documents(fields: DataFrame) -> DataFrame:
    """Collect each record's fields into a map sorted by name, so that it serializes to one JSON object per record."""
    entries = F.expr("sort_array(collect_list(struct(field_name, field_value)))")
    return fields.groupBy("cache_key").agg(F.map_from_entries(entries).alias("fields"))
