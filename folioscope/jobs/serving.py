"""Jobs for the serving cache's scored sets and profile records, which are rebuilt from its change log."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.config import DEFAULTS, Settings
from folioscope.functions.numbers import cast_decimals_to_double
from folioscope.jobs.support import BATCH_DATE, build_profile_plan
from folioscope.operators import records, scored_sets, segments
from folioscope.operators.combine import union_tables
from folioscope.operators.scored_sets import Page, Range
from folioscope.plans.profiling import PROFILE_DEPENDENCIES
from folioscope.plans.serving import ServingRecords
from folioscope.sources.inputs import Source, open_inputs
from folioscope.sources.warehouse import Warehouse
from folioscope.sources.workspace import materialize

PAGE_REQUESTS = {
    "by_score": Page(size=5, offset=2, scores=Range(-1, 20)),
    "by_member": Page(
        size=5,
        offset=2,
        members=Range("09", "1", include_high=False),
        order_by="member",
        descending=False,
    ),
}
VIEW_RETENTION = timedelta(days=30)


def accumulate_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current members and scores of every scored set."""
    return cast_decimals_to_double(scored_sets.accumulate_scores(_log(spark, source)))


def scored_set_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the size, total score and top member of every scored set."""
    return cast_decimals_to_double(
        scored_sets.set_summaries(scored_sets.accumulate_scores(_log(spark, source)))
    )


def scored_set_page(
    spark: SparkSession, source: Source, requests: Mapping[str, Page] = PAGE_REQUESTS
) -> DataFrame:
    """Return the requested pages of every scored set, labelled by request name."""
    members = materialize(scored_sets.accumulate_scores(_log(spark, source)))
    pages = (
        scored_sets.top_k_per_key(members, page).select(
            F.lit(name).alias("request"), "*"
        )
        for name, page in requests.items()
    )
    return cast_decimals_to_double(union_tables(pages))


def scored_set_trim(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    size: int = 10,
) -> DataFrame:
    """Write the top `size` members of each set as its new state. Return all members with their rank and `kept` flag."""
    ranked = scored_sets.trim_sets(
        scored_sets.accumulate_scores(_log(spark, source)), size
    )
    top_members = ranked.filter("kept").drop("rank_no", "kept")
    Warehouse(spark, settings.warehouse).table("trimmed_sets").write_snapshot(
        top_members, as_of
    )
    return cast_decimals_to_double(ranked)


def evict_range(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    family: str = "seen",
    scores: Range | None = None,
) -> DataFrame:
    """Evict members by score range from sets with key prefix `family`. Write retained and evicted rows separately.

    By default, evict views at least 30 days old from the recently viewed sets, whose scores are epoch seconds.
    """
    eviction_range = scores or Range(
        0, int((as_of - VIEW_RETENTION - date(1970, 1, 1)).total_seconds())
    )
    changes = _log(spark, source).filter(F.col("cache_key").startswith(f"{family}:"))
    retained, evicted = scored_sets.evict_range(
        materialize(scored_sets.accumulate_scores(changes)), eviction_range
    )
    warehouse = Warehouse(spark, settings.warehouse)
    warehouse.table(f"{family}_kept").write_snapshot(retained, as_of)
    warehouse.table(f"{family}_evicted").write_snapshot(evicted, as_of)
    flagged_dfs = [
        retained.withColumn("evicted", F.lit(False)),
        evicted.withColumn("evicted", F.lit(True)),
    ]
    return cast_decimals_to_double(union_tables(flagged_dfs))


def merge_profile_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current fields of every serving record."""
    return records.merge_profile_fields(_log(spark, source))


def profile_cache_publish(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the batch date's customer profiles into the serving records, then export the records as JSON."""
    plan = build_profile_plan(spark, source, as_of, settings)
    plan.share(*PROFILE_DEPENDENCIES)
    serving_records = ServingRecords(
        Warehouse(spark, settings.warehouse), _log(spark, source)
    )
    merged = serving_records.merge(
        records.to_profile_fields(plan.customer_profile, records.PUBLISHED_FIELDS),
        "update",
    )
    serving_records.export_json()
    return merged


def profile_cache_fill(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill the serving records with defaults from the customer master, without overwriting existing values."""
    customers = segments.customer_master(
        open_inputs(spark, source).read("customer_info")
    )
    serving_records = ServingRecords(
        Warehouse(spark, settings.warehouse), _log(spark, source)
    )
    return serving_records.merge(records.default_profile_fields(customers), "fill")


def _log(spark: SparkSession, source: Source) -> DataFrame:
    return open_inputs(spark, source).read("cache_changes")
