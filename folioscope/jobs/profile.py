"""Jobs that build the final customer profile, standalone or as the last step of the full batch."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from folioscope.config import DEFAULTS, Settings
from folioscope.jobs.support import BATCH_DATE, build_profile_plan, publish_snapshot
from folioscope.operators import profile, vectors
from folioscope.plans.batch import Batch
from folioscope.plans.profiling import PROFILE_DEPENDENCIES
from folioscope.plans.threads import map_concurrently
from folioscope.sources.inputs import Source, open_inputs
from folioscope.sources.warehouse import Warehouse
from folioscope.sources.workspace import materialize


def customer_profile(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one row per customer with interest vectors, purchase score, holding cycle and push flag.

    The push flag is set when the customer's new-fund score is at least `settings.push_threshold`.
    """
    plan = build_profile_plan(spark, source, as_of, settings)
    plan.share(*PROFILE_DEPENDENCIES)
    return publish_snapshot(plan, "customer_profile", plan.customer_profile)


def profile_batch_run(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    resume: bool = False,
    redo: Sequence[str] = (),
) -> DataFrame:
    """Write all 19 tables for one batch date and return the status of each job.

    With `resume`, run only the jobs that a previous attempt did not complete, plus the jobs in `redo` and their
    downstream dependents.
    """
    batch = Batch(
        open_inputs(spark, source),
        Warehouse(spark, settings.warehouse),
        as_of,
        settings,
    )
    return batch.run(resume, redo).select(
        "job", "init_date", "status", "err_code", "row_count"
    )


def profile_changes(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    period: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Return the profiles that differ from one `period` ago, so downstream systems can sync incrementally.

    Interests are compared by tag and fund type. A profile is marked `renumbered` if only its vector indices changed.
    """

    def build_snapshot(batch_date: date) -> DataFrame:
        plan = build_profile_plan(spark, source, batch_date, settings)
        plan.share("tag_affinity", "purchased_fund_types")
        plan.share(*PROFILE_DEPENDENCIES)
        semantic_vectors = vectors.semantic_vectors(
            plan.tag_affinity, plan.purchased_fund_types
        )
        return materialize(
            profile.prepare_profile_comparison(plan.customer_profile, semantic_vectors)
        )

    return profile.profile_changes(
        *map_concurrently(spark, build_snapshot, [as_of - period, as_of])
    )
