"""Jobs that run the marketing campaigns in the `campaigns` table and measure their performance."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioscope.config import DEFAULTS, Settings
from folioscope.functions.numbers import cast_decimals_to_double
from folioscope.jobs.support import BATCH_DATE, build_profile_plan
from folioscope.operators import attribution
from folioscope.operators.algorithms import TICKET_FIT, Algorithm
from folioscope.operators.audiences import CONTACT_LIMIT_DAYS
from folioscope.plans.campaigns import CampaignPlan
from folioscope.sources.inputs import Source
from folioscope.sources.warehouse import Warehouse


def campaign_audience(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    contact_limit: int = CONTACT_LIMIT_DAYS,
) -> DataFrame:
    """Return each due campaign's eligible customers, and suppression reasons for the rest of its target group.

    The reasons, in order of precedence, are `out_of_scope` for the algorithm, `rejected` by the campaign, `opted_out`,
    and `resting` (frequency-capped after deliveries on `contact_limit` of the last six days).
    """
    return CampaignPlan(
        build_profile_plan(spark, source, as_of, settings), contact_limit
    ).audience()


def campaign_algorithm_scores(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    algorithm: Algorithm = TICKET_FIT,
    contact_limit: int = CONTACT_LIMIT_DAYS,
) -> DataFrame:
    """Run a user-defined algorithm on its campaigns' customer-fund pairs, using each version's declared factors."""
    return CampaignPlan(
        build_profile_plan(spark, source, as_of, settings), contact_limit
    ).algorithm_scores(algorithm)


def campaign_execution(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    algorithms: Sequence[Algorithm] = (TICKET_FIT,),
    contact_limit: int = CONTACT_LIMIT_DAYS,
) -> DataFrame:
    """Run the campaigns that are due on the batch date, and write their capped recommendations for delivery.

    `propensity` and `tag_match` are built in. Pass user-defined algorithms in `algorithms`.
    """
    campaign_plan = CampaignPlan(
        build_profile_plan(spark, source, as_of, settings), contact_limit
    )
    return campaign_plan.run(Warehouse(spark, settings.warehouse), algorithms)


def campaign_attribution(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    within_days: int = 7,
) -> DataFrame:
    """Aggregate reach and purchase amount per campaign and fund, using last-touch attribution."""
    plan = build_profile_plan(spark, source, as_of, settings)
    return cast_decimals_to_double(
        attribution.campaign_attribution(
            plan.deliveries, plan.fund_trades, as_of, within_days
        )
    )
