"""Select the marketing campaigns that are due, build their audiences and generate fund recommendations.

Campaigns and algorithms are read from two configuration tables. The few due campaigns are collected to the driver
because each needs its own query plan.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from folioscope.operators import audiences, featured, personal
from folioscope.operators.algorithms import Algorithm, apply_algorithm
from folioscope.operators.combine import broadcast_if_small, union_tables
from folioscope.operators.factors import Factor
from folioscope.operators.ranking import top_n_per_group
from folioscope.plans.factors import customer_factors, fund_factors
from folioscope.plans.profiling import ProfilePlan
from folioscope.plans.threads import map_concurrently
from folioscope.sources.warehouse import Warehouse
from folioscope.sources.workspace import local_table, materialize

# Grouping key for the recommendation cap, by algorithm type: limits either customers per fund or funds per customer.
CAP_KEYS = {"0": "fund_code", "1": "uid"}
FACTOR_TYPES = {"0": "customer", "1": "fund"}

MAX_DUE_CAMPAIGNS = 10_000

# The plan results each built-in algorithm depends on, grouped into stages that are shared in order.
BUILT_IN_ALGORITHMS = {
    "propensity": (
        ("performance", "current_exposure"),
        ("pushed_customers", "preferred_fund_types"),
    ),
    "tag_match": (("tag_index",), ("tag_entries",)),
}

_NO_CAP = 2**31 - 1
_SCORES_SCHEMA = "task_id bigint, uid string, fund_code string, algorithm_version string, score double"
_RECOMMENDATIONS_SCHEMA = (
    "task_id bigint, algorithm_name string, algorithm_version string, "
    "uid string, fund_code string, rank_no int, score double"
)


def parse_factors(entries: Sequence[Row | None] | None) -> list[Factor]:
    """Parse an algorithm version's factors, skipping incomplete entries and keeping the first entry for each name."""
    factors = {}
    for entry in filter(None, entries or ()):
        name, factor_type, table, column = values = [
            (value or "").strip(" ") for value in entry
        ]
        if all(values) and name not in factors:
            factors[name] = Factor(
                name, FACTOR_TYPES.get(factor_type, factor_type), table, column
            )
    return list(factors.values())


class CampaignPlan:
    """Runs the campaigns for a plan's batch date. Customers contacted on `contact_limit` recent days are suppressed."""

    def __init__(
        self, plan: ProfilePlan, contact_limit: int = audiences.CONTACT_LIMIT_DAYS
    ):
        self.plan = plan
        self.spark = plan.inputs.spark
        self.contact_limit = contact_limit
        self.schedule = audiences.campaign_schedule(
            *map(plan.inputs.read, ("campaigns", "algorithms")), plan.as_of
        )
        self.due = self.schedule.where("scheduled and online")

    def audience(self) -> DataFrame:
        plan = self.plan
        plan.share("customer_segments")
        history = audiences.contact_history(
            plan.deliveries, plan.responses, plan.as_of, self.contact_limit
        )
        customer_groups = plan.recent_redeemers, plan.customer_segments
        return audiences.campaign_audience(
            self.due, plan.eligible_audience, *customer_groups, *history
        )

    def algorithm_scores(self, algorithm: Algorithm) -> DataFrame:
        """Score each included customer against each campaign fund, for the campaigns that use a custom algorithm.

        The scoring function receives `uid`, `fund_code` and the factors declared by the campaign's algorithm version,
        and returns `score`. Pairs with a null score are dropped.
        """
        versions = {
            row.algorithm_id: row
            for row in self._campaigns
            if row.algorithm_name == algorithm.name
        }
        scores = (
            self._score_version(algorithm, version) for version in versions.values()
        )
        return union_tables([local_table(self.spark, [], _SCORES_SCHEMA), *scores])

    def run(
        self, warehouse: Warehouse, algorithms: Sequence[Algorithm] = ()
    ) -> DataFrame:
        """Recommend funds not yet purchased, up to the cap, for each due campaign with a built-in or supplied algorithm.

        The result overwrites the batch date's partition of `campaign_recommendations`, so reruns do not create
        duplicates. Each campaign's outcome is then written to `campaign_runs`. A null cap means no limit.
        """
        custom_algorithms = {algorithm.name: algorithm for algorithm in algorithms}
        is_available = F.col("algorithm_name").isin(
            *BUILT_IN_ALGORITHMS, *custom_algorithms
        ) & F.col("algorithm_type").isin(*CAP_KEYS)
        has_offers = F.expr("size(fund_codes) > 0 and coalesce(recom_num_up > 0, true)")
        runnable_campaigns = self._collect(self.due.where(is_available & has_offers))
        algorithm_names = {campaign.algorithm_name for campaign in runnable_campaigns}
        included_customers = self._included
        self.plan.share("latest_purchases", "offered_fund_tags")
        for stage in zip(
            *(
                BUILT_IN_ALGORITHMS[name]
                for name in algorithm_names - custom_algorithms.keys()
            ),
            strict=True,
        ):
            self.plan.share(
                *(dependency for dependencies in stage for dependency in dependencies)
            )
        custom_scores = {
            name: materialize(self.algorithm_scores(custom_algorithms[name]))
            for name in algorithm_names & custom_algorithms.keys()
        }

        def recommend(campaign: Row) -> DataFrame:
            audience = included_customers.where(F.col("task_id") == campaign.task_id)
            return self._recommend(
                campaign, audience, custom_scores.get(campaign.algorithm_name)
            )

        table = warehouse.table("campaign_recommendations")
        campaign_dfs = map_concurrently(self.spark, recommend, runnable_campaigns)
        table.write_snapshot(
            union_tables(
                [local_table(self.spark, [], _RECOMMENDATIONS_SCHEMA), *campaign_dfs]
            ),
            self.plan.as_of,
        )
        recommendations = table.read_snapshot(self.plan.as_of)

        outcome = F.when(~F.col("scheduled"), "not_due").when(
            F.col("online") & is_available, "delivered"
        )
        outcome = outcome.otherwise("algorithm_unavailable").alias("outcome")
        totals = recommendations.groupBy("task_id").agg(
            F.expr("count(distinct uid) as customers"),
            F.expr("count(*) as recommendations"),
        )
        runs = (
            self.schedule.select("task_id", "task_name", outcome)
            .join(totals, "task_id", "left")
            .fillna(0)
        )
        warehouse.table("campaign_runs").write_snapshot(runs, self.plan.as_of)
        return recommendations

    @cached_property
    def _campaigns(self) -> list[Row]:
        return self._collect(self.due)

    @cached_property
    def _included(self) -> DataFrame:
        return materialize(self.audience().where("status = 'included'").drop("status"))

    @staticmethod
    def _collect(campaigns: DataFrame) -> list[Row]:
        if len(rows := campaigns.take(MAX_DUE_CAMPAIGNS + 1)) > MAX_DUE_CAMPAIGNS:
            raise ValueError(f"more than {MAX_DUE_CAMPAIGNS} campaigns are due")
        return rows

    def _score_version(self, algorithm: Algorithm, version: Row) -> DataFrame:
        """Score customer-fund pairs for one algorithm version.

        Factor names are arbitrary, so the columns use numbered aliases until they are passed to the scoring function.
        """
        factors = parse_factors(version.factors)
        alias_to_name = {
            f"factor_{index}": factor.name for index, factor in enumerate(factors)
        }
        aliased_factors = [
            replace(factor, name=alias)
            for alias, factor in zip(alias_to_name, factors, strict=True)
        ]
        campaigns = self.due.where(F.col("algorithm_id") == version.algorithm_id)
        funds = campaigns.selectExpr("task_id", "explode(fund_codes) as fund_code")
        funds = materialize(
            funds.join(fund_factors(self.plan, aliased_factors), "fund_code")
        )
        customers = self._included.join(
            customer_factors(self.plan, aliased_factors), "uid"
        )
        pairs = customers.join(broadcast_if_small(funds), "task_id")

        def score_batch(batch: pd.DataFrame) -> pd.DataFrame:
            columns = {
                name: batch[alias]
                for alias, name in {
                    "uid": "uid",
                    "fund_code": "fund_code",
                    **alias_to_name,
                }.items()
            }
            return algorithm.score(pd.DataFrame(columns))

        versioned_algorithm = replace(
            algorithm, version=version.algorithm_version, score=score_batch
        )
        scored = apply_algorithm(
            pairs, versioned_algorithm, ["task_id", "uid", "fund_code"]
        ).where("score is not null")
        return scored.selectExpr(
            "task_id",
            "uid",
            "fund_code",
            "algorithm_version",
            "round(double(score), 6) as score",
        )

    def _recommend(
        self, campaign: Row, audience: DataFrame, custom_scores: DataFrame | None
    ) -> DataFrame:
        """Return a campaign's top recommendations, up to its cap.

        A built-in algorithm applies the cap early if it ranks by the same grouping key; otherwise it scores all pairs.
        """
        plan = self.plan
        cap_key = CAP_KEYS[campaign.algorithm_type]
        cap = campaign.recom_num_up or _NO_CAP
        is_campaign_fund = F.col("fund_code").isin(campaign.fund_codes)
        if custom_scores is not None:
            scores = custom_scores.where(F.col("task_id") == campaign.task_id)
            scores = scores.join(
                plan.latest_purchases, ["uid", "fund_code"], "left_anti"
            )
        elif campaign.algorithm_name == "propensity":
            scores = featured.featured_fund_targets(
                plan.pushed_customers.join(audience, "uid", "left_semi"),
                plan.preferred_fund_types,
                plan.fund_type_codes.where(is_campaign_fund),
                plan.latest_purchases,
                cap if cap_key == "fund_code" else _NO_CAP,
            ).withColumnRenamed("buy_possibility", "score")
        else:
            scores = personal.personal_fund_ranking(
                plan.tag_entries.join(audience, "uid", "left_semi"),
                plan.offered_fund_tags.where(is_campaign_fund),
                plan.tag_index,
                plan.latest_purchases,
                cap if cap_key == "uid" else _NO_CAP,
            ).withColumnRenamed("match_score", "score")
        pairs = scores.selectExpr("uid", "fund_code", "double(score) as score")
        metadata_columns = {
            name: F.lit(campaign[name])
            for name in ("task_id", "algorithm_name", "algorithm_version")
        }
        return top_n_per_group(
            pairs, [cap_key], [F.desc("score"), "uid", "fund_code"], cap
        ).withColumns(metadata_columns)
