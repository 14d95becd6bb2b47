"""Machine learning jobs on customer profiles. Models are saved under `models/<name>/<batch date>` in the warehouse."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from folioscope.config import BUY_CODES, DEFAULTS, Settings
from folioscope.jobs.support import BATCH_DATE, FOUR_WEEKS, build_profile_plan
from folioscope.models import clusters, interests, lookalikes, propensity
from folioscope.models.recommender import PurchaseFactors
from folioscope.operators.monitoring import label_buyers
from folioscope.operators.scorecard import NEW_FUND_CARD
from folioscope.operators.vectors import tag_entries
from folioscope.plans.profiling import ProfilePlan
from folioscope.plans.threads import map_concurrently
from folioscope.sources.inputs import Source
from folioscope.sources.warehouse import Warehouse
from folioscope.sources.workspace import materialize


def approx_lookalike_customers(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    count: int = 5,
    passes: int = lookalikes.PASSES,
    block_size: int = lookalikes.BLOCK_SIZE,
) -> DataFrame:
    """Find each customer's approximate nearest neighbours by tag affinity.

    In each of the `passes`, a customer is compared with `block_size` candidates who are likely to be similar.
    """
    vectors_df = interests.build_unit_vectors(
        build_profile_plan(spark, source, as_of, settings).tag_entries
    )
    return lookalikes.find_lookalike_customers(
        vectors_df, count, passes, block_size=block_size
    )


def learned_customer_clusters(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    count: int = 8,
) -> DataFrame:
    """Cluster customers by tag affinity. Centroids are saved with their tag index so new customers can be assigned."""
    warehouse = Warehouse(spark, settings.warehouse)
    _store_clusters(
        build_profile_plan(spark, source, as_of, settings), warehouse, count
    )
    return warehouse.table("cluster_members").read_snapshot(as_of)


def _store_clusters(plan: ProfilePlan, warehouse: Warehouse, count: int) -> None:
    """Fit and write the clusters. Members are written last, so their presence marks the date as complete."""
    members_df, centroids_df = clusters.fit_clusters(
        interests.build_unit_vectors(plan.tag_entries), count
    )
    for name, df in (
        ("centres", centroids_df),
        ("tag_index", plan.tag_index),
        ("members", members_df),
    ):
        warehouse.table(f"cluster_{name}").write_snapshot(df, plan.as_of)


def learned_purchase_propensity(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    horizon: timedelta = timedelta(weeks=2),
) -> DataFrame:
    """Train a model to predict fund purchases within `horizon`, and test it on the following period.

    The test period ends on the batch date. To prevent leakage, the model uses no data loaded after the test period
    began. `bought` is the observed outcome.
    """

    def build_labelled_examples(day: date) -> DataFrame:
        plan = build_profile_plan(spark, source, day, settings)
        return materialize(
            label_buyers(
                plan.propensity_features,
                plan.fund_trades,
                BUY_CODES,
                day,
                day + horizon,
            )
        )

    train_df, test_df = map_concurrently(
        spark, build_labelled_examples, [as_of - 2 * horizon, as_of - horizon]
    )
    model_path = Warehouse(spark, settings.warehouse).path(
        f"models/purchase_propensity/{as_of}"
    )
    propensity.train_purchase_model(train_df).write().overwrite().save(model_path)
    return propensity.predict_purchases(PipelineModel.load(model_path), test_df).select(
        "uid", "probability", "bought"
    )


def learned_scorecard_weights(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    period: timedelta = FOUR_WEEKS,
    penalty: float = 0.01,
) -> DataFrame:
    """Recalibrate the new-fund scorecard by fitting a weight per factor on subscriptions in the past `period`."""
    train_df = materialize(
        build_profile_plan(spark, source, as_of - period, settings).scores_with_outcome(
            through=as_of
        )
    )
    return propensity.fit_scorecard_weights(
        train_df, list(NEW_FUND_CARD.factors), penalty
    )


def learned_fund_recommendations(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    holdout: timedelta = FOUR_WEEKS,
    count: int = 10,
) -> DataFrame:
    """Write fund recommendations from a collaborative filtering model trained on purchases up to `as_of - holdout`.

    In the result, `hit` indicates whether the customer purchased the fund during the holdout period.
    """
    train_plan = build_profile_plan(spark, source, as_of - holdout, settings)
    train_df = materialize(train_plan.latest_purchases.select("uid", "fund_code"))
    warehouse = Warehouse(spark, settings.warehouse)
    model_path = warehouse.path(f"models/purchase_factors/{train_plan.as_of}")
    PurchaseFactors.train(train_df).save(model_path)
    table = warehouse.table("learned_fund_recommendations")
    table.write_snapshot(
        PurchaseFactors.load(spark, model_path).recommend(train_df, count),
        train_plan.as_of,
    )
    purchases_df = build_profile_plan(
        spark, source, as_of, settings
    ).latest_purchases.selectExpr("uid", "fund_code", "true as hit")
    evaluation_df = table.read_snapshot(train_plan.as_of).join(
        purchases_df, ["uid", "fund_code"], "left"
    )
    return evaluation_df.selectExpr(
        "uid", "rank_no", "fund_code", "score", "coalesce(hit, false) as hit"
    )


def customer_cluster_assignment(
    spark: SparkSession,
    source: Source,
    as_of: date = BATCH_DATE,
    settings: Settings = DEFAULTS,
    period: timedelta = FOUR_WEEKS,
    count: int = 8,
) -> DataFrame:
    """Assign current customers to the clusters from one `period` ago, and include each customer's previous cluster.

    Reuses the clusters that `learned_customer_clusters` wrote for that date. If none exist, `count` clusters are
    fitted and written first.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    previous_date = as_of - period
    if previous_date not in warehouse.table("cluster_members").dates():
        _store_clusters(
            build_profile_plan(spark, source, previous_date, settings), warehouse, count
        )
    centroids_df, tag_index_df, members_df = (
        warehouse.table(f"cluster_{name}").read_snapshot(previous_date)
        for name in ("centres", "tag_index", "members")
    )
    entries_df = tag_entries(
        build_profile_plan(spark, source, as_of, settings).tag_affinity, tag_index_df
    )
    assignments_df = clusters.assign_clusters(
        interests.build_unit_vectors(entries_df), centroids_df
    )
    return assignments_df.join(
        members_df.selectExpr("uid", "cluster as previous_cluster"), "uid", "left"
    )
