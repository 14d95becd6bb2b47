"""Test the machine learning jobs against exact solutions and held-out outcomes."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from folioscope.config import Settings
from folioscope.jobs import learning, sql
from folioscope.models import clusters, interests, lookalikes, propensity
from folioscope.models.recommender import PurchaseFactors
from folioscope.operators.scorecard import NEW_FUND_CARD
from folioscope.plans.profiling import ProfilePlan
from folioscope.sources.inputs import FileInputs
from folioscope.sources.warehouse import Warehouse
from tests.support import AS_OF, days_ago, rows, run_sql, make_table


def row_normalised_matrix(entries: pd.DataFrame) -> pd.DataFrame:
    positive_entries = entries.astype({"entry": float}).query("entry > 0")
    matrix = positive_entries.pivot_table(
        "entry", "uid", "position", aggfunc="sum", fill_value=0
    )
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


@pytest.fixture(scope="module")
def vectors(dirty_tables):
    return row_normalised_matrix(
        run_sql(dirty_tables, sql.build_statement("tag_entries")).to_pandas()
    )


def assert_good_neighbours(neighbours: pd.DataFrame, vectors: pd.DataFrame):
    cosine_matrix = vectors.to_numpy() @ vectors.to_numpy().T
    np.fill_diagonal(cosine_matrix, 0)
    exact_similarities = cosine_matrix[
        vectors.index.get_indexer(neighbours.uid),
        vectors.index.get_indexer(neighbours.neighbour),
    ]
    assert (
        np.allclose(neighbours.similarity, exact_similarities, atol=1e-12)
        and (exact_similarities > 0).all()
    )
    assert not neighbours.duplicated(["uid", "neighbour"]).any()
    assert neighbours.similarity.sum() >= 0.9 * np.sort(cosine_matrix)[:, -5:].sum()
    neighbours_by_uid = neighbours.sort_values("rank_no").groupby("uid")
    assert (neighbours_by_uid.cumcount() + 1).eq(
        neighbours.rank_no
    ).all() and neighbours.rank_no.max() == 5
    assert neighbours_by_uid.similarity.is_monotonic_decreasing.all()


def test_lookalikes(spark, dirty_tables, vectors):
    assert_good_neighbours(
        learning.approx_lookalike_customers(spark, dirty_tables).toPandas(), vectors
    )


def test_lookalikes_with_many_blocks_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    entries = [(f"copy {i}", position, 1) for i in range(500) for position in (1, 2)]
    entries += [
        (f"c{rng.integers(1000)}", int(rng.integers(25)), int(rng.integers(-1, 9)))
        for _ in range(3000)
    ]
    entries += [("loner", 99, 1), ("indifferent", 1, 0)]
    entries_df = make_table(
        spark, "uid string, position int, score decimal(10,2)", entries
    )
    neighbours = lookalikes.find_lookalike_customers(
        interests.build_unit_vectors(entries_df), 5, block_size=50
    ).toPandas()
    assert_good_neighbours(
        neighbours,
        row_normalised_matrix(
            pd.DataFrame(entries, columns=["uid", "position", "entry"])
        ),
    )


def test_cluster_quality_and_assignment_from_saved_centroids(
    spark, dirty_tables, vectors, tmp_path
):
    result_df = learning.learned_customer_clusters(
        spark, dirty_tables, AS_OF, Settings(warehouse=str(tmp_path))
    )
    members = result_df.toPandas().set_index("uid").sort_index()
    assert members.index.equals(vectors.index) and set(members.cluster) == set(range(8))
    centroids = vectors.groupby(members.cluster).mean().to_numpy()
    distances = np.linalg.norm(vectors.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        members.distance, distances[np.arange(len(members)), members.cluster], atol=1e-6
    )
    assert np.mean(distances.argmin(axis=1) == members.cluster) >= 0.95
    assert (members.distance**2).sum() <= 0.9 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()

    unit_vectors_df = interests.build_unit_vectors(
        ProfilePlan(FileInputs(spark, dirty_tables), AS_OF).tag_entries
    )
    saved_centroids_df = (
        Warehouse(spark, tmp_path).table("cluster_centres").read_snapshot(AS_OF)
    )
    assignments = (
        clusters.assign_clusters(unit_vectors_df, saved_centroids_df)
        .toPandas()
        .set_index("uid")
        .sort_index()
    )
    assert (assignments.cluster == distances.argmin(axis=1)).all()


def test_cluster_assignment_uses_saved_centroids_and_tag_index(
    spark, dirty_tables, tmp_path
):
    settings = Settings(warehouse=str(tmp_path))
    training_date = days_ago(28)
    members = learning.learned_customer_clusters(
        spark, dirty_tables, training_date, settings, count=3
    ).toPandas()
    assignments = learning.customer_cluster_assignment(
        spark, dirty_tables, AS_OF, settings
    ).toPandas()
    assignments = assignments.set_index("uid").sort_index()

    def query_as_of(name, as_of):
        return run_sql(dirty_tables, sql.build_statement(name, as_of)).to_pandas()

    training_vectors = row_normalised_matrix(query_as_of("tag_entries", training_date))
    centroids = training_vectors.groupby(members.set_index("uid").cluster).mean()
    entries_by_tag = (
        query_as_of("tag_entries", AS_OF)
        .merge(query_as_of("tag_index", AS_OF))
        .drop(columns="position")
    )
    current_vectors, centroids = row_normalised_matrix(
        entries_by_tag.merge(query_as_of("tag_index", training_date))
    ).align(centroids, axis=1, fill_value=0)
    distances = np.linalg.norm(
        current_vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        assignments.index.equals(current_vectors.index)
        and (assignments.cluster == distances.argmin(axis=1)).all()
    )
    assert np.allclose(assignments.distance, distances.min(axis=1), atol=1e-6)
    previous_clusters = members.set_index("uid").cluster.reindex(assignments.index)
    assert previous_clusters.isna().any() and np.array_equal(
        assignments.previous_cluster, previous_clusters, equal_nan=True
    )


def test_fewer_distinct_vectors_than_clusters(spark):
    entries_df = make_table(
        spark,
        "uid string, position int, score decimal(10,2)",
        [("a", 1, 1), ("b", 1, 7), ("c", 2, 1)],
    )
    members_df, _ = clusters.fit_clusters(interests.build_unit_vectors(entries_df), 8)
    a, b, c = rows(members_df)
    assert a[1:] == b[1:] != c[1:] and a[2] == c[2] == 0


def test_purchase_model_ranks_holdout_buyers_higher(spark, dirty_tables):
    predictions = learning.learned_purchase_propensity(spark, dirty_tables).toPandas()
    audience = set(
        run_sql(dirty_tables, sql.build_statement("eligible_audience", days_ago(14)))[
            "uid"
        ].to_pylist()
    )
    purchases = run_sql(dirty_tables, sql.build_statement("buys")).to_pandas()
    holdout_purchases = purchases[
        (purchases.app_amt > 10)
        & purchases.occur_date.between(days_ago(13), AS_OF)
        & (purchases.etl_dt <= AS_OF)
    ]
    assert sorted(predictions.uid) == sorted(audience)
    assert set(predictions.uid[predictions.bought]) == audience & set(
        holdout_purchases.uid
    )
    assert predictions.probability.between(0, 1).all()
    buyer_probs, non_buyer_probs = (
        predictions.probability[predictions.bought == label].to_numpy()
        for label in (True, False)
    )
    assert np.mean(buyer_probs[:, None] > non_buyer_probs) >= 0.6


@pytest.mark.parametrize("outcome", [True, False])
def test_single_class_labels_produce_constant_model_and_no_weights(
    spark, tmp_path, outcome
):
    training_df = make_table(
        spark,
        "uid string, vtimes int, bought boolean",
        [("a", 1, outcome), ("b", None, outcome)],
    )
    propensity.train_purchase_model(training_df).save(str(tmp_path / "model"))
    predictions_df = propensity.predict_purchases(
        PipelineModel.load(str(tmp_path / "model")), training_df
    )
    assert rows(predictions_df, "probability") == [(float(outcome),)] * 2
    assert propensity.fit_scorecard_weights(training_df, ["vtimes"], 0.01).isEmpty()


def test_recommendations_outperform_popularity_baseline(spark, test_data):
    tables = str(test_data / "sf0.1")
    training_purchases, current_purchases = (
        run_sql(tables, sql.build_statement("latest_purchases", as_of)).to_pandas()
        for as_of in (days_ago(28), AS_OF)
    )
    training_pairs, purchased_pairs = (
        set(zip(purchases.uid, purchases.fund_code, strict=True))
        for purchases in (training_purchases, current_purchases)
    )
    result = (
        learning.learned_fund_recommendations(spark, tables)
        .toPandas()
        .sort_values("rank_no")
    )
    recommended_pairs = list(zip(result.uid, result.fund_code, strict=True))
    assert (
        len(set(recommended_pairs))
        == len(recommended_pairs)
        == 10 * training_purchases.uid.nunique()
    )
    assert training_pairs.isdisjoint(recommended_pairs) and set(
        result.fund_code
    ) <= set(training_purchases.fund_code)
    assert result.hit.tolist() == [
        pair in purchased_pairs for pair in recommended_pairs
    ]
    assert (
        np.isfinite(result.score).all()
        and result.groupby("uid").score.is_monotonic_decreasing.all()
    )
    popular_funds = training_purchases.fund_code.value_counts().index
    baseline = [
        [(uid, fund) for fund in popular_funds if (uid, fund) not in training_pairs][
            :10
        ]
        for uid in set(training_purchases.uid)
    ]
    assert result.hit.sum() > 1.5 * sum(
        pair in purchased_pairs for pairs in baseline for pair in pairs
    )


def test_factors_converge_to_exact_svd(spark):
    rng = np.random.default_rng(1)
    same_group_mask = np.arange(90)[:, None] % 3 == np.arange(12) % 3
    purchases = rng.random((90, 12)) < np.where(same_group_mask, 0.8, 0.03)
    normalised = purchases / np.sqrt(
        purchases.sum(axis=1, keepdims=True) * purchases.sum(axis=0)
    )
    factors = (
        np.linalg.svd(normalised)[2][:3].T / np.sqrt(purchases.sum(axis=0))[:, None]
    )
    exact_scores = (
        purchases
        / purchases.sum(axis=1, keepdims=True)
        @ factors
        @ factors.T
        * purchases.sum(axis=0)
    )
    purchases_df = make_table(
        spark,
        "uid string, fund_code string",
        [tuple(map(str, pair)) for pair in np.argwhere(purchases)],
    )
    recommendations = rows(
        PurchaseFactors.train(purchases_df, rank=3).recommend(purchases_df, 2),
        "uid",
        "fund_code",
        "score",
    )
    assert len(recommendations) == 180
    assert all(
        score == pytest.approx(exact_scores[int(uid), int(fund)], abs=1e-3)
        for uid, fund, score in recommendations
    )


def test_multi_pass_recommendations_match_single_pass(spark):
    baskets = {"a": "AB", "b": "ABC", "c": "DE", "d": "CD", "has all": "ABCDE"}
    purchases_df = make_table(
        spark,
        "uid string, fund_code string",
        [(uid, fund) for uid in baskets for fund in baskets[uid]],
    )
    model = PurchaseFactors.train(purchases_df, iterations=3)
    single_pass, multi_pass = (
        rows(
            model.recommend(purchases_df, 10, batch_size), "uid", "rank_no", "fund_code"
        )
        for batch_size in (9, 2)
    )
    assert single_pass == multi_pass
    unpurchased_pairs = [
        (uid, fund) for uid in baskets for fund in "ABCDE" if fund not in baskets[uid]
    ]
    assert sorted((uid, fund) for uid, _, fund in single_pass) == unpurchased_pairs
