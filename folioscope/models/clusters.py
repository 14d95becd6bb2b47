"""Customer segmentation by k-means clustering of L2-normalised interest vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folioscope.sources.workspace import materialize


def fit_clusters(
    vectors: DataFrame, num_clusters: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Fit k-means and return the customer assignments (`cluster`, `distance` to its centroid) and the centroids.

    A centroid is the mean of its members, stored as rows of `cluster`, tag `position` and non-zero `coordinate`.
    """
    points = _with_sparse_features(vectors)
    if points.isEmpty():
        assignments = points.withColumn("cluster", F.lit(0))
    else:
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=30, tol=0.005, predictionCol="cluster"
        )
        assignments = k_means.fit(points).transform(points)
    totals = (
        _explode_vectors(assignments)
        .groupBy("cluster", "position")
        .agg(F.expr("sum(weight) as total"))
    )
    sizes = assignments.groupBy("cluster").agg(F.expr("count(*) as size"))
    centroids = materialize(
        totals.join(sizes, "cluster").selectExpr(
            "cluster", "position", "total / size as coordinate"
        )
    )
    distances = _distances_to_centres(assignments, centroids, ["uid", "cluster"])
    return (
        distances.selectExpr("uid", "cluster", "distances[cluster] as distance"),
        centroids,
    )


def assign_clusters(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each customer to the nearest saved centroid. Vectors and centroids must use the same tag index."""
    nearest_sql = "array_min(transform(map_entries(distances), choice -> struct(choice.value, choice.key)))"
    assignments = _distances_to_centres(vectors, centroids, ["uid"]).withColumn(
        "nearest", F.expr(nearest_sql)
    )
    return assignments.selectExpr(
        "uid", "nearest.key as cluster", "nearest.value as distance"
    )


def _distances_to_centres(
    vectors: DataFrame, centroids: DataFrame, keys: list[str]
) -> DataFrame:
    """Build a map of cluster to Euclidean distance for each unit vector. Collects one value per cluster to the driver."""
    squared_norms = (
        centroids.groupBy("cluster")
        .agg(F.expr("sum(coordinate * coordinate)"))
        .collect()
    )
    map_entries = []
    for cluster, squared_norm in squared_norms:
        dot_product = f"sum(if(centre = {cluster}, weight * coordinate, 0))"
        map_entries.append(
            f"{cluster}, sqrt(greatest(0, 1 - 2 * {dot_product} + {squared_norm}d))"
        )
    return (
        _explode_vectors(vectors)
        .join(centroids.withColumnRenamed("cluster", "centre"), "position", "left")
        .groupBy(*keys)
        .agg(
            F.expr(
                f"cast(map({', '.join(map_entries)}) as map<int, double>) as distances"
            )
        )
    )


def _explode_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "*", "inline(arrays_zip(positions, weights)) as (position, weight)"
    )


def _with_sparse_features(vectors: DataFrame) -> DataFrame:
    """Add `features`. Spark SQL has no sparse vector constructor, so write the struct and read it back as `VectorUDT`."""
    materialized = materialize(vectors)
    num_features = materialized.selectExpr(
        "coalesce(max(array_max(positions)), 1)"
    ).first()[0]
    indices_sql = "transform(positions, at -> at - 1)"
    vector_sql = f"struct(0y as type, {num_features} as size, {indices_sql} as indices, weights as values)"
    schema = StructType(list(materialized.schema)).add("features", VectorUDT())
    return materialize(
        materialized.selectExpr("*", f"{vector_sql} as features"), schema
    )
