"""Propagate interest from seed customers to customers who hold the same instruments.

Propagation runs on the bipartite customer-instrument graph and never builds customer pairs, so each iteration is
linear in the number of edges even when a third of all customers hold the same fund.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.combine import BROADCAST_LIMIT_BYTES, fits_broadcast
from folioscope.sources.workspace import materialize

_INSTRUMENT_KEYS = ["species_type", "code"]


def propagate_interest(
    edges: DataFrame,
    seeds: DataFrame,
    num_iterations: int,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return the propagated `score` and an `is_seed` flag for each customer in `edges`.

    Seeds start at 1 and all other customers at 0. Each iteration sets every instrument to the mean score of its
    customers, then sets every customer to half their initial score plus half the mean score of their instruments.

    The only state between iterations is one score per instrument. If that table is small enough to broadcast, the
    edges stay partitioned by customer and are not shuffled again.
    """
    if num_iterations < 1:
        raise ValueError("spreading takes at least one step")
    seeded_edges = edges.select("uid", *_INSTRUMENT_KEYS).join(
        seeds.selectExpr("uid", "1.0d as start"), "uid", "left"
    )
    graph = (
        materialize(seeded_edges.fillna({"start": 0.0}))
        .repartition("uid")
        .sortWithinPartitions("uid")
    )
    graph.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        instrument_scores = materialize(
            graph.groupBy(*_INSTRUMENT_KEYS).agg(F.expr("avg(start) as interest"))
        )
        maybe_broadcast = (
            F.broadcast
            if fits_broadcast(instrument_scores, broadcast_limit)
            else lambda df: df
        )
        for _ in range(num_iterations - 1):
            instrument_scores = materialize(
                graph.join(maybe_broadcast(instrument_scores), _INSTRUMENT_KEYS)
                .withColumn(
                    "score",
                    F.expr("(start + avg(interest) over (partition by uid)) / 2"),
                )
                .groupBy(*_INSTRUMENT_KEYS)
                .agg(F.expr("avg(score) as interest"))
            )
        return materialize(
            graph.join(maybe_broadcast(instrument_scores), _INSTRUMENT_KEYS)
            .groupBy("uid")
            .agg(
                F.expr("max(start) = 1 as is_seed"),
                F.expr("(max(start) + avg(interest)) / 2 as score"),
            )
        )
    finally:
        graph.unpersist()
