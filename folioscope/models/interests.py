"""L2-normalised vectors of customers' tag interests, used for both clustering and similarity search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_unit_vectors(tag_entries: DataFrame) -> DataFrame:
    """Aggregate each customer's positive scores into ascending `positions` and their L2-normalised `weights`."""
    tag_weights = (
        tag_entries.filter("score > 0")
        .groupBy("uid", "position")
        .agg(F.expr("double(sum(score)) as weight"))
    )
    return (
        tag_weights.groupBy("uid")
        .agg(F.expr("sort_array(collect_list(struct(position, weight))) as entries"))
        .selectExpr(
            "uid",
            "entries.position as positions",
            """aggregate(
                entries.weight, 0d, (total, weight) -> total + weight * weight,
                total -> transform(entries.weight, weight -> weight / sqrt(total))
            ) as weights""",
        )
    )
