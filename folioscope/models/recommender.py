"""Fund recommendations from a truncated SVD of the degree-normalised purchase matrix (Shen et al., 2021).

Factors are computed by subspace iteration. Each step averages over each customer's funds, then over each fund's
buyers. The second average uses map-side aggregation, so even a fund bought by a third of all customers causes no skew.
Alternating least squares (ALS) would shuffle all of that fund's buyers to a single task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.operators.personal import merge_top_k, top_k_unpurchased_funds
from folioscope.operators.ranking import add_row_numbers
from folioscope.sources.workspace import materialize

# Averaging makes all factors converge to the same direction, but double precision keeps them distinct for a few steps.
_STEPS_PER_ORTHONORMALISATION = 3

# Number of funds whose factors are broadcast per pass; about 30 MB at the default rank.
_FUNDS_PER_PASS = 250_000


@dataclass(frozen=True)
class PurchaseFactors:
    """Latent factors: one row per `fund_code`, with `fund_no` (row number by code), `buyers` and `factor_<n>` columns."""

    funds: DataFrame

    @classmethod
    def train(
        cls, purchases: DataFrame, rank: int = 12, iterations: int = 6
    ) -> "PurchaseFactors":
        """Train on a materialized table of distinct (`uid`, `fund_code`) pairs."""
        factor_cols = [f"factor_{i}" for i in range(rank)]
        init_exprs = (
            f"hash(fund_code, '{name}') / 1e9 as {name}" for name in factor_cols
        )
        funds = materialize(
            purchases.select("fund_code")
            .distinct()
            .selectExpr("fund_code", *init_exprs)
        )
        by_customer = purchases.repartition("uid").sortWithinPartitions("uid").persist()
        try:
            for steps_left in reversed(range(iterations)):
                funds = materialize(
                    by_customer.join(funds, "fund_code")
                    .selectExpr(
                        "fund_code",
                        *(
                            f"avg({name}) over (partition by uid) as {name}"
                            for name in factor_cols
                        ),
                    )
                    .groupBy("fund_code")
                    .agg(
                        F.expr("count(*) as buyers"),
                        *(F.expr(f"avg({name}) as {name}") for name in factor_cols),
                    )
                )
                if steps_left % _STEPS_PER_ORTHONORMALISATION == 0:
                    funds = _orthonormalise(funds, factor_cols)
        finally:
            by_customer.unpersist()
        return cls(add_row_numbers(funds, ["fund_code"], "fund_no"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PurchaseFactors":
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.funds.write.mode("overwrite").parquet(path)

    def recommend(
        self, purchases: DataFrame, k: int, funds_per_pass: int = _FUNDS_PER_PASS
    ) -> DataFrame:
        """Return the top `k` unpurchased funds for each customer in `purchases` who bought a known fund.

        Customers need not be in the training data. If there are too many funds to broadcast at once, they are scored
        in batches and the top results are merged.
        """
        factor_cols = [
            name for name in self.funds.columns if name.startswith("factor_")
        ]
        mean_factors = F.array(*map(F.avg, factor_cols)).alias("factors")
        customers = (
            purchases.join(self.funds, "fund_code").groupBy("uid").agg(mean_factors)
        )
        weighted_factors = F.array(
            *(F.expr(f"buyers * {name}") for name in factor_cols)
        ).alias("factors")
        batch_results = []
        for start in range(1, max(self.funds.count(), 1) + 1, funds_per_pass):
            batch = self.funds.filter(
                F.col("fund_no").between(start, start + funds_per_pass - 1)
            )
            table = (
                batch.select("fund_code", weighted_factors)
                .toArrow()
                .sort_by("fund_code")
            )
            codes = table["fund_code"].combine_chunks()
            factors = _as_matrix(table["factors"].combine_chunks())
            batch_results.append(
                top_k_unpurchased_funds(
                    customers, purchases, codes, factors, _predict, k
                )
            )
        return merge_top_k(batch_results, k)


def _orthonormalise(funds: DataFrame, factor_cols: list[str]) -> DataFrame:
    """Orthonormalise the factors, weighted by buyer count. Only their Gram matrix is collected to the driver."""
    by_factor = funds.selectExpr(
        "*", f"posexplode(array({', '.join(factor_cols)})) as (number, value)"
    ).groupBy("number")
    gram = np.zeros((len(factor_cols), len(factor_cols)))
    for i, *products in by_factor.agg(
        *(F.expr(f"sum(buyers * value * {name})") for name in factor_cols)
    ).collect():
        gram[i] = products
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    # With fewer independent funds than factors, the extra components are numerical noise and are set to zero.
    whitening = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf)
    )
    factor_exprs = (
        " + ".join(
            f"{weight}d * {source}"
            for weight, source in zip(weights, factor_cols, strict=True)
        )
        + f" as {name}"
        for name, weights in zip(factor_cols, whitening.T.tolist(), strict=True)
    )
    return funds.selectExpr("fund_code", "buyers", *factor_exprs)


def _as_matrix(factors: pa.ListArray) -> np.ndarray:
    return factors.flatten().to_numpy().reshape(max(len(factors), 1), -1)


def _predict(customers: pa.RecordBatch, fund_factors: np.ndarray) -> np.ndarray:
    """Score each customer-fund pair, rounding to 9 decimal places so that summation order cannot affect ties."""
    return (_as_matrix(customers["factors"]) @ fund_factors.T).round(9)
