"""Logistic regression models of purchase propensity.

Training examples have a boolean label column `bought`. They are scanned several times, so materialize them first.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.features import TRADE_FLAGS
from folioscope.sources.workspace import local_table

# Counts, amounts and percentages are all long-tailed, so they get a signed log transform.
_NUMERIC_FEATURES = (
    "tradeday",
    "times_120",
    "sumamt_120",
    "times_122",
    "sumamt_122",
    "subscription_times",
    "stock_position",
    "net_asset",
    "bnk_in",
    "profit_ratio",
    "max_retracement",
    "holdday_avg",
    "vtimes",
)
_FLAG_FEATURES = (
    *TRADE_FLAGS,
    "has_exposure",
    "has_assets",
    "has_inflow",
    "has_return",
    "has_cycle",
    "has_clicks",
)
_CATEGORIES = ("education_level", "profession", "risk_tolerance")


def train_purchase_model(examples: DataFrame, l2_penalty: float = 0.1) -> PipelineModel:
    """Fit a pipeline that predicts purchase probability. It predicts a constant unless both classes are present."""
    training = examples.drop("uid").withColumn("label", F.expr("double(bought)"))
    purchase_rate = _purchase_rate(training)
    if purchase_rate in (0, 1):
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"select *, double({purchase_rate}) as probability from __THIS__"
                )
            ]
        )
    log_features = {
        f"{name}_log": f"coalesce(signum({name}) * log1p(abs({name})), 0)"
        for name in _NUMERIC_FEATURES
    }
    projection = ", ".join(
        f"{expression} as {name}" for name, expression in log_features.items()
    )
    stages = [
        SQLTransformer(statement=f"select *, {projection} from __THIS__"),
        FeatureHasher(
            inputCols=list(_CATEGORIES), outputCol="categories", numFeatures=512
        ),
        VectorAssembler(
            inputCols=[*log_features, *_FLAG_FEATURES, "categories"],
            outputCol="features",
        ),
        LogisticRegression(
            regParam=l2_penalty, maxIter=30, tol=1e-4, probabilityCol="outcome_odds"
        ),
    ]
    return Pipeline(stages=stages).fit(training)


def predict_purchases(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add each customer's predicted purchase `probability`."""
    scored = model.transform(features)
    if "outcome_odds" in scored.columns:
        scored = scored.withColumn("probability", vector_to_array("outcome_odds")[1])
    return scored.select(*features.columns, "probability")


def fit_scorecard_weights(
    examples: DataFrame, factors: Sequence[str], l2_penalty: float
) -> DataFrame:
    """Fit per-factor weights and an `intercept` that convert scorecard points to purchase log-odds.

    Minimises the mean logistic loss plus `l2_penalty` times the sum of squared weights. Points are not standardised,
    so the weights apply directly to the scorecard. Returns no rows unless both classes are present.
    """
    point_exprs = (f"coalesce(double({name}), 0) as {name}" for name in factors)
    training = examples.selectExpr("double(bought) as label", *point_exprs)
    weights = []
    if _purchase_rate(training) not in (0, 1):
        # Double the penalty because Spark's L2 term is half the sum of squares.
        regression = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, maxIter=500, tol=1e-8
        )
        model = regression.fit(
            VectorAssembler(inputCols=list(factors), outputCol="features").transform(
                training
            )
        )
        weights = [
            *zip(factors, model.coefficients.toArray().tolist(), strict=True),
            ("intercept", model.intercept),
        ]
    return local_table(examples.sparkSession, weights, "factor string, weight double")


def _purchase_rate(training: DataFrame) -> float:
    return training.selectExpr("coalesce(avg(label), 0)").first()[0]
