"""Risk tolerance scores, based on a customer's declared risk grade and drawdown percentile among investors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions.numbers import percent, ratio
from folioscope.operators.ranking import rank_with_ties
from folioscope.operators.segments import IS_FUNDED_INDIVIDUAL

# Points for each declared risk grade, from conservative to aggressive.
GRADE_POINTS = {"C1": 0, "C2": 25, "C3": 50, "C4": 75, "C5": 100}
UNKNOWN_GRADE_POINTS = 50


def investor_drawdowns(drawdowns: DataFrame, segments: DataFrame) -> DataFrame:
    """Filter drawdowns to current stock or fund investors, the population used for percentile ranking."""
    investors = segments.filter("is_stock_user = 1 or is_fund_user = 1")
    return drawdowns.select("uid", "max_retracement").join(
        investors, "uid", "left_semi"
    )


def declared_risk_scores(master: DataFrame) -> DataFrame:
    """Derive `risk_score` from the declared grade, for active individuals who have ever had assets."""
    return master.filter(IS_FUNDED_INDIVIDUAL).select(
        "uid", _grade_points(F.col("risk_tolerance"))
    )


def legacy_risk_scores(master: DataFrame) -> DataFrame:
    """Derive `risk_score` from the legacy labels, normalizing the variant spellings of the lowest grade."""
    grade = F.expr("if(startswith(evaluate_value, 'C1'), 'C1', evaluate_value)")
    return master.filter("evaluate_value is not null").select(
        "uid", _grade_points(grade)
    )


def risk_tolerance(investors: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """Compute `score` as the mean of the drawdown percentile and `risk_score`; null for a customer without a grade."""
    ranked = rank_with_ties(investors, "max_retracement", "uid")
    return ranked.join(risk_scores, "uid", "left").selectExpr(
        "uid",
        "risk_score",
        f"{percent('rank', 'population', 2)} as max_retracement_score",
        f"{ratio('100 * rank + risk_score * population', '2 * population', 2)} as score",
    )


def _grade_points(grade: Column) -> Column:
    branches = [F.when(grade == name, points) for name, points in GRADE_POINTS.items()]
    return F.coalesce(*branches, F.lit(UNKNOWN_GRADE_POINTS)).alias("risk_score")
