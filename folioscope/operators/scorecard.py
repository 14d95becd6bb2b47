"""Additive scorecards with bands and points defined in a configuration table.

The bands compile to one CASE expression per factor, so scoring is a projection with no join or shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from folioscope.functions.text import text_literal
from folioscope.operators.ranking import top_n_per_group

# Scorecards are maintained by hand, so more bands than this in one scorecard indicates invalid configuration.
MAX_BANDS = 10_000

_COMPARISONS = (">=", ">", "=")


@dataclass(frozen=True)
class FactorInput:
    """A factor's optional feature column, and an optional flag column that must be true for it to earn points."""

    value: str | None
    flag: str | None = None


@dataclass(frozen=True)
class Scorecard:
    """A scorecard definition: its name in the bands table and the input for each factor."""

    name: str
    factors: Mapping[str, FactorInput]

    def variant(
        self, name: str, without: tuple[str, ...] = (), **overrides: FactorInput
    ) -> "Scorecard":
        factors = {**self.factors, **overrides}
        return Scorecard(
            name,
            {
                factor: source
                for factor, source in factors.items()
                if factor not in without
            },
        )


NEW_FUND_CARD = Scorecard(
    "new",
    {
        "eduscore": FactorInput("education_level"),
        "pfscore": FactorInput("profession"),
        "tagescore": FactorInput("tradeday"),
        "risks": FactorInput("risk_tolerance"),
        "hfscore": FactorInput("times_120", "has_purchases"),
        "amts": FactorInput("sumamt_120", "has_purchases"),
        "nfs": FactorInput("subscription_times", "has_subscriptions"),
        "rds": FactorInput(None, "has_redemption"),
        "ps": FactorInput("stock_position", "has_exposure"),
        "assets": FactorInput("net_asset", "has_assets"),
        "bnks": FactorInput("bnk_in", "has_inflow"),
        "rs": FactorInput("profit_ratio", "has_return"),
        "fs": FactorInput("max_retracement", "has_drawdown"),
        "hs": FactorInput("holdday_avg", "has_cycle"),
        "vts": FactorInput("vtimes", "has_clicks"),
    },
)
EXISTING_FUND_CARD = NEW_FUND_CARD.variant(
    "existing",
    hfscore=FactorInput("times_122", "has_purchases"),
    amts=FactorInput("sumamt_122", "has_purchases"),
)
LEGACY_NEW_FUND_CARD = NEW_FUND_CARD.variant(
    "new_legacy",
    without=("nfs", "amts", "vts"),
    risks=FactorInput("evaluate_value", "has_label"),
    hfscore=FactorInput("held_equity_fund", "has_typed_funds"),
)
LEGACY_EXISTING_FUND_CARD = EXISTING_FUND_CARD.variant(
    "existing_legacy",
    without=("amts", "vts"),
    risks=FactorInput("evaluate_value", "has_label"),
)


def apply_scorecard(
    features: DataFrame, score_bands: DataFrame, scorecard: Scorecard
) -> DataFrame:
    """Compute the points for each factor and their exact sum, `score`.

    A factor takes the points of its matching band with the lowest `band_id`. It is null, and counts as 0, when its
    input is missing or no band matches. A null value matches only an `else` band.
    """
    bands = _read_bands(score_bands, scorecard.name)
    text_features = {
        name for name, data_type in features.dtypes if data_type == "string"
    }
    points_exprs = [
        f"{_build_points_sql(source, bands[factor], source.value in text_features)} as {factor}"
        for factor, source in scorecard.factors.items()
    ]
    total_sql = " + ".join(f"coalesce({factor}, 0.00)" for factor in scorecard.factors)
    scored = features.selectExpr("uid", *points_exprs)
    return scored.selectExpr(
        "uid", f"cast({total_sql} as decimal(12,2)) as score", *scorecard.factors
    )


def score_reasons(
    scores: DataFrame, scorecard: Scorecard, threshold: Decimal, n: int
) -> DataFrame:
    """Return the top `n` factors by lift over the population mean, for each customer at or above the threshold.

    `scores` is read twice, so it should be materialized. Lifts are compared exactly; ties are broken by factor name.
    """
    points = scores.unpivot(
        ["uid", "score"], list(scorecard.factors), "factor", "points"
    )
    totals = points.groupBy("factor").agg(
        F.expr("sum(points) as total"), F.expr("count(*) as audience")
    )
    # `totals` has one row per factor, so it is safe to broadcast.
    above_mean = (
        points.filter(F.col("score") >= threshold)
        .join(F.broadcast(totals), "factor")
        .withColumn("excess", F.expr("points * audience - total"))
        .filter("excess > 0")
    )
    top_factors = top_n_per_group(above_mean, ["uid"], [F.desc("excess"), "factor"], n)
    return top_factors.selectExpr(
        "uid", "rank_no", "factor", "points", "double(excess) / audience as lift"
    )


def _read_bands(score_bands: DataFrame, scorecard_name: str) -> dict[str, list[Row]]:
    """Collect a scorecard's bands, grouped by factor, in evaluation order."""
    bands = score_bands.filter(F.col("card") == scorecard_name).take(MAX_BANDS + 1)
    if len(bands) > MAX_BANDS:
        raise ValueError(
            f"scorecard {scorecard_name!r} has more than {MAX_BANDS} bands"
        )
    by_factor = defaultdict(list)
    for band in sorted(bands, key=lambda band: band.band_id):
        by_factor[band.factor].append(band)
    return by_factor


def _build_points_sql(source: FactorInput, bands: list[Row], is_text: bool) -> str:
    branches = [f"when not {source.flag or 'true'} then null"]
    for band in bands:
        if band.op == "else":
            branches.append(f"else {band.points}")
            break
        if is_text and band.op == "is" and band.text_value is not None:
            branches.append(
                f"when {source.value} = {text_literal(band.text_value)} then {band.points}"
            )
        elif (
            source.value
            and not is_text
            and band.op in _COMPARISONS
            and band.num_value is not None
        ):
            branches.append(
                f"when {source.value} {band.op} {band.num_value} then {band.points}"
            )
    return f"cast(case {' '.join(branches)} end as decimal(6,2))"
