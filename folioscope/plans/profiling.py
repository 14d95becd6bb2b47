"""Build all profiling results for one batch date from the raw tables."""

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.config import DEFAULTS, SUBSCRIPTION_CODE, Settings
from folioscope.functions.dates import period_bounds
from folioscope.operators import (
    activity,
    affinity,
    exposure,
    features,
    fund_types,
    holdings,
    monitoring,
    profile,
    purchases,
    returns,
    risk,
    scorecard,
    segments,
    suitability,
    vectors,
)
from folioscope.plans.threads import map_concurrently
from folioscope.sources import cleaning
from folioscope.sources.inputs import Inputs
from folioscope.sources.scans import scan_window, snapshot_at
from folioscope.sources.workspace import materialize

# Results to materialize before building the customer profile: those it reads twice, plus two independent ones that
# can be computed concurrently.
PROFILE_DEPENDENCIES = (
    "performance",
    "customer_master",
    "customer_segments",
    "current_exposure",
    "holding_cycle",
    "tag_vectors",
    "fund_type_index",
)


class ProfilePlan:
    """Profiling results for one batch date, exposed as attributes. Each is built lazily along with its dependencies.

    `stored` maps attribute names to precomputed results, which are read instead of recomputed.
    """

    def __init__(
        self,
        inputs: Inputs,
        as_of: date,
        settings: Settings = DEFAULTS,
        stored: Mapping[str, DataFrame] | None = None,
    ):
        self.inputs = inputs
        self.as_of = as_of
        self.settings = settings
        self._stored: set[str] = set()
        for name, df in (stored or {}).items():
            self._use_stored(name, df)

    def share(self, *names: str) -> None:
        """Materialize the named results concurrently so that downstream consumers do not each rescan the facts."""
        pending = [name for name in names if name not in self._stored]
        dfs = map_concurrently(
            self.inputs.spark, lambda name: materialize(getattr(self, name)), pending
        )
        for name, df in zip(pending, dfs, strict=True):
            self._use_stored(name, df)

    def _use_stored(self, name: str, df: DataFrame) -> None:
        if not isinstance(getattr(type(self), name, None), cached_property):
            raise ValueError(f"unknown result {name!r}")
        setattr(self, name, df)
        self._stored.add(name)

    # Cleaned inputs

    @cached_property
    def assets(self) -> DataFrame:
        return cleaning.clean_facts(self.inputs.read("account_assets"))

    @cached_property
    def pnl(self) -> DataFrame:
        return cleaning.clean_pnl(self.inputs.read("security_pnl"))

    @cached_property
    def stock_holdings(self) -> DataFrame:
        return cleaning.clean_facts(self.inputs.read("stock_holdings"))

    @cached_property
    def fund_holdings(self) -> DataFrame:
        return cleaning.clean_fund_facts(
            self.inputs.read("fund_holdings"), self.settings.excluded_funds
        )

    @cached_property
    def fund_trades(self) -> DataFrame:
        return cleaning.clean_fund_facts(
            self.inputs.read("fund_trades"), self.settings.excluded_funds
        )

    @cached_property
    def transfers(self) -> DataFrame:
        return cleaning.clean_transfers(self.inputs.read("bank_transfers"))

    @cached_property
    def clicks(self) -> DataFrame:
        return cleaning.clean_facts(self.inputs.read("app_clicks"))

    @cached_property
    def deliveries(self) -> DataFrame:
        return cleaning.clean_facts(self.inputs.read("campaign_deliveries"))

    @cached_property
    def responses(self) -> DataFrame:
        return cleaning.clean_facts(self.inputs.read("campaign_responses"))

    @cached_property
    def index_returns(self) -> DataFrame:
        return cleaning.clean_text(self.inputs.read("index_returns"))

    @cached_property
    def tags(self) -> DataFrame:
        snapshot_df = snapshot_at(
            self.inputs.read("instrument_tags"),
            self.settings.tag_snapshot or self.as_of,
        )
        return cleaning.clean_text(snapshot_df)

    @cached_property
    def customer_master(self) -> DataFrame:
        return segments.customer_master(self.inputs.read("customer_info"))

    # Returns, exposure and holding periods

    @cached_property
    def daily_pnl(self) -> DataFrame:
        return returns.daily_pnl(scan_window(self.pnl, self.as_of, dates=["etl_dt"]))

    @cached_property
    def pnl_days(self) -> DataFrame:
        """P&L per day, read from `daily_pnl` only if it is stored; deriving that table first would add a shuffle."""
        pnl_df = (
            returns.as_pnl_rows(self.daily_pnl)
            if "daily_pnl" in self._stored
            else self.pnl
        )
        return returns.pnl_days(pnl_df, self.as_of)

    @cached_property
    def performance(self) -> DataFrame:
        """Period return and maximum drawdown, joined if both are stored and otherwise computed in one pass."""
        if {"period_return", "max_drawdown"} <= self._stored:
            return self.period_return.join(self.max_drawdown, "uid").select(
                "uid", "profit_ratio", "max_retracement"
            )
        return returns.performance(self.pnl_days)

    @cached_property
    def period_return(self) -> DataFrame:
        return returns.period_return(self.performance, self.as_of)

    @cached_property
    def max_drawdown(self) -> DataFrame:
        return returns.max_drawdown(self.performance, self.as_of)

    @cached_property
    def trading_weeks(self) -> DataFrame:
        return exposure.trading_weeks(self.index_returns)

    @cached_property
    def daily_exposure(self) -> DataFrame:
        return exposure.daily_exposure(self.assets, self.as_of)

    @cached_property
    def weekly_exposure(self) -> DataFrame:
        return exposure.weekly_exposure(self.daily_exposure, self.trading_weeks)

    @cached_property
    def current_exposure(self) -> DataFrame:
        """Weekly exposure for the week containing the batch date. Only that week is scanned."""
        week_start, week_end = period_bounds(self.as_of, "week")
        if "weekly_exposure" in self._stored:
            return self.weekly_exposure.filter(
                F.col("end_time").between(week_start, week_end)
            )
        return exposure.weekly_exposure(
            self.daily_exposure.filter(F.col("occur_date") >= week_start),
            self.trading_weeks,
        )

    @cached_property
    def holding_spells(self) -> DataFrame:
        return holdings.holding_spells(self.stock_holdings, self.as_of)

    @cached_property
    def holding_cycle(self) -> DataFrame:
        return holdings.holding_cycle(self.holding_spells, self.as_of)

    # Segments and risk

    @cached_property
    def stock_activity(self) -> DataFrame:
        return segments.stock_activity(self.stock_holdings, self.as_of)

    @cached_property
    def customer_segments(self) -> DataFrame:
        fund_users_df = segments.fund_users_by_holding(self.fund_holdings, self.as_of)
        return segments.customer_segments(
            self.customer_master, fund_users_df, self.stock_activity, self.as_of
        )

    @cached_property
    def customer_segments_by_trade(self) -> DataFrame:
        fund_users_df = segments.fund_users_by_trade(self.fund_trades, self.as_of)
        return segments.customer_segments(
            self.customer_master, fund_users_df, self.stock_activity, self.as_of
        )

    @cached_property
    def investor_drawdowns(self) -> DataFrame:
        return risk.investor_drawdowns(self.max_drawdown, self.customer_segments)

    @cached_property
    def risk_tolerance(self) -> DataFrame:
        return risk.risk_tolerance(
            self.investor_drawdowns, risk.declared_risk_scores(self.customer_master)
        )

    @cached_property
    def risk_tolerance_labelled(self) -> DataFrame:
        return risk.risk_tolerance(
            self.investor_drawdowns, risk.legacy_risk_scores(self.customer_master)
        )

    # Interests

    @cached_property
    def fund_affinity(self) -> DataFrame:
        return affinity.fund_affinity(self.fund_holdings, self.as_of)

    @cached_property
    def fund_affinity_boosted(self) -> DataFrame:
        return affinity.fund_affinity_boosted(self.fund_holdings, self.as_of)

    @cached_property
    def stock_affinity(self) -> DataFrame:
        return affinity.stock_affinity(self.stock_holdings, self.assets, self.as_of)

    @cached_property
    def stock_affinity_portfolio(self) -> DataFrame:
        return affinity.stock_affinity_portfolio(self.stock_holdings, self.as_of)

    @cached_property
    def tag_affinity(self) -> DataFrame:
        affinity_df = affinity.combine_instrument_affinities(
            self.fund_affinity, self.stock_affinity
        )
        return affinity.tag_affinity(affinity_df, self.tags, self.settings.stop_tags)

    @cached_property
    def tag_affinity_legacy(self) -> DataFrame:
        affinity_df = affinity.combine_instrument_affinities(
            self.fund_affinity_boosted, self.stock_affinity_portfolio
        )
        return affinity.tag_affinity(
            affinity_df, self.tags, self.settings.legacy_stop_tags
        )

    @cached_property
    def tag_index(self) -> DataFrame:
        return vectors.tag_index(self.tags)

    @cached_property
    def tag_entries(self) -> DataFrame:
        return vectors.tag_entries(self.tag_affinity, self.tag_index)

    @cached_property
    def tag_vectors(self) -> DataFrame:
        return vectors.tag_vectors(self.tag_affinity, self.tag_index)

    # Funds and fund types

    @cached_property
    def offered_fund_tags(self) -> DataFrame:
        """Tags of the funds that may be offered to customers."""
        fund_tags_df = vectors.instrument_tag_keys(self.tags).filter(
            "species_type = 'fund'"
        )
        return self._offered(
            fund_tags_df.selectExpr("code as fund_code", "tag", "weight")
        )

    @cached_property
    def fund_type_codes(self) -> DataFrame:
        """Materialized eagerly: Spark overestimates a join's output size and would shuffle the facts joined to it."""
        return materialize(self._offered(fund_types.fund_type_codes(self.tags)))

    def _offered(self, funds_df: DataFrame) -> DataFrame:
        return funds_df.filter(
            cleaning.is_marketable(F.col("fund_code"), self.settings.excluded_funds)
        )

    @cached_property
    def fund_type_index(self) -> DataFrame:
        return vectors.fund_type_index(self.tags)

    @cached_property
    def latest_purchases(self) -> DataFrame:
        return purchases.latest_purchases(self.fund_trades, self.as_of)

    @cached_property
    def purchased_fund_types(self) -> DataFrame:
        return fund_types.purchased_fund_types(
            self.latest_purchases, self.fund_type_codes
        )

    @cached_property
    def held_fund_types(self) -> DataFrame:
        return fund_types.held_fund_types(
            self.fund_holdings, self.fund_type_codes, self.as_of
        )

    @cached_property
    def suitable_fund_types(self) -> DataFrame:
        benchmark = suitability.benchmark_return(
            self.index_returns, self.settings.benchmark_index, self.as_of
        )
        return suitability.suitable_fund_types(
            self.risk_tolerance, self.current_exposure, self.period_return, benchmark
        )

    @cached_property
    def preferred_fund_types(self) -> DataFrame:
        return fund_types.preferred_fund_types(
            self.held_fund_types, self.suitable_fund_types
        )

    @cached_property
    def fund_type_vectors(self) -> DataFrame:
        return vectors.fund_type_vectors(
            self.purchased_fund_types, self.preferred_fund_types, self.fund_type_index
        )

    # Propensity and customer profile

    @cached_property
    def eligible_audience(self) -> DataFrame:
        return segments.eligible_audience(
            self.customer_master, self.customer_segments, self.as_of
        )

    @cached_property
    def purchase_activity(self) -> DataFrame:
        return activity.purchase_activity(self.fund_trades, self.as_of)

    @cached_property
    def recent_redeemers(self) -> DataFrame:
        return activity.recent_redeemers(self.fund_trades, self.as_of)

    @cached_property
    def net_assets(self) -> DataFrame:
        return activity.net_assets(self.assets, self.as_of)

    @cached_property
    def bank_inflow(self) -> DataFrame:
        return activity.bank_inflow(self.transfers, self.as_of)

    @cached_property
    def click_activity(self) -> DataFrame:
        return activity.click_activity(self.clicks, self.as_of)

    @cached_property
    def propensity_features(self) -> DataFrame:
        return self._features(self.eligible_audience, self.click_activity)

    def _features(self, audience_df: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        trade_activity_df = activity.trade_activity(self.fund_trades, self.as_of)
        feature_dfs = (
            self.current_exposure,
            self.net_assets,
            self.bank_inflow,
            self.performance,
            self.holding_cycle,
        )
        return features.propensity_features(
            audience_df, trade_activity_df, *feature_dfs, *extra_dfs
        )

    def _score(self, features_df: DataFrame, card: scorecard.Scorecard) -> DataFrame:
        return scorecard.apply_scorecard(
            features_df, self.inputs.read("score_bands"), card
        )

    @cached_property
    def new_fund_propensity(self) -> DataFrame:
        return self._score(self.propensity_features, scorecard.NEW_FUND_CARD)

    @cached_property
    def existing_fund_propensity(self) -> DataFrame:
        return self._score(self.propensity_features, scorecard.EXISTING_FUND_CARD)

    @cached_property
    def new_fund_propensity_legacy(self) -> DataFrame:
        audience_df = segments.funded_audience(self.customer_master, self.as_of)
        experience_df = fund_types.equity_fund_experience(
            self.fund_holdings, self.tags, self.as_of
        )
        return self._score(
            self._features(audience_df, experience_df), scorecard.LEGACY_NEW_FUND_CARD
        )

    @cached_property
    def existing_fund_propensity_legacy(self) -> DataFrame:
        audience_df = segments.active_audience(
            self.customer_master, self.customer_segments, self.as_of
        )
        return self._score(
            self._features(audience_df), scorecard.LEGACY_EXISTING_FUND_CARD
        )

    def scores_with_outcome(self, through: date) -> DataFrame:
        """Return the new-fund scores with a `bought` label for whether each customer later subscribed by `through`."""
        return monitoring.label_buyers(
            self.new_fund_propensity,
            self.fund_trades,
            [SUBSCRIPTION_CODE],
            self.as_of,
            through,
        )

    @cached_property
    def pushed_customers(self) -> DataFrame:
        return profile.pushed_customers(
            self.new_fund_propensity, self.settings.push_threshold
        )

    @cached_property
    def customer_profile(self) -> DataFrame:
        return profile.customer_profile(
            self.tag_vectors,
            self.fund_type_vectors,
            self.holding_cycle,
            self.pushed_customers,
        )
