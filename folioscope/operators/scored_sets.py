"""Scored sets as rows of `cache_key`, `member` and `score`, with every operation applied to all sets at once.

Keys and members are compared exactly as stored. A set may be of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.operators.change_log import ENTRY_KEYS, changes_since_last_reset
from folioscope.operators.ranking import top_n_per_group, rank_in_groups


@dataclass(frozen=True)
class Range:
    """An interval of scores or members. A bound of None leaves that side unbounded."""

    low: object = None
    high: object = None
    include_low: bool = True
    include_high: bool = True

    def contains(self, value: Column) -> Column:
        in_range = F.lit(True)
        if self.low is not None:
            in_range &= value >= self.low if self.include_low else value > self.low
        if self.high is not None:
            in_range &= value <= self.high if self.include_high else value < self.high
        return in_range


@dataclass(frozen=True)
class Page:
    """Pagination options: filter each set by both ranges, skip `offset` members and return up to `size`.

    Score ties are broken by member, in the same sort direction.
    """

    size: int
    offset: int = 0
    scores: Range = Range()
    members: Range = Range()
    order_by: Literal["score", "member"] = "score"
    descending: bool = True

    def __post_init__(self):
        if self.size < 1 or self.offset < 0 or self.order_by not in ("score", "member"):
            raise ValueError(f"not a valid page: {self}")

    def order(self) -> Sequence[Column]:
        direction = F.desc if self.descending else F.asc
        return [
            direction(name)
            for name in (
                ["score", "member"] if self.order_by == "score" else ["member"]
            )
        ]


def filter_score_changes(change_log: DataFrame) -> DataFrame:
    """Filter the change log to scored set commands. A `set` or `incr` with a null score is dropped as a no-op."""
    valid_changes = change_log.filter(
        "command = 'remove' or (command in ('set', 'incr') and score is not null)"
    )
    return valid_changes.select(*ENTRY_KEYS, "change_id", "command", "score")


def accumulate_scores(change_log: DataFrame) -> DataFrame:
    """Replay `set`, `incr` and `remove` commands to get the final scores. `incr` starts a missing member at 0."""
    active_changes = changes_since_last_reset(
        filter_score_changes(change_log), "command != 'incr'"
    )
    return (
        active_changes.filter("command != 'remove'")
        .groupBy(*ENTRY_KEYS)
        .agg(F.sum("score").alias("score"))
    )


def top_k_per_key(sets: DataFrame, page: Page) -> DataFrame:
    """Return one page of each set, with each member's `rank_no` and the set's `range_size` before pagination.

    `sets` is read twice, so it should be materialized.
    """
    in_range = sets.filter(
        page.scores.contains(F.col("score")) & page.members.contains(F.col("member"))
    )
    sizes = in_range.groupBy("cache_key").agg(F.expr("count(*) as range_size"))
    top_members = top_n_per_group(
        in_range, ["cache_key"], page.order(), page.offset + page.size
    )
    return (
        top_members.filter(f"rank_no > {page.offset}")
        .join(sizes, "cache_key")
        .select("cache_key", "rank_no", "member", "score", "range_size")
    )


def set_summaries(sets: DataFrame) -> DataFrame:
    """Return each set's size, total score and top-scoring member. Zero and negative scores are included."""
    return (
        sets.groupBy("cache_key")
        .agg(
            F.expr("count(*) as members"),
            F.expr("sum(score) as total"),
            F.expr("max(struct(score, member)) as best"),
        )
        .selectExpr(
            "cache_key",
            "members",
            "total as total_score",
            "best.member as best_member",
            "best.score as best_score",
        )
    )


def trim_sets(sets: DataFrame, max_size: int) -> DataFrame:
    """Rank each set's members by descending score and flag the top `max_size` as `kept`."""
    ranked = rank_in_groups(sets, ["cache_key"], Page(max_size).order())
    return ranked.withColumns(
        {"rank_no": F.expr("int(rank_no)"), "kept": F.expr(f"rank_no <= {max_size}")}
    )


def evict_range(sets: DataFrame, score_range: Range) -> tuple[DataFrame, DataFrame]:
    """Split members into (retained, evicted), evicting those whose score is in `score_range`."""
    should_evict = F.coalesce(score_range.contains(F.col("score")), F.lit(False))
    return sets.filter(~should_evict), sets.filter(should_evict)
