"""Test the physical plan properties that the jobs rely on to scale to large datasets."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from folioscope.operators import activity, affinity, returns, scored_sets
from folioscope.operators.change_log import changes_since_last_reset
from folioscope.operators.combine import union_tables
from folioscope.operators.scored_sets import Page
from folioscope.plans.profiling import ProfilePlan
from folioscope.sources.inputs import FileInputs
from folioscope.sources.schemas import PNL_MEASURES
from tests.support import AS_OF, days_ago, make_raw_table, rows, session_conf


@pytest.fixture
def plan(spark, tables):
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield ProfilePlan(FileInputs(spark, tables), AS_OF)


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


def shuffle_keys(plan_text):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_text)
    ]


def test_profile_has_no_cross_join_python_udf_or_global_window(plan, explain):
    plan_text = explain(plan.customer_profile)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan_text)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan_text)


def test_date_filters_are_pushed_down_and_columns_are_pruned(plan, explain):
    plan_text = explain(activity.recent_redeemers(plan.fund_trades, AS_OF))
    for column in ("occur_date", "etl_dt"):
        assert f"GreaterThanOrEqual({column},{days_ago(14)})" in plan_text
        assert f"LessThanOrEqual({column},{AS_OF})" in plan_text
    assert "_amt" not in plan_text


def test_load_dates_prune_partitions(spark, plan, tmp_path, explain):
    inputs = FileInputs(spark, tmp_path)
    make_raw_table(spark, "security_pnl", [{}]).write.partitionBy("etl_dt").parquet(
        inputs.path("security_pnl")
    )
    partition_filters = re.search(
        r"PartitionFilters: \[(.*?)\]", explain(ProfilePlan(inputs, AS_OF).max_drawdown)
    )[1]
    assert ">= 2019-09-11" in partition_filters and "<= 2020-09-11" in partition_filters


def test_daily_aggregation_precedes_per_customer_shuffle(plan, explain):
    assert shuffle_keys(explain(plan.max_drawdown)) == ["uid", "uid, occur_date"]
    assert shuffle_keys(explain(plan.holding_spells)) == [
        "uid, sec_code",
        "uid, sec_code, occur_date",
    ]


def test_drawdown_from_materialised_daily_pnl_uses_one_shuffle(plan, explain):
    plan.share("daily_pnl")
    assert shuffle_keys(explain(plan.max_drawdown)) == ["uid"]


def test_period_return_uses_no_window_function(plan, explain):
    assert "Window" not in explain(plan.period_return)


def test_backfill_scans_once_and_does_not_shuffle_replicated_rows(plan, explain):
    plan_text = explain(
        returns.performance_history(
            plan.pnl, [days_ago(7 * weeks) for weeks in range(13)]
        )
    )
    assert plan_text.count("FileScan") == 1
    assert shuffle_keys(plan_text) == ["uid", "uid, occur_date, etl_dt"]


def make_constant_pnl(spark, num_customers):
    """Build 50 days of P&L per customer (opening position 1000, profit 1), all within a year of recent batch dates."""
    keys_df = spark.range(50 * num_customers).selectExpr(
        "string(id div 50) as uid",
        f"date_sub(date '{days_ago(200)}', int(id % 50)) as occur_date",
        "occur_date as etl_dt",
    )
    amounts = {
        **dict.fromkeys(PNL_MEASURES, 0),
        "d_begin_position": 1000,
        "d_profit": 1,
    }
    return keys_df.withColumns(
        {name: F.lit(amount) for name, amount in amounts.items()}
    )


@pytest.mark.parametrize(
    ("customers", "dates"), [(10_000, 13), (100_000, 13), (10_000, 130)]
)
def test_backfill_partition_count_scales_with_rows_and_dates(
    spark, explain, customers, dates
):
    plan_text = explain(
        returns.performance_history(
            make_constant_pnl(spark, customers), [days_ago(age) for age in range(dates)]
        )
    )
    num_partitions, shuffle_origin = re.search(
        r"Exchange hashpartitioning\(uid#\d+, (\d+)\), (\w+)", plan_text
    ).groups()
    assert 50 * customers * dates / int(num_partitions) <= 500_000
    assert shuffle_origin == "REPARTITION_BY_NUM"


def test_backfill_with_small_partitions_returns_all_rows(spark):
    batch_dates = [days_ago(7 * weeks) for weeks in range(13)]
    history_df = returns.performance_history(
        make_constant_pnl(spark, 200), batch_dates, copies_per_task=10_000
    )
    result = rows(history_df.withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in result] == sorted(
        (day, str(uid), 5, 0) for day in batch_dates for uid in range(200)
    )
    assert 50 * max(Counter(row[-1] for row in result).values()) < 20_000


def test_features_scan_trades_and_pnl_once(plan, explain):
    scan_counts = Counter(
        re.findall(r"/(\w+)\.parquet\]", explain(plan.propensity_features))
    )
    assert scan_counts["fund_trades"] == scan_counts["security_pnl"] == 1


def test_no_shuffle_after_tag_join_fan_out(plan, explain):
    for df in (plan.tag_vectors, affinity.top_tags(plan.tag_affinity, 10)):
        post_join_plan, _ = explain(df).split("BroadcastHashJoin [species_type")
        assert "Exchange" not in post_join_plan


def test_page_limit_is_applied_before_shuffle(spark, explain):
    sets_df = spark.range(100).selectExpr(
        "string(id % 2) as cache_key", "string(id) as member", "id as score"
    )
    assert re.search(
        r"WindowGroupLimit .* 7, Partial",
        explain(scored_sets.top_k_per_key(sets_df, Page(5, offset=2))),
    )


def test_hot_key_change_log_is_split_across_partitions(spark):
    change_log_df = spark.range(0, 300_000, 1, 4).selectExpr(
        "id as change_id",
        "'board' as cache_key",
        "'hot' as member",
        "if(id = 1000, 'set', 'incr') as command",
        "1 as score",
    )
    with session_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        active_changes_df = changes_since_last_reset(change_log_df, "command = 'set'")
        assert max(
            rows(active_changes_df.groupBy(F.spark_partition_id()).count(), "count")
        ) < (150_000,)
        assert rows(scored_sets.accumulate_scores(change_log_df)) == [
            ("board", "hot", 299_000)
        ]


def test_union_of_copartitioned_tables_is_reshuffled(spark, explain):
    partitioned_df = spark.range(100).selectExpr("id % 7 as key").repartition(3, "key")
    counts_df = union_tables([partitioned_df, partitioned_df]).groupBy("key").count()
    assert "Exchange" in explain(counts_df).split("Union")[0]


def test_union_preserves_parallelism(spark):
    assert (
        union_tables(
            [spark.range(0, 90, 1, 30), spark.range(0, 90, 1, 40)]
        ).rdd.getNumPartitions()
        == 70
    )
