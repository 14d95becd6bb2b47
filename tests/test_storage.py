import random
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from folioscope.plans import incremental
from folioscope.sources import workspace
from folioscope.sources.inputs import CatalogInputs, FileInputs
from folioscope.sources.journal import Journal
from folioscope.sources.keyed_table import KeyedTable
from folioscope.sources.scans import scan_window
from folioscope.sources.warehouse import Warehouse
from tests.support import (
    AS_OF,
    days_ago,
    data_files,
    make_plan,
    make_raw_table,
    rows,
    make_table,
)


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, tmp_path).table("result")


def customers(spark, *uids):
    return make_table(spark, "uid string", [(uid,) for uid in uids])


def make_key_value_df(spark, **values):
    return make_table(spark, "key string, value int", values.items())


def test_write_snapshot_overwrites_only_its_date_partition(spark, table):
    table.write_snapshot(customers(spark, "a"), days_ago(7))
    original_files = data_files(table.path)
    table.write_snapshot(customers(spark, "b", "c"), AS_OF)
    table.write_snapshot(customers(spark, "d"), AS_OF)
    assert rows(table.read()) == [("a", days_ago(7)), ("d", AS_OF)]
    table.write_snapshot(customers(spark), AS_OF)
    assert rows(table.read()) == [("a", days_ago(7))]
    assert table.latest_date() == days_ago(7)
    assert table.read_snapshot(days_ago(1)).isEmpty()
    assert original_files <= data_files(table.path)


def test_failed_write_preserves_previous_snapshot(spark, table):
    table.write_snapshot(customers(spark, "a"), AS_OF)
    failing_df = spark.range(0, 1000, 1, 4).selectExpr(
        "if(id < 999, string(id), raise_error('broken')) as uid"
    )
    with pytest.raises(PySparkException, match="broken"):
        table.write_snapshot(failing_df, AS_OF)
    assert rows(table.read()) == [("a", AS_OF)]


def test_incremental_pnl_resumes_from_last_load_date(spark, table):
    initial_rows = [
        {"occur_date": days_ago(3), "d_profit": 1},
        {"occur_date": days_ago(2), "d_profit": 2},
    ]
    incremental.load_daily_pnl(
        make_plan(spark, security_pnl=initial_rows).pnl, table, days_ago(2)
    )
    original_files = data_files(f"{table.path}/init_date={days_ago(3)}")
    same_load_row = {"occur_date": days_ago(2), "d_profit": 10}
    late_row = {"occur_date": days_ago(3), "etl_dt": AS_OF, "d_profit": 5}
    plan = make_plan(spark, security_pnl=[*initial_rows, same_load_row, late_row])
    for _ in range(2):
        incremental.load_daily_pnl(plan.pnl, table, AS_OF)
        assert rows(table.read()) == rows(plan.daily_pnl)
    assert original_files <= data_files(table.path)


def test_restatement_deduplicates_only_selected_load_dates(spark, table):
    duplicated_rows = [
        {"occur_date": days_ago(1), "d_profit": 1},
        {"d_profit": 1},
    ] * 2 + [{"cust_no": "a ", "d_profit": 1}] * 3
    incremental.load_daily_pnl(
        make_plan(spark, security_pnl=duplicated_rows).pnl, table, AS_OF
    )
    incremental.restate_daily_pnl(
        make_raw_table(spark, "security_pnl", duplicated_rows), table, AS_OF, AS_OF
    )
    assert rows(table.read(), "init_date", "d_profit") == [(days_ago(1), 2), (AS_OF, 2)]


def test_incremental_exposure_recomputes_only_changed_weeks(spark, table):
    assets = [
        {"occur_date": days_ago(age), "asset_jz": 100, "stk_rz": age}
        for age in (21, 14, 3, 1)
    ]
    assets.append(
        {
            "occur_date": days_ago(15),
            "etl_dt": days_ago(1),
            "asset_jz": 300,
            "stk_rz": 300,
        }
    )
    original_files = None
    for as_of in (days_ago(2), AS_OF, AS_OF, days_ago(2), days_ago(7)):
        trading_calendar = [
            {"tradedate": days_ago(age)}
            for age in range(30)
            if days_ago(age) <= as_of and days_ago(age).weekday() < 5
        ]
        plan = make_plan(
            spark, as_of, account_assets=assets, index_returns=trading_calendar
        )
        incremental.load_weekly_exposure(plan.assets, plan.trading_weeks, table, as_of)
        assert rows(table.read().drop("init_date")) == rows(plan.weekly_exposure)
        original_files = original_files or data_files(
            f"{table.path}/init_date={days_ago(21)}"
        )
        assert original_files <= data_files(table.path)


def test_incremental_holding_cycle_matches_full_recompute(spark, table):
    rng = random.Random(4)
    history = [
        {
            "cust_no": customer,
            "occur_date": days_ago(age),
            "etl_dt": days_ago(age - rng.choice([0] * 12 + [3, 70])),
            "stock_balance": rng.choice([100] * 12 + [200, None]),
            "cost_amount": rng.choice([1] * 12 + [2, None]),
        }
        for customer in "abcdef"
        for age in range(120)
    ]
    for as_of in (days_ago(45), days_ago(12), days_ago(11), AS_OF, days_ago(20)):
        plan = make_plan(spark, as_of, stock_holdings=history)
        incremental.load_holding_cycle(plan.stock_holdings, table, as_of)
        assert rows(table.read_snapshot(as_of)) == rows(plan.holding_cycle) != []


def test_reloading_a_date_picks_up_newly_arrived_rows(spark, table):
    for assets in ([{}], [{}, {"cust_no": "b"}]):
        plan = make_plan(spark, account_assets=assets, index_returns=[{}])
        incremental.load_weekly_exposure(plan.assets, plan.trading_weeks, table, AS_OF)
    assert rows(table.read(), "uid") == [("a",), ("b",)]


def test_incremental_load_reads_only_required_partitions(spark, table, tmp_path):
    assets = [
        {"occur_date": days_ago(age), "asset_jz": 100, "stk_rz": age % 90}
        for age in (400, 300, 30, 8, 1)
    ]
    late_row = {"occur_date": days_ago(401), "etl_dt": days_ago(2)}
    early_row = {"occur_date": days_ago(3), "etl_dt": days_ago(200)}
    future_dated_row = {"occur_date": days_ago(16), "etl_dt": days_ago(60)}
    assets += [
        {**row, "asset_jz": 50} for row in (late_row, early_row, future_dated_row)
    ]
    plan = make_plan(
        spark,
        account_assets=assets,
        index_returns=[{"tradedate": days_ago(age)} for age in range(410)],
    )
    plan.assets.write.partitionBy("etl_dt").parquet(str(tmp_path / "assets"))
    source_df = spark.read.schema(plan.assets.schema).parquet(str(tmp_path / "assets"))
    incremental.load_weekly_exposure(source_df, plan.trading_weeks, table, days_ago(20))
    # Corrupt the partitions that should be pruned, so that reading one fails the test.
    for file in (
        file
        for age in (300, 30)
        for file in data_files(tmp_path / "assets" / f"etl_dt={days_ago(age)}")
    ):
        file.write_bytes(bytes(file.stat().st_size))
    incremental.load_weekly_exposure(source_df, plan.trading_weeks, table, AS_OF)
    assert rows(table.read().drop("init_date")) == rows(plan.weekly_exposure)


def test_keyed_table_replace_writes_only_changes_and_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, a=1, b=1, c=None))
    for _ in range(2):
        table.replace(
            table.read(before=1),
            make_key_value_df(spark, a=2, c=None, d=None),
            version=1,
        )
    changes_df = table.changes.read().filter("version = 1")
    assert rows(changes_df, "key", "is_deleted") == [
        ("a", False),
        ("b", True),
        ("d", False),
    ]
    assert rows(table.read()) == [("a", 2), ("c", None), ("d", None)]
    assert rows(
        table.read(before=1, matching=make_key_value_df(spark, b=0).select("key"))
    ) == [("b", 1)]


def test_journal_compaction_preserves_each_row_exactly_once(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), ["uid"], fan_in=2)
    for version in (0, 1, 1, 2, 3, 3, 4):
        journal.append(customers(spark, "a"), version)
    assert journal.live_partitions() == [4, 3]
    assert rows(journal.read()) == [("a", version) for version in range(5)]
    assert rows(journal.read(before=4)) == [("a", version) for version in range(4)]
    with pytest.raises(ValueError, match="past version 3"):
        journal.append(customers(spark, "a"), 3)


def test_keyed_table_storage_overhead_is_bounded(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for version in range(22):
        table.upsert(spark.range(100 * version, 100 * version + 100, 1, 1))
        assert sum(
            pq.read_metadata(file).num_rows for file in data_files(tmp_path)
        ) < 2 * 100 * (version + 1)
    assert table.read().count() == 2200 and len(list(tmp_path.glob("slot=*"))) <= 7


def test_compaction_preserves_live_rows_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], fan_in=2)
    table.upsert(make_key_value_df(spark, lasting=0, doomed=0))
    for version in (1, 3, 3, 4, 5, 6):
        state = {"lasting": 0, f"only in {version}": version} | (
            {"doomed": 0} if version < 4 else {}
        )
        table.replace(
            table.read(before=version), make_key_value_df(spark, **state), version
        )
        assert dict(rows(table.read())) == state
    assert table.changes.live_partitions() == [6, 5, 3]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_file_inputs_read_partitioned_directories(spark, tmp_path, file_format):
    trades_df = make_raw_table(
        spark,
        "fund_trades",
        [{"cust_no": "007 ", "app_amt": 1.5}, {"occur_date": date(2018, 1, 2)}],
    )
    inputs = FileInputs(spark, tmp_path, file_format)
    trades_df.write.partitionBy("etl_dt").save(inputs.path("fund_trades"), file_format)
    assert rows(inputs.read("fund_trades"), *trades_df.columns) == rows(trades_df)
    assert inputs.as_stored("app_clicks") is None


def test_catalog_inputs_conform_to_schema_and_prune_partitions(spark, capsys):
    trades_df = make_raw_table(spark, "fund_trades", [{"app_amt": 1.5}])
    nonconforming_df = trades_df.withColumns(
        {"etl_dt": trades_df.etl_dt.cast("string"), "unrelated": trades_df.app_amt}
    )
    nonconforming_df.write.partitionBy("etl_dt").saveAsTable("default.fund_trades")
    inputs = CatalogInputs(spark, "default")
    assert rows(inputs.read("fund_trades")) == rows(trades_df)
    scan_window(inputs.read("fund_trades"), AS_OF).explain()
    assert re.search(r"PartitionFilters: \[[^]]*<= 2020-09-11", capsys.readouterr().out)
    assert inputs.as_stored("app_clicks") is None


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_df = workspace.materialize(customers(spark, "a"))
    with workspace.scratch_scope(spark):
        scoped_df = workspace.materialize(outer_df)
        assert get_file_path(scoped_df).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert get_file_path(outer_df).exists()
    assert not get_file_path(scoped_df).exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
