"""Test streaming jobs across multiple input batches, dropping the last commit after each to force a replay."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from folioscope.config import Settings
from folioscope.jobs import streams
from folioscope.sources.cleaning import (
    clean_facts,
    clean_fund_facts,
    clean_pnl,
    clean_transfers,
)
from folioscope.sources.inputs import CatalogInputs
from folioscope.sources.journal import Journal
from folioscope.streaming import campaigns, clicks, profits, purchases, scores
from folioscope.streaming.sources import RewrittenInputError, watch_folder
from tests.cache_log import apply_in_order, random_log
from tests.support import AS_OF, days_ago, make_raw_table, rows, rows_scanned


class StreamingJobHarness:
    def __init__(self, spark, root_dir):
        self.spark = spark
        self.root = root_dir
        self.job_folder = str(root_dir / "job")

    def stream(self, table_name):
        (self.root / table_name).mkdir(exist_ok=True)
        return watch_folder(self.spark, table_name, str(self.root / table_name))

    def deliver(self, table_name, records, start_job):
        """Append an input file and run the job, then delete its last commit so a restart replays that micro-batch."""
        make_raw_table(self.spark, table_name, records).coalesce(1).write.mode(
            "append"
        ).parquet(str(self.root / table_name))
        result = start_job().caught_up()
        commits_dir = self.root / "job" / "checkpoint" / "commits"
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        return result


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def at(hour, minute, second=0):
    """Return a timestamp on a DST transition day whose first hour does not exist in the session time zone."""
    return datetime(2020, 9, 6, hour, minute, second)


def test_late_arriving_row_updates_pnl_for_its_business_date(feed):
    def start_job():
        return profits.maintain_daily_pnl(
            clean_pnl(feed.stream("security_pnl")), feed.job_folder
        )

    base_row = {"occur_date": days_ago(400), "d_begin_position": 100}
    feed.deliver(
        "security_pnl", [{**base_row, "d_profit": None}, {"occur_date": 0}], start_job
    )
    result = feed.deliver(
        "security_pnl", [{**base_row, "d_profit": 5, "etl_dt": AS_OF}], start_job
    )
    assert rows(result) == [("a", days_ago(400), 2, 0, 0, 5, 2.5, AS_OF)]


def test_late_arriving_row_updates_and_retracts_drawdown_alerts(feed):
    def start_job():
        return profits.maintain_drawdown_alerts(
            clean_pnl(feed.stream("security_pnl")), AS_OF, [10, 20], feed.job_folder
        )

    drawdown_rows = [
        {"occur_date": days_ago(2), "d_begin_position": 100},
        {"occur_date": days_ago(1), "d_profit": -20},
        {"d_profit": -5},
    ]
    other_customer_rows = [{**row, "cust_no": "b"} for row in drawdown_rows]
    unchanged_alerts = [("b", 10, days_ago(1), 20), ("b", 20, days_ago(1), 20)]
    initial_alerts = feed.deliver(
        "security_pnl", drawdown_rows + other_customer_rows, start_job
    )
    assert rows(initial_alerts) == [
        ("a", 10, days_ago(1), 20),
        ("a", 20, days_ago(1), 20),
        *unchanged_alerts,
    ]
    corrected_alerts = feed.deliver(
        "security_pnl",
        [{"occur_date": days_ago(1), "etl_dt": AS_OF, "d_profit": 12}],
        start_job,
    )
    assert rows(corrected_alerts) == [("a", 10, AS_OF, 13), *unchanged_alerts]


def test_lower_ranked_purchase_does_not_overwrite_stored_purchase(feed):
    def start_job():
        return purchases.maintain_latest_purchases(
            clean_fund_facts(feed.stream("fund_trades"), []), feed.job_folder
        )

    feed.deliver(
        "fund_trades", [{"app_amt": 5}, {"fund_code": "G", "app_amt": 5}], start_job
    )
    older_purchase = {"occur_date": days_ago(1), "app_amt": 9}
    larger_purchase = {"fund_code": "G", "app_amt": 6}
    result = feed.deliver("fund_trades", [older_purchase, larger_purchase], start_job)
    assert rows(result, "fund_code", "app_amt") == [("F", 5), ("G", 6)]


def test_click_is_counted_in_eight_sliding_windows(feed):
    def start_job():
        return clicks.maintain_click_activity(
            clean_facts(feed.stream("app_clicks")), feed.job_folder
        )

    feed.deliver("app_clicks", [{"event_time": at(9, 0)}], start_job)
    result = feed.deliver(
        "app_clicks",
        [{"event_time": at(9, 0), "ds": days_ago(7)}, {"ds": days_ago(8)}],
        start_job,
    )
    assert dict(rows(result, "window_end", "vtimes")) == {
        days_ago(age): 1 for age in range(-7, 8)
    } | {AS_OF: 2, days_ago(8): 0}


def test_late_arriving_click_merges_two_sessions(feed):
    def start_job():
        return clicks.maintain_click_sessions(
            clean_facts(feed.stream("app_clicks")), 30, feed.job_folder
        )

    initial_clicks = [
        {"event_time": time} for time in (at(0, 10), at(1, 10), at(1, 40, 1), None)
    ]
    assert feed.deliver("app_clicks", initial_clicks, start_job).count() == 3
    duplicate_click = {"event_time": at(0, 10), "ds": days_ago(-3)}
    late_click = {"event_time": at(0, 40), "category": None}
    assert rows(
        feed.deliver("app_clicks", [duplicate_click, late_click, late_click], start_job)
    ) == [
        ("a", at(0, 10), at(1, 10), 3, 2),
        ("a", at(1, 40, 1), at(1, 40, 1), 1, 1),
    ]


def test_funded_leads_join_transfers_and_views_in_either_arrival_order(feed):
    def start_job():
        transfers = clean_transfers(feed.stream("bank_transfers"))
        views = clean_facts(feed.stream("app_clicks"))
        return clicks.maintain_funded_leads(transfers, views, 7, feed.job_folder)

    assert feed.deliver(
        "app_clicks", [{"event_time": at(23, 59)}] * 2, start_job
    ).isEmpty()
    feed.deliver(
        "bank_transfers",
        [{"request_date": days_ago(age), "occur_bal": 10} for age in (4, 5, 5, 12, 13)],
        start_job,
    )
    result = feed.deliver("app_clicks", [{"event_time": at(0, 30)}], start_job)
    assert rows(result) == [
        ("a", days_ago(12), 10, 3, at(0, 30)),
        ("a", days_ago(5), 20, 3, at(0, 30)),
    ]


def test_campaign_funnel_counts_out_of_order_responses_once(feed):
    def start_job():
        input_streams = feed.stream("campaign_deliveries"), feed.stream(
            "campaign_responses"
        )
        return campaigns.maintain_campaign_funnel(*input_streams, 7, feed.job_folder)

    def make_responses(*events):
        return [
            {
                "delivery_id": delivery_id,
                "response": response,
                "responded_at": at(0, 30) + delay,
            }
            for delivery_id, response, delay in events
        ]

    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    early_responses = make_responses(
        (1, "click", week),
        (2, "open", week + microsecond),
        (3, "opt_out", -microsecond),
        (9, "open", microsecond),
    )
    assert feed.deliver("campaign_responses", early_responses, start_job).isEmpty()
    deliveries = [
        {"delivery_id": delivery_id, "task_id": 5, "sent_at": at(0, 30)}
        for delivery_id in (1, 1, 2, 3)
    ]
    deliveries.append({"delivery_id": 4, "task_id": 5, "sent_at": None})
    assert rows(feed.deliver("campaign_deliveries", deliveries, start_job)) == [
        (5, days_ago(5), "unknown", 3, 1, 1, 0)
    ]
    late_responses = make_responses(
        (1, "open", microsecond), (2, "open", timedelta(0)), (2, "opt_out", microsecond)
    )
    assert rows(feed.deliver("campaign_responses", late_responses, start_job)) == [
        (5, days_ago(5), "unknown", 3, 2, 1, 1)
    ]


@pytest.mark.parametrize(
    ("disorder", "stretch"), [(100, 10**6), (1000, 7), (10_000, 100)]
)
def test_scores_do_not_depend_on_arrival_order(feed, disorder, stretch):
    def start_job():
        return scores.maintain_scored_sets(
            feed.stream("cache_changes"), feed.job_folder, ids_per_stretch=stretch
        )

    shuffled_log = random_log(seed=disorder)
    arrival_times = [
        change["change_id"] + disorder * index / len(shuffled_log)
        for index, change in enumerate(shuffled_log)
    ]
    log = [
        shuffled_log[index]
        for index in sorted(range(len(shuffled_log)), key=arrival_times.__getitem__)
    ]
    for end in range(240, len(log) + 1, 240):
        assert (
            rows(feed.deliver("cache_changes", log[end - 240 : end], start_job))
            == apply_in_order(log[:end])[0]
        )


def test_job_picks_up_files_appended_to_input_table(spark, tmp_path):
    settings = Settings(warehouse=str(tmp_path / "warehouse"))
    for load_count, load_date in enumerate((days_ago(1), AS_OF), start=1):
        pnl_df = make_raw_table(
            spark, "security_pnl", [{"occur_date": days_ago(1), "etl_dt": load_date}]
        )
        pnl_df.write.mode("append").partitionBy("etl_dt").parquet(
            str(tmp_path / "security_pnl.parquet")
        )
        result = streams.stream_daily_pnl(spark, str(tmp_path), settings)
        assert rows(result, "source_rows", "last_etl_dt") == [(load_count, load_date)]


@pytest.mark.parametrize("layout", ["file", "folder of one file", "catalog"])
def test_job_incrementally_ingests_non_streamable_table(spark, tmp_path, layout):
    def run_job(load_dates):
        pnl = [
            {"occur_date": days_ago(3), "etl_dt": day, "d_profit": 1}
            for day in load_dates
        ]
        pnl_df = make_raw_table(spark, "security_pnl", pnl)
        if layout == "file":
            pq.write_table(pnl_df.toArrow(), tmp_path / "security_pnl.parquet")
        elif layout == "catalog":
            pnl_df.write.mode("overwrite").saveAsTable("default.security_pnl")
        else:
            pnl_df.coalesce(1).write.mode("overwrite").parquet(
                str(tmp_path / "security_pnl.parquet")
            )
        source = (
            CatalogInputs(spark, "default") if layout == "catalog" else str(tmp_path)
        )
        return rows(
            streams.stream_daily_pnl(
                spark, source, Settings(warehouse=str(tmp_path / "out"))
            ),
            "d_profit",
        )

    initial_load_dates = [days_ago(2), days_ago(1), days_ago(1)]
    assert run_job(initial_load_dates) == run_job(initial_load_dates) == [(3,)]
    assert (
        len(list(tmp_path.glob("out/stream_daily_pnl/checkpoint/commits/[0-9]*"))) == 3
    )
    assert run_job([*initial_load_dates, days_ago(3), days_ago(1), AS_OF]) == [(6,)]
    with pytest.raises(RewrittenInputError):
        run_job(initial_load_dates)


def test_single_row_batch_scans_small_fraction_of_history(spark, feed, monkeypatch):
    def append_and_run(pnl_df):
        pnl_df.write.mode("append").parquet(str(feed.root / "security_pnl"))
        job = profits.maintain_drawdown_alerts(
            clean_pnl(feed.stream("security_pnl")), AS_OF, [10], feed.job_folder
        )
        job.query.awaitTermination()

    history_df = make_raw_table(
        spark, "security_pnl", [{"occur_date": days_ago(age)} for age in range(100)]
    )
    append_and_run(
        history_df.drop("cust_no").selectExpr(
            "*", "explode(transform(sequence(1, 1000), n -> string(n))) as cust_no"
        )
    )
    captured_reads, original_read = [], Journal.read
    monkeypatch.setattr(
        Journal,
        "read",
        lambda *args, **kwargs: captured_reads.append(original_read(*args, **kwargs))
        or captured_reads[-1],
    )
    append_and_run(
        make_raw_table(spark, "security_pnl", [{"cust_no": "7", "d_profit": -1}])
    )
    _, *batch_reads = captured_reads
    assert 100 <= sum(map(rows_scanned, batch_reads)) < 10_000
