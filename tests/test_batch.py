import pytest

from folioscope.operators import features, returns
from folioscope.plans.batch import PROFILE_JOBS, Batch, BatchJob, MissingInputError
from folioscope.plans.profiling import ProfilePlan
from folioscope.sources.warehouse import Warehouse
from tests.support import (
    AS_OF,
    MadeUpInputs,
    days_ago,
    data_files,
    make_raw_table,
    rows,
)

JOBS = {job.name: job for job in PROFILE_JOBS}
RISK_JOBS = (
    "daily_pnl",
    "max_drawdown",
    "stock_activity",
    "customer_segments",
    "risk_tolerance",
)
INPUTS = {
    "customer_info": [{}],
    "stock_holdings": [{"occur_date": days_ago(1)}],
    "security_pnl": [
        {"occur_date": days_ago(1), "d_begin_position": 100},
        {"d_profit": -10},
    ],
}


class FailingJob(BatchJob):
    def write(self, plan, table):
        table.write_snapshot(
            getattr(plan, self.name).selectExpr(
                "*", "string(raise_error('disk full')) as x"
            ),
            AS_OF,
        )


class RecordingInputs(MadeUpInputs):
    def __init__(self, spark):
        super().__init__(spark)
        self.tables_read = set()

    def read(self, table):
        self.tables_read.add(table)
        return super().read(table)


def make_risk_batch(spark, folder, breaking=None, as_of=AS_OF):
    jobs = [
        (
            FailingJob(name=name, after=JOBS[name].after)
            if name == breaking
            else JOBS[name]
        )
        for name in RISK_JOBS
    ]
    return Batch(
        MadeUpInputs(spark, **INPUTS), Warehouse(spark, folder), as_of, jobs=jobs[::-1]
    )


def test_a_restart_runs_only_what_has_not_finished(spark, tmp_path):
    first = make_risk_batch(spark, tmp_path, breaking="max_drawdown").run()
    assert rows(first, "job", "outcome", "status", "err_code", "row_count") == [
        ("customer_segments", "done", "1", None, 1),
        ("daily_pnl", "done", "1", None, 2),
        ("max_drawdown", "failed", "0", "202", 0),
        ("risk_tolerance", "blocked", "0", None, 0),
        ("stock_activity", "done", "1", None, 1),
    ]
    assert "disk full" in first.filter("outcome = 'failed'").first().err_msg
    assert not data_files(tmp_path / "max_drawdown")
    finished_files = data_files(tmp_path)

    second = make_risk_batch(spark, tmp_path).run(resume=True, concurrency=1)
    assert rows(second, "job", "outcome", "status", "err_code", "row_count") == [
        ("customer_segments", "skipped", "1", "201", 1),
        ("daily_pnl", "skipped", "1", "201", 2),
        ("max_drawdown", "done", "1", None, 1),
        ("risk_tolerance", "done", "1", None, 1),
        ("stock_activity", "skipped", "1", "201", 1),
    ]
    assert finished_files <= data_files(tmp_path)
    assert rows(Warehouse(spark, tmp_path).table("risk_tolerance").read()) == [
        ("a", 50, 100, 75, AS_OF)
    ]

    third = make_risk_batch(spark, tmp_path).run(
        resume=True, redo=["customer_segments"]
    )
    assert rows(third.filter("outcome = 'done'"), "job") == [
        ("customer_segments",),
        ("risk_tolerance",),
    ]


def test_dates_do_not_disturb_each_other_and_reruns_change_nothing(spark, tmp_path):
    for as_of, resume in ((days_ago(1), False), (AS_OF, True), (days_ago(1), False)):
        assert rows(
            make_risk_batch(spark, tmp_path, as_of=as_of)
            .run(resume)
            .select("outcome")
            .distinct()
        ) == [("done",)]
    drawdowns = Warehouse(spark, tmp_path).table("max_drawdown").read()
    assert rows(drawdowns, "init_date", "max_retracement") == [
        (days_ago(1), 0),
        (AS_OF, 10),
    ]


def test_a_missing_column_stops_the_batch_before_it_writes(spark, tmp_path):
    inputs = MadeUpInputs(
        spark,
        security_pnl=make_raw_table(spark, "security_pnl", []).drop(
            "d_profit", "sec_code"
        ),
    )
    with pytest.raises(
        MissingInputError, match=r"security_pnl lacks d_profit \(needed by daily_pnl\)"
    ):
        Batch(inputs, Warehouse(spark, tmp_path), AS_OF).run()
    assert not list(tmp_path.iterdir())


def test_a_batch_must_hold_its_prerequisites_and_no_cycle(spark, tmp_path):
    cycle = [BatchJob(name="a", after=("b",)), BatchJob(name="b", after=("a",))]
    for jobs, complaint in (([JOBS["max_drawdown"]], "daily_pnl"), (cycle, "cycle")):
        with pytest.raises(ValueError, match=complaint):
            Batch(MadeUpInputs(spark), Warehouse(spark, tmp_path), AS_OF, jobs=jobs)


def test_each_job_reads_exactly_the_inputs_that_it_declares(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for job in PROFILE_JOBS:
        inputs = RecordingInputs(spark)
        stored = {
            name: JOBS[name].read(warehouse.table(name), AS_OF) for name in job.after
        }
        job.write(ProfilePlan(inputs, AS_OF, stored=stored), warehouse.table(job.name))
        assert inputs.tables_read == set(job.reads), job.name


def make_history_batch(spark, folder, as_of, **tables):
    jobs = [
        JOBS[name]
        for name in ("daily_pnl", "max_drawdown", "weekly_exposure", "holding_cycle")
    ]
    return Batch(
        MadeUpInputs(spark, **tables), Warehouse(spark, folder), as_of, jobs=jobs
    )


def test_a_back_dated_batch_equals_a_fresh_one_and_leaves_later_dates_alone(
    spark, tmp_path
):
    days = [{"occur_date": days_ago(age)} for age in (22, 21, 16, 14, 7, 0)] + [
        {"occur_date": days_ago(15), "etl_dt": AS_OF}
    ]
    tables = {
        "security_pnl": [
            {**day, "d_begin_position": 100, "d_profit": -number}
            for number, day in enumerate(days)
        ],
        "account_assets": [
            {**day, "asset_jz": 100, "stk_rz": number}
            for number, day in enumerate(days)
        ],
        "stock_holdings": [
            {**day, "stock_balance": number // 3 % 2} for number, day in enumerate(days)
        ],
        "index_returns": [{"tradedate": days_ago(age)} for age in (21, 14, 7, 0)],
    }
    make_history_batch(spark, tmp_path / "used", AS_OF, **tables).run()
    written_for_d = data_files(tmp_path / "used")
    used, fresh = (
        make_history_batch(spark, tmp_path / name, days_ago(14), **tables)
        for name in ("used", "fresh")
    )
    counts = [
        ("daily_pnl", 4),
        ("holding_cycle", 1),
        ("max_drawdown", 1),
        ("weekly_exposure", 2),
    ]
    assert (
        rows(used.run(), "job", "row_count")
        == rows(fresh.run(), "job", "row_count")
        == counts
    )
    assert written_for_d <= data_files(tmp_path / "used")
    for name in ("max_drawdown", "holding_cycle"):
        in_used, in_fresh = (
            rows(batch.warehouse.table(name).read_snapshot(days_ago(14)))
            for batch in (used, fresh)
        )
        assert in_used == in_fresh
    for batch in (used, fresh):
        stored = {
            "weekly_exposure": JOBS["weekly_exposure"].read(
                batch.warehouse.table("weekly_exposure"), days_ago(14)
            )
        }
        assert rows(
            ProfilePlan(batch.inputs, days_ago(14), stored=stored).current_exposure,
            "stock_position",
        ) == [(2.5,)]


def test_redoing_a_history_takes_in_a_missing_older_load(spark, tmp_path):
    make_history_batch(spark, tmp_path, AS_OF, security_pnl=[{}]).run()
    redone = make_history_batch(
        spark, tmp_path, AS_OF, security_pnl=[{}, {"occur_date": days_ago(9)}]
    ).run(True, ["daily_pnl"])
    assert rows(redone.filter("outcome = 'done'"), "job", "row_count") == [
        ("daily_pnl", 2),
        ("max_drawdown", 1),
    ]


def test_an_empty_column_is_warned_of_and_stops_nothing(spark, tmp_path, caplog):
    for resume in (False, True):
        batch = make_history_batch(
            spark,
            tmp_path,
            AS_OF,
            security_pnl=[{"d_profit": None}, {"cust_no": " ", "d_profit": None}],
        )
        batch.run(resume)
        assert rows(batch.data_checks().filter("job != 'weekly_exposure'")) == [
            ("daily_pnl", "security_pnl", "cust_no", 2, False, "1", 1),
            ("daily_pnl", "security_pnl", "d_profit", 0, True, "1", 1),
            ("holding_cycle", "stock_holdings", "sec_code", 0, True, "1", 0),
            ("holding_cycle", "stock_holdings", "stock_balance", 0, True, "1", 0),
            ("max_drawdown", "daily_pnl", "cust_no", 1, False, "1", 1),
            ("max_drawdown", "daily_pnl", "d_profit", 0, True, "1", 1),
        ]
    assert "security_pnl.d_profit holds no data" in caplog.text


def test_every_job_checks_columns_of_tables_that_it_reads():
    assert all(
        job.requires and job.requires.keys() <= {*job.reads, *job.after}
        for job in PROFILE_JOBS
    )


def test_results_that_two_jobs_need_are_computed_once(spark, tmp_path, monkeypatch):
    calls = []

    def counted(function):
        return lambda *given: calls.append(function.__name__) or function(*given)

    monkeypatch.setattr(returns, "performance", counted(returns.performance))
    monkeypatch.setattr(
        features, "propensity_features", counted(features.propensity_features)
    )
    assert (
        Batch(MadeUpInputs(spark, **INPUTS), Warehouse(spark, tmp_path), AS_OF)
        .run()
        .filter("status != '1'")
        .isEmpty()
    )
    assert calls == ["performance", "propensity_features"]
