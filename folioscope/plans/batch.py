"""The profiling batch: a DAG of nineteen jobs, each of which reads its upstream tables and writes one table.

Scheduling is left to the system that submits Spark applications to the cluster.
"""

import json
import logging
from collections.abc import Callable, Hashable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.config import DEFAULTS, Settings
from folioscope.functions.dates import period_bounds
from folioscope.plans import incremental, threads
from folioscope.plans.profiling import ProfilePlan
from folioscope.sources import files
from folioscope.sources.inputs import Inputs
from folioscope.sources.schemas import SCHEMAS
from folioscope.sources.warehouse import DatedTable, Warehouse
from folioscope.sources.workspace import scratch_scope

logger = logging.getLogger(__name__)

# Status and error codes used in the status table.
WAITING = "0"
FINISHED = "1"
ALREADY_FINISHED = "201"
JOB_FAILED = "202"

_STATUS_SCHEMA = """job string, outcome string, status string, err_code string, err_msg string, row_count bigint,
    checks array<struct<table_name: string, column_name: string, non_null: bigint, warning: boolean>>"""

# Columns in the input schemas that no batch job reads.
_UNUSED_COLUMNS = {
    "customer_info": {"evaluate_value"},
    "security_pnl": {"sec_code"},
    "stock_holdings": {"cuid"},
    "app_clicks": {"item_code"},
}


class MissingInputError(Exception):
    """Raised when a table or column required by a job does not exist."""


@dataclass(frozen=True, kw_only=True)
class BatchJob:
    """Writes the plan result matching the job's name as the snapshot for the batch date.

    Attributes:
        reads: Input tables that the job reads.
        after: Upstream jobs whose output tables it reads.
        requires: Columns expected to contain data, keyed by table. A column with no non-null values logs a warning.
        shares: Intermediate results shared with other jobs, computed once by the first job that needs them.
    """

    name: str
    reads: tuple[str, ...] = ()
    after: tuple[str, ...] = ()
    requires: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    shares: tuple[str, ...] = ()

    def write(self, plan: ProfilePlan, table: DatedTable) -> None:
        table.write_snapshot(getattr(plan, self.name), plan.as_of)

    def rebuild(self, plan: ProfilePlan, table: DatedTable) -> None:
        """Run a full refresh that does not depend on the output of previous runs."""
        self.write(plan, table)

    def read(self, table: DatedTable, as_of: date) -> DataFrame:
        """Read the output passed to downstream jobs for the batch date."""
        return table.read_snapshot(as_of)

    def count(self, table: DatedTable, as_of: date) -> int:
        return self.read(table, as_of).count()


class DailyPnlJob(BatchJob):
    """Incrementally loads data since the table's latest partition. Reads include partitions up to the batch date."""

    def write(self, plan: ProfilePlan, table: DatedTable) -> None:
        incremental.load_daily_pnl(plan.pnl, table, plan.as_of)

    def rebuild(self, plan: ProfilePlan, table: DatedTable) -> None:
        table.write_partitions(
            plan.daily_pnl,
            replacing=[day for day in table.dates() if day <= plan.as_of],
        )

    def read(self, table: DatedTable, as_of: date) -> DataFrame:
        return table.read().filter(F.col("init_date") <= as_of)


class WeeklyExposureJob(BatchJob):
    """Recomputes the weeks that received new rows.

    Later batches update the same weeks, so the batch date's week is also saved as a point-in-time snapshot. If the
    history is already loaded past the batch date, it is left unchanged and all weeks are written to the snapshot.
    """

    def write(
        self, plan: ProfilePlan, table: DatedTable, rebuild: bool = False
    ) -> None:
        if incremental.is_loaded_beyond(table, plan.as_of):
            snapshot = plan.weekly_exposure
        else:
            incremental.load_weekly_exposure(
                plan.assets, plan.trading_weeks, table, plan.as_of, rebuild
            )
            week_start, week_end = period_bounds(plan.as_of, "week")
            snapshot = table.read_partitions(
                *(day for day in table.dates() if week_start <= day <= week_end)
            )
        self._as_known(table).write_snapshot(snapshot, plan.as_of)

    def rebuild(self, plan: ProfilePlan, table: DatedTable) -> None:
        self.write(plan, table, rebuild=True)

    def read(self, table: DatedTable, as_of: date) -> DataFrame:
        return self._as_known(table).read_snapshot(as_of)

    def count(self, table: DatedTable, as_of: date) -> int:
        weeks = (
            self.read(table, as_of)
            if incremental.is_loaded_beyond(table, as_of)
            else table.read()
        )
        return weeks.filter(
            F.col("end_time") <= period_bounds(as_of, "week")[1]
        ).count()

    @staticmethod
    def _as_known(table: DatedTable) -> DatedTable:
        return DatedTable(table.spark, f"{table.path}_as_known")


class HoldingCycleJob(BatchJob):
    """Builds its snapshot from the turning points table, recomputing the months that received new rows.

    If that table is already loaded past the batch date, the snapshot is computed directly from the holdings.
    """

    def write(
        self, plan: ProfilePlan, table: DatedTable, rebuild: bool = False
    ) -> None:
        if incremental.is_loaded_beyond(
            incremental.get_turning_points_table(table), plan.as_of
        ):
            super().write(plan, table)
        else:
            incremental.load_holding_cycle(
                plan.stock_holdings, table, plan.as_of, rebuild
            )

    def rebuild(self, plan: ProfilePlan, table: DatedTable) -> None:
        self.write(plan, table, rebuild=True)


_PERFORMANCE_DEPENDENCIES = {
    "after": ("daily_pnl",),
    "requires": {"daily_pnl": ("cust_no", "d_profit")},
    "shares": ("performance",),
}
_PROPENSITY_DEPENDENCIES = {
    "reads": (
        "customer_info",
        "account_assets",
        "fund_trades",
        "bank_transfers",
        "app_clicks",
        "score_bands",
    ),
    "after": (
        "customer_segments",
        "weekly_exposure",
        "period_return",
        "max_drawdown",
        "holding_cycle",
    ),
    "requires": {
        "customer_info": ("risk_tolerance", "max_net_asset"),
        "fund_trades": ("business_code", "app_amt"),
        "bank_transfers": ("occur_bal",),
        "app_clicks": ("event_time",),
        "score_bands": ("points",),
    },
    "shares": ("propensity_features",),
}
_REQUIRED_TAG_COLUMNS = {"instrument_tags": ("code", "tag_value")}

PROFILE_JOBS = (
    DailyPnlJob(
        name="daily_pnl",
        reads=("security_pnl",),
        requires={"security_pnl": ("cust_no", "d_profit")},
    ),
    BatchJob(name="period_return", **_PERFORMANCE_DEPENDENCIES),
    BatchJob(name="max_drawdown", **_PERFORMANCE_DEPENDENCIES),
    WeeklyExposureJob(
        name="weekly_exposure",
        reads=("account_assets", "index_returns"),
        requires={
            "account_assets": ("cust_no", "asset_jz"),
            "index_returns": ("tradedate",),
        },
    ),
    HoldingCycleJob(
        name="holding_cycle",
        reads=("stock_holdings",),
        requires={"stock_holdings": ("sec_code", "stock_balance")},
    ),
    BatchJob(
        name="stock_activity",
        reads=("stock_holdings",),
        requires={"stock_holdings": ("cust_no",)},
    ),
    BatchJob(
        name="customer_segments",
        reads=("customer_info", "fund_holdings"),
        after=("stock_activity",),
        requires={
            "customer_info": ("cust_status", "open_date"),
            "fund_holdings": ("stock_asset",),
        },
    ),
    BatchJob(
        name="risk_tolerance",
        reads=("customer_info",),
        after=("max_drawdown", "customer_segments"),
        requires={
            "customer_info": ("risk_tolerance",),
            "max_drawdown": ("max_retracement",),
        },
    ),
    BatchJob(
        name="fund_affinity",
        reads=("fund_holdings",),
        requires={"fund_holdings": ("fund_code", "stock_asset")},
    ),
    BatchJob(
        name="stock_affinity",
        reads=("stock_holdings", "account_assets"),
        requires={
            "stock_holdings": ("sec_code", "sec_type"),
            "account_assets": ("asset_jz",),
        },
    ),
    BatchJob(
        name="tag_affinity",
        reads=("instrument_tags",),
        after=("fund_affinity", "stock_affinity"),
        requires={"instrument_tags": ("weight",)},
    ),
    BatchJob(
        name="latest_purchases",
        reads=("fund_trades",),
        requires={"fund_trades": ("business_code", "app_amt")},
    ),
    BatchJob(
        name="purchased_fund_types",
        reads=("instrument_tags",),
        after=("latest_purchases",),
        requires=_REQUIRED_TAG_COLUMNS,
    ),
    BatchJob(
        name="preferred_fund_types",
        reads=("fund_holdings", "instrument_tags", "index_returns"),
        after=("weekly_exposure", "period_return", "risk_tolerance"),
        requires={"fund_holdings": ("stock_balance",), "index_returns": ("chg_1y",)},
    ),
    BatchJob(
        name="fund_type_index",
        reads=("instrument_tags",),
        requires=_REQUIRED_TAG_COLUMNS,
    ),
    BatchJob(
        name="tag_index", reads=("instrument_tags",), requires=_REQUIRED_TAG_COLUMNS
    ),
    BatchJob(name="new_fund_propensity", **_PROPENSITY_DEPENDENCIES),
    BatchJob(name="existing_fund_propensity", **_PROPENSITY_DEPENDENCIES),
    BatchJob(
        name="customer_profile",
        after=(
            "tag_affinity",
            "tag_index",
            "purchased_fund_types",
            "preferred_fund_types",
            "fund_type_index",
            "holding_cycle",
            "new_fund_propensity",
        ),
        requires={"tag_affinity": ("score",), "new_fund_propensity": ("score",)},
    ),
)


@dataclass(frozen=True)
class JobStatus:
    """A row of the status table. `outcome` is waiting, done, skipped, failed, or blocked (by an upstream failure).

    `checks` holds the non-null count of each required column, measured before the job ran.
    """

    job: str
    outcome: str
    status: str = WAITING
    err_code: str | None = None
    err_msg: str | None = None
    row_count: int | None = None
    checks: Sequence[Mapping[str, object]] = ()


class _RunContext:
    """State shared by all jobs in a batch run."""

    def __init__(
        self,
        finished: Mapping[str, JobStatus],
        redo: Sequence[str],
        keep: Callable[[DataFrame], DataFrame],
    ):
        self.finished = finished
        self.redo = redo
        self.keep = keep
        self._results: dict[Hashable, Future] = {}

    def once(self, key: Hashable, compute: Callable[[], object]) -> object:
        """Compute and cache the result for `key` on first use. Concurrent callers block until it is ready."""
        if (
            future := self._results.setdefault(key, new_future := Future())
        ) is new_future:
            try:
                new_future.set_result(compute())
            except BaseException as error:
                new_future.set_exception(error)
        return future.result()


class Batch:
    """Runs a set of jobs for one batch date. All state from previous attempts is stored in the warehouse."""

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        as_of: date,
        settings: Settings = DEFAULTS,
        jobs: Sequence[BatchJob] = PROFILE_JOBS,
    ):
        self.spark = inputs.spark
        self.inputs = inputs
        self.warehouse = warehouse
        self.as_of = as_of
        self.settings = settings
        self.jobs = {job.name: job for job in jobs}
        self._order = list(
            TopologicalSorter({job.name: job.after for job in jobs}).static_order()
        )
        if unknown_jobs := set(self._order) - set(self.jobs):
            raise ValueError(
                f"the batch lacks jobs that others come after: {sorted(unknown_jobs)}"
            )
        self._status_folder = f"{warehouse.path('job_status')}/init_date={as_of}"

    def run(
        self, resume: bool = False, redo: Sequence[str] = (), concurrency: int = 12
    ) -> DataFrame:
        """Run the jobs in dependency order and return the status table.

        A failed job is recorded and blocks only its downstream jobs. With `resume`, jobs completed in a previous
        attempt are skipped, except for those in `redo` and everything downstream of them. Jobs in `redo` rebuild
        their full history from all loads.
        """
        if unknown_jobs := set(redo) - set(self.jobs):
            raise ValueError(f"the batch has no jobs {sorted(unknown_jobs)}")
        self.check_inputs()
        finished = self._still_valid(redo) if resume else {}
        for name in self.jobs.keys() - finished:
            self._record(JobStatus(name, "waiting"))
        futures: dict[str, Future[DataFrame | None]] = {}
        # Shared results stay materialized until the outer scope exits, regardless of which thread computed them.
        with scratch_scope(self.spark), scratch_scope(
            self.spark
        ) as keep, ThreadPoolExecutor(concurrency) as pool:
            context = _RunContext(finished, redo, keep)
            for name in self._order:
                upstream = {
                    dependency: futures[dependency]
                    for dependency in self.jobs[name].after
                }
                futures[name] = threads.submit(
                    pool, self.spark, self._attempt, self.jobs[name], upstream, context
                )
        for future in futures.values():
            future.result()
        return self.status()

    def check_inputs(self) -> None:
        """Fail fast on missing input columns, which an explicit schema would otherwise silently read as null."""
        errors = []
        for table in sorted(
            {table for job in self.jobs.values() for table in job.reads}
        ):
            raw_df = self.inputs.as_stored(table)
            actual_columns = (
                set()
                if raw_df is None
                else {column.lower() for column in raw_df.columns}
            )
            if (
                missing_columns := set(SCHEMAS[table].names)
                - _UNUSED_COLUMNS.get(table, set())
                - actual_columns
            ):
                consumers = [
                    job.name for job in self.jobs.values() if table in job.reads
                ]
                errors.append(
                    f"{table} lacks {', '.join(sorted(missing_columns))} (needed by {', '.join(consumers)})"
                )
        if errors:
            raise MissingInputError("; ".join(errors))

    def status(self) -> DataFrame:
        """Return the latest recorded status of each job for this batch date."""
        return self.spark.read.json(self._status_folder, _STATUS_SCHEMA).withColumn(
            "init_date", F.lit(self.as_of)
        )

    def data_checks(self) -> DataFrame:
        """Return one row per job and required column, with the job's status, `non_null` count and `warning` flag."""
        return self.status().selectExpr("job", "inline(checks)", "status", "row_count")

    def _attempt(
        self, job: BatchJob, upstream: dict[str, Future], context: _RunContext
    ) -> DataFrame | None:
        """Run or skip a job, record its status and return its output, or None if it failed or was blocked."""
        upstream_dfs = {name: future.result() for name, future in upstream.items()}
        table = self.warehouse.table(job.name)
        if job.name in context.finished:
            status = replace(
                context.finished[job.name], outcome="skipped", err_code=ALREADY_FINISHED
            )
        else:
            status = self._execute(job, upstream_dfs, table, context)
            status = replace(
                status, row_count=job.count(table, self.as_of) if table.exists() else 0
            )
        self._record(status)
        logger.info("job %s for %s: %s", job.name, self.as_of, status.outcome)
        return job.read(table, self.as_of) if status.status == FINISHED else None

    def _execute(
        self,
        job: BatchJob,
        upstream_dfs: dict[str, DataFrame | None],
        table: DatedTable,
        context: _RunContext,
    ) -> JobStatus:
        if blocking_jobs := [name for name, df in upstream_dfs.items() if df is None]:
            return JobStatus(
                job.name, "blocked", err_msg=f"waits for {', '.join(blocking_jobs)}"
            )

        def build_plan(**shared_dfs: DataFrame) -> ProfilePlan:
            return ProfilePlan(
                self.inputs, self.as_of, self.settings, upstream_dfs | shared_dfs
            )

        def get_shared_result(name: str) -> DataFrame:
            return context.once(name, lambda: context.keep(getattr(build_plan(), name)))

        checks = []
        try:
            checks = self._check_data(job, upstream_dfs, context)
            with scratch_scope(self.spark):
                write = job.rebuild if job.name in context.redo else job.write
                write(
                    build_plan(
                        **{name: get_shared_result(name) for name in job.shares}
                    ),
                    table,
                )
        except Exception as error:
            logger.exception("job %s failed for %s", job.name, self.as_of)
            return JobStatus(
                job.name,
                "failed",
                WAITING,
                JOB_FAILED,
                f"{type(error).__name__}: {error}",
                checks=checks,
            )
        return JobStatus(job.name, "done", FINISHED, checks=checks)

    def _check_data(
        self, job: BatchJob, upstream_dfs: dict[str, DataFrame], context: _RunContext
    ) -> list[dict]:
        """Count non-null values in a job's required columns. Each table is scanned once per run for all jobs."""

        def count_non_nulls(table: str) -> dict[str, int]:
            df = (
                upstream_dfs[table]
                if table in upstream_dfs
                else self.inputs.read(table)
            )
            columns = {
                column
                for consumer in self.jobs.values()
                for column in consumer.requires.get(table, ())
            }
            counts_df = df.agg(*(F.count(name).alias(name) for name in columns))
            return context.once((table, "counts"), counts_df.first).asDict()

        checks = []
        for table, columns in job.requires.items():
            counts = count_non_nulls(table)
            for column in columns:
                if not (count := counts[column]):
                    logger.warning(
                        "job %s for %s: %s.%s holds no data",
                        job.name,
                        self.as_of,
                        table,
                        column,
                    )
                checks.append(
                    {
                        "table_name": table,
                        "column_name": column,
                        "non_null": count,
                        "warning": not count,
                    }
                )
        return checks

    def _record(self, status: JobStatus) -> None:
        files.write_text(
            self.spark,
            f"{self._status_folder}/{status.job}.json",
            json.dumps(asdict(status)),
        )

    def _still_valid(self, redo: Sequence[str]) -> dict[str, JobStatus]:
        """Return the finished jobs that can be skipped: those not in `redo` and with no upstream job to rerun."""
        skippable = {}
        for name in self._order:
            status_json = files.read_text(
                self.spark, f"{self._status_folder}/{name}.json"
            )
            status = (
                JobStatus(**json.loads(status_json))
                if status_json
                else JobStatus(name, "waiting")
            )
            if (
                status.status == FINISHED
                and name not in redo
                and skippable.keys() >= set(self.jobs[name].after)
            ):
                skippable[name] = status
        return skippable
