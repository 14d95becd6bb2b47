"""Command-line interface that exposes every job in `folioscope.jobs` as a subcommand."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame

from folioscope import jobs
from folioscope.config import Settings
from folioscope.operators.algorithms import Algorithm, load_algorithm
from folioscope.operators.factors import Factor
from folioscope.plans.batch import FINISHED
from folioscope.session import build_session, configure_shuffle_partitions
from folioscope.sources.inputs import CatalogInputs, FileInputs


def _json_file_parser(factory: Callable[[dict], object]) -> Callable[[str], list]:
    return lambda path: [
        factory(record) for record in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


# Maps a job parameter's type to its argparse options. Parameters of other types require the Python API.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    Fraction: {"type": Fraction},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    date | None: {"type": date.fromisoformat, "metavar": "DATE"},
    timedelta: {"type": lambda days: timedelta(days=int(days)), "metavar": "DAYS"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "*", "metavar": "DATE"},
    Sequence[Factor]: {
        "type": _json_file_parser(lambda record: Factor(**record)),
        "metavar": "JSON_FILE",
    },
    Algorithm: {"type": load_algorithm, "metavar": "PYTHON_FILE"},
    Sequence[Algorithm]: {
        "type": load_algorithm,
        "nargs": "*",
        "metavar": "PYTHON_FILE",
    },
}

# Batch dates determine which partitions are overwritten, so the CLI requires them explicitly.
_REQUIRED_OPTION_TYPES = (date, Sequence[date])


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the job functions and return them keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        if module_info.name not in ("sql", "support"):
            module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    jobs_by_name[name] = function
    return jobs_by_name


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    source_group = common.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", metavar="FOLDER", help="folder of the input tables"
    )
    source_group.add_argument("--database", help="catalog database of the input tables")
    common.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "json"],
        help="format of the inputs",
    )
    common.add_argument(
        "--master", default=None, help="Spark master, when not started by spark-submit"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    common.add_argument(
        "--warehouse", metavar="FOLDER", help="folder of the output tables"
    )
    common.add_argument("--excluded-funds", nargs="*", metavar="CODE")
    common.add_argument("--stop-tags", nargs="*", metavar="TAG")
    common.add_argument("--legacy-stop-tags", nargs="*", metavar="TAG")
    common.add_argument("--benchmark-index", metavar="CODE")
    common.add_argument("--push-threshold", type=Decimal, metavar="SCORE")
    common.add_argument("--tag-snapshot", type=date.fromisoformat, metavar="DATE")

    parser = argparse.ArgumentParser(
        prog="folioscope", description="Run an investor-profiling job."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(get_jobs().items()):
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty
                    or parameter.annotation in _REQUIRED_OPTION_TYPES,
                    default=argparse.SUPPRESS,
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if it is `profile_batch_run` and any job in the batch did not finish."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("folioscope").setLevel(logging.INFO)
    spark = build_session(
        options["master"], dict(setting.split("=", 1) for setting in options["conf"])
    )
    if "database" in options:
        inputs = CatalogInputs(spark, options["database"])
    else:
        inputs = FileInputs(spark, options["input"], options["format"])
        configure_shuffle_partitions(spark, inputs.largest_table_bytes())
    options["settings"] = Settings(**_filter_kwargs(Settings, options))
    job = get_jobs()[options["job"]]
    result = job(spark, inputs, **_filter_kwargs(job, options))
    if "save" in options:
        result.write.parquet(options["save"])
    else:
        result.show(truncate=40)
    return int(
        options["job"] == "profile_batch_run"
        and not result.filter(result.status != FINISHED).isEmpty()
    )


def _filter_kwargs(function: Callable, options: dict[str, object]) -> dict[str, object]:
    return {
        name: options[name]
        for name in inspect.signature(function).parameters
        if name in options
    }
