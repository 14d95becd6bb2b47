"""The command line of the corpus jobs: `python -m folioscope.llm JOB --input FOLDER --save FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from folioscope.llm import jobs
from folioscope.session import build_session, configure_shuffle_partitions
from folioscope.sources import files

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="folioscope.llm", description="Run a corpus job."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="folder of the input tables"
    )
    parser.add_argument(
        "--save", required=True, metavar="FOLDER", help="new folder for the result"
    )
    parser.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    input_sizes = (
        files.size_in_bytes(spark, f"{args.input}/{table}.parquet")
        for table in ("documents", "pages")
    )
    configure_shuffle_partitions(spark, max(input_sizes))
    JOBS[args.job](spark, args.input).write.parquet(args.save)


if __name__ == "__main__":
    main()
