"""Command-line interface: one subcommand per job, with the job's parameters as its options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthledger.catalog import Job, discover_jobs
from hearthledger.plans.maintenance import compact_store
from hearthledger.plans.runs import StageFailed
from hearthledger.plans.views import register_all
from hearthledger.session import build_session
from hearthledger.sources.store import Store

log = logging.getLogger(__name__)

_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    int | None: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = ()) -> int:
    """Run one job, show or save its result, and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, output, num_rows = (
        options.pop(name) for name in ("job", "master", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    try:
        result = job(build_session(master), **options)
    except StageFailed as exc:
        log.exception("stage %s failed", exc.stage)
        return 1
    if output:
        result.write.parquet(output)
    elif num_rows:
        result.show(num_rows, truncate=False)
    return 0


def sql(
    spark: SparkSession, input_dir: str, statement: str, store_dir: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement with every table in the store registered as a view."""
    register_all(Store(spark, input_dir, store_dir))
    return spark.sql(statement)


def build_parser(jobs: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each of ``jobs`` (default: all finance jobs)."""
    parser = argparse.ArgumentParser(
        prog="hearthledger",
        description="Household finance and market analytics on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs or (*discover_jobs().values(), compact_store, sql):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        # Keyword-only parameters pass results between jobs and cannot be set from the CLI.
        if parameter.kind is parameter.KEYWORD_ONLY:
            continue
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            # Require --as-of so that a scheduled run cannot silently use the default date.
            required=parameter.default is parameter.empty or name == "as_of",
            default=argparse.SUPPRESS,
            **_OPTIONS_BY_TYPE.get(parameter.annotation, {}),
        )
    subparser.add_argument(
        "--output", help="a new folder to save the result in, as Parquet"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="result rows to print otherwise"
    )
    subparser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparser.set_defaults(job=job)
