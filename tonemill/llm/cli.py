"""The command line: ``python -m tonemill.llm <job> --data <folder> --output <folder>``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tonemill.llm import jobs
from tonemill.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.near_duplicate_groups,
        jobs.balanced_shards,
        jobs.repeated_passages,
        jobs.benchmark_contamination,
        jobs.stored_token_ids,
        jobs.byte_pair_digests,
        jobs.repeated_line_runs,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = build_io_parser("Run a ready-made corpus job.", "\n".join(summaries))
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    arguments = parser.parse_args(argv)
    JOBS[arguments.job](logging_session(), arguments.data).write.parquet(
        arguments.output
    )


def build_io_parser(
    description: str, epilog: str | None = None
) -> argparse.ArgumentParser:
    """A parser that asks for the folders of the input and of the result."""
    parser = argparse.ArgumentParser(
        description=description,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("--data", required=True, help="folder with the Parquet tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    return parser


def logging_session() -> SparkSession:
    """The session to run in, with the library's progress messages switched on."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tonemill").setLevel(logging.INFO)
    return build_session()
