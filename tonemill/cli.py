"""Command-line interface: ``python -m tonemill <mode>`` or ``python -m tonemill job <name>``."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException

from tonemill import app
from tonemill.plans.registry import JOBS
from tonemill.session import build_session

ROWS_SHOWN = 20


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tonemill").setLevel(logging.INFO)
    output_path = args.pop("output")
    spark = build_session()
    try:
        if args["mode"] == "job":
            result_df = JOBS[args["name"]](spark, args["data"])
        else:
            result_df = app.run(spark, app.Settings(**args))
    except (app.SettingsError, FileNotFoundError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            2, f"{parser.prog}: {exc.getMessageParameters()['path']} does not exist\n"
        )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(ROWS_SHOWN)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tonemill", description="Sentiment analysis of reviews."
    )
    subparsers = parser.add_subparsers(dest="mode", required=True, metavar="mode")
    for name, mode in app.MODES.items():
        subparser = _add_command(subparsers, name, _summary(mode.run))
        for setting in fields(app.Settings):
            if setting.name in mode.needs + mode.takes:
                subparser.add_argument(
                    f"--{setting.name.replace('_', '-')}",
                    default=setting.default,
                    required=setting.name in mode.needs,
                    **_get_argument_options(setting.type),
                    **setting.metadata,
                )
    job_parser = _add_command(
        subparsers, "job", "Run a ready-made job.", _format_summaries(JOBS)
    )
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="one of the jobs below"
    )
    job_parser.add_argument(
        "--data", required=True, help="folder with the Parquet tables"
    )
    return parser


def _add_command(subparsers, name: str, summary: str, epilog: str | None = None):
    subparser = subparsers.add_parser(
        name,
        help=summary,
        description=summary,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "--output", help="new Parquet folder for the result; else a few rows show"
    )
    return subparser


def _get_argument_options(kind: object) -> dict:
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    for numeric_type in (int, float):
        if kind in (numeric_type, numeric_type | None):
            return {"type": numeric_type}
    return {}


def _summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def _format_summaries(functions: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {_summary(func)}" for name, func in functions.items()
    )
