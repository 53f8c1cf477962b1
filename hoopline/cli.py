"""Command-line interface: ``hoopline score`` for CSV files, and ``hoopline run`` for any job in ``plans``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from hoopline.config import DEFAULT_TARGET, MODEL_TYPES, ScoringConfig
from hoopline.plans.files import score_csv_files
from hoopline.session import build_session
from hoopline.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("hoopline").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, AnalysisException) as exc:
        parser.exit(2, f"hoopline: {exc}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hoopline", description="Project player stats and price lines on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    score_parser = subparsers.add_parser(
        "score", help="fit on CSV logs and write a scored board as CSV"
    )
    score_parser.set_defaults(command=_run_score_command)
    for flag, help_text in (
        ("--game-logs", "CSV file, folder or pattern with past box scores"),
        ("--prop-board", "CSV file, folder or pattern with the quotes to price"),
        (
            "--output",
            "folder for the CSV parts; an earlier run's output there is replaced",
        ),
    ):
        score_parser.add_argument(flag, required=True, metavar="PATH", help=help_text)
    score_parser.add_argument(
        "--target", default=DEFAULT_TARGET, help="log column to project (%(default)s)"
    )
    score_parser.add_argument(
        "--market", help="board label to price, if it is not the target's name"
    )
    score_parser.add_argument(
        "--model-type",
        default="poisson",
        help=f"one of {', '.join(MODEL_TYPES)} (%(default)s)",
    )
    score_parser.add_argument(
        "--date-format",
        help="Spark pattern of game_date; or detect or iso, if it may have a time",
    )
    score_parser.add_argument(
        "--one-line-records",
        action="store_true",
        help="no field holds a line break, so split files",
    )
    score_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="type the board's other columns by their values",
    )
    score_parser.add_argument(
        "--strict", action="store_true", help="fail on a quote that cannot be priced"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "job",
        type=_resolve_job,
        help="module and function under hoopline.plans, such as markets.best_prices",
    )
    run_parser.add_argument(
        "--data-dir", required=True, help="folder with one NAME.parquet per table"
    )
    run_parser.add_argument(
        "--result",
        metavar="PATH",
        help="folder for the result as Parquet; otherwise it is shown",
    )
    run_parser.add_argument(
        "--output-dir",
        help="where a job that keeps tables, reports or models should keep them",
    )
    return parser


def _resolve_job(name: str) -> Callable[..., DataFrame]:
    with suppress(ImportError, AttributeError):
        job = pkgutil.resolve_name(f"hoopline.plans.{name}")
        if inspect.isfunction(job) and "data_dir" in inspect.signature(job).parameters:
            return job
    raise argparse.ArgumentTypeError(f"there is no job {name}")


def _run_score_command(options: argparse.Namespace) -> None:
    config = ScoringConfig(
        options.target,
        options.market,
        options.model_type,
        date_format=options.date_format,
    )
    paths = options.game_logs, options.prop_board, options.output
    read_options = {
        "multi_line": not options.one_line_records,
        "infer_types": options.infer_types,
    }
    score_csv_files(
        build_session(), *paths, config, strict=options.strict, **read_options
    )


def _run(options: argparse.Namespace) -> None:
    output_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    if output_kwargs and "output_dir" not in inspect.signature(options.job).parameters:
        raise ValueError(
            "this job keeps nothing, so --output-dir does not apply; use --result"
        )
    result = options.job(build_session(), options.data_dir, **output_kwargs)
    if options.result:
        write_table(result, options.result, replace=True)
    else:
        result.show()
