"""Jobs that ingest CSV, either from a path or from tables of delivered files."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.config import ScoringConfig
from hoopline.functions.columns import select_columns, quoted
from hoopline.models.shrinkage import ShrinkageModel
from hoopline.operators.careers import LOG_COLUMNS, parsed_game_date
from hoopline.operators.pricing import price_quotes, rank_by_edge
from hoopline.operators.quotes import (
    BOARD_COLUMNS,
    PRICE_COLUMNS,
    validate_market_quotes,
)
from hoopline.scorer import PropScorer
from hoopline.sources.csv_files import (
    MALFORMED_RECORD_COLUMN,
    read_csv,
    unreadable_values,
    cast_numeric_columns,
    normalize_ids,
    write_csv,
)
from hoopline.sources.deliveries import (
    BOARD_FILE_SCHEMA,
    LOG_FILE_SCHEMA,
    check_headers,
    load_delivery,
    split_fields,
)
from hoopline.sources.filesystem import replacing
from hoopline.sources.inference import infer_common_types, profile_columns
from hoopline.sources.tables import read_table, repartition_small_input
from hoopline.sources.workspace import materialize, resolve_output_dir

logger = logging.getLogger(__name__)

_RECORD_ID = ("file_id", "row_no")


def score_csv_files(
    spark: SparkSession,
    logs_path: str,
    board_path: str,
    output_path: str,
    config: ScoringConfig = ScoringConfig(),
    *,
    strict: bool = False,
    multi_line: bool = True,
    infer_types: bool = False,
) -> None:
    """Fit on CSV logs, score a CSV board, and write it as CSV with the largest edge first.

    Each input is parsed once and materialized, since re-reading CSV is slow. ``player_id`` gets the same inferred
    type in both. Board columns unused by scoring pass through as strings, or with ``infer_types`` as the type that
    fits all their values. Inputs are validated before existing output is overwritten.

    Rejected data is logged and written as CSV under ``_reports`` in the output: ``ragged_records`` that do not
    match their header, ``unreadable_values`` that were parsed as null, and ``refused_quotes``.
    """
    tie_breakers = config.tie_breakers or ("log_id",)
    features = config.feature_columns or ()
    log_numeric_cols = ["minutes", config.target, *features]
    board_numeric_cols = [*PRICE_COLUMNS, *features]
    inputs = (
        _read_csv_logs(
            spark, logs_path, config, {*log_numeric_cols, *tie_breakers}, multi_line
        ),
        materialize(read_csv(spark, board_path, BOARD_COLUMNS, multi_line=multi_line)),
    )
    raw_logs, raw_board = (
        normalize_ids(
            df.filter(f"{MALFORMED_RECORD_COLUMN} IS NULL").drop(
                MALFORMED_RECORD_COLUMN
            )
        )
        for df in inputs
    )
    logs, quotes = cast_numeric_columns(
        raw_logs, log_numeric_cols, or_text=tie_breakers
    ), cast_numeric_columns(raw_board, board_numeric_cols)
    # Keep IDs as strings unless all are integers, since casting to double would make long IDs collide.
    if infer_common_types([logs, quotes], ["player_id"]) == {"player_id": "bigint"}:
        logs, quotes = (
            _try_cast_columns(df, {"player_id": "bigint"}) for df in (logs, quotes)
        )
    if infer_types:
        quotes = _try_cast_columns(
            quotes,
            infer_common_types(
                [quotes], [name for name in quotes.columns if name not in BOARD_COLUMNS]
            ),
        )

    scorer = PropScorer.fit(logs, config)
    if scorer.next_game_features.filter("last_game_date IS NOT NULL").isEmpty():
        logger.warning(
            "no game_date in %s could be read as a date; set the date format", logs_path
        )
    date_exprs = {"game_date": parsed_game_date(config.date_format)}
    reports = {
        "ragged_records": _union_inputs(
            *(
                df.selectExpr(f"{MALFORMED_RECORD_COLUMN} AS record").dropna()
                for df in inputs
            )
        ),
        "unreadable_values": _union_inputs(
            unreadable_values(
                raw_logs, _numeric_cast_exprs(raw_logs, log_numeric_cols) | date_exprs
            ),
            unreadable_values(
                raw_board, _numeric_cast_exprs(raw_board, board_numeric_cols)
            ),
        ),
        "refused_quotes": scorer.refused(quotes),
    }
    scored = scorer.score(quotes, strict=strict)
    with replacing(spark, output_path) as staging_dir:
        write_csv(scored, staging_dir)
        for name, report_df in reports.items():
            if count := (report_df := materialize(report_df)).count():
                write_csv(report_df, f"{staging_dir}/_reports/{name}")
                logger.warning(
                    "%d %s; see %s/_reports/%s",
                    count,
                    name.replace("_", " "),
                    output_path,
                    name,
                )


def _read_csv_logs(
    spark: SparkSession,
    path: str,
    config: ScoringConfig,
    extra_cols: set[str],
    multi_line: bool,
) -> DataFrame:
    """Read the log columns needed for fitting. Without a ``log_id``, games on the same date keep their file order."""
    logs = read_csv(
        spark,
        path,
        [*LOG_COLUMNS, config.target, *(config.tie_breakers or ())],
        multi_line=multi_line,
    )
    if "log_id" not in logs.columns:
        logs = logs.withColumn("log_id", F.monotonically_increasing_id().cast("string"))
    return materialize(
        select_columns(
            logs,
            [
                name
                for name in logs.columns
                if name in {*LOG_COLUMNS, *extra_cols, MALFORMED_RECORD_COLUMN}
            ],
        )
    )


def _try_cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: F.col(quoted(name)).try_cast(data_type)
            for name, data_type in types.items()
        }
    )


def _numeric_cast_exprs(df: DataFrame, columns: Iterable[str]) -> dict[str, Column]:
    return {
        name: F.col(quoted(name)).try_cast("double")
        for name in columns
        if name in df.columns
    }


def _union_inputs(logs_report: DataFrame, board_report: DataFrame) -> DataFrame:
    return logs_report.selectExpr("'game_logs' AS input", "*").union(
        board_report.selectExpr("'prop_board'", "*")
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered log and board file has the columns required for scoring."""
    log_checks = check_headers(
        read_table(spark, data_dir, "log_files"), LOG_FILE_SCHEMA
    )
    return log_checks.union(
        check_headers(read_table(spark, data_dir, "board_files"), BOARD_FILE_SCHEMA)
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type in each delivered file, and the common type for that column name across files.

    Use it to declare the schema of a new feed, and to find the files whose unexpected text widens a column to string.
    """
    logs, boards = (
        split_fields(
            repartition_small_input(read_table(spark, data_dir, table))
        ).withColumn("kind", F.lit(file_schema.kind))
        for table, file_schema in (
            ("log_files", LOG_FILE_SCHEMA),
            ("board_files", BOARD_FILE_SCHEMA),
        )
    )
    return profile_columns(logs.union(boards), ["kind", "file_id"])


def read_game_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered log files into one typed table, quarantining invalid files and records."""
    output_path = resolve_output_dir(spark, output_dir, "delivered-logs")
    return load_delivery(
        read_table(spark, data_dir, "log_files"), LOG_FILE_SCHEMA, output_path
    ).drop("extra_columns")


def read_prop_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered boards into one typed table. The stored table also keeps columns outside the schema."""
    output_path = resolve_output_dir(spark, output_dir, "delivered-boards")
    return load_delivery(
        read_table(spark, data_dir, "board_files"), BOARD_FILE_SCHEMA, output_path
    ).drop("extra_columns")


def score_delivered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on all delivered logs, score all delivered boards, and write CSV to the ``scored`` directory."""
    output_path = resolve_output_dir(spark, output_dir, "delivered-scores")
    config = ScoringConfig(tie_breakers=_RECORD_ID)
    model = ShrinkageModel.fit(
        read_game_logs(spark, data_dir, f"{output_path}/game_logs"), config
    )
    quotes = validate_market_quotes(
        read_prop_board(spark, data_dir, f"{output_path}/prop_board"),
        config.scored_market,
    )
    scored = price_quotes(
        rank_by_edge(
            model.project(quotes.select(*_RECORD_ID, "player_id", *PRICE_COLUMNS))
        )
    )
    write_csv(scored, f"{output_path}/scored", replace=True)
    return spark.read.csv(f"{output_path}/scored", schema=scored.schema, header=True)
