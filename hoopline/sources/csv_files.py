"""Read and write CSV files with headers so that arbitrary text round-trips unchanged (RFC 4180)."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    quoted,
    require_columns,
)
from hoopline.sources.filesystem import replacing

# Holds the raw text of a record whose field count does not match its header; null for well-formed records.
MALFORMED_RECORD_COLUMN = "_ragged_record"

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NOT_BLANK = r"value NOT IN ('', '\r')"
_MAX_FILES_FOR_HEADER_PROBE = 16


def read_csv(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = (),
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file, directory or glob as string columns, resolving columns from each file's own header.

    Spark maps columns by position across all files in a read, so files are grouped by header and the groups
    are unioned by name. Every file must have ``required_columns``; other columns are null where absent.
    LF and CRLF line endings may be mixed. Records whose field count does not match their header are
    flagged in ``MALFORMED_RECORD_COLUMN``.

    With ``multi_line``, fields may contain line breaks, but each file is read by a single task.
    Without it, files can be split across tasks.
    """
    dfs = []
    for header, files in _group_files_by_header(spark, path):
        df = _read_files_with_header(spark, header, files, multi_line)
        require_columns(df, required_columns, files[0])
        dfs.append(df)
    if not dfs:
        raise ValueError(
            f"{path} has no header; it lacks required columns: {', '.join(sorted(required_columns))}"
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _read_files_with_header(
    spark: SparkSession, header: str, files: Sequence[str], multi_line: bool
) -> DataFrame:
    """Read files that share a header. Records are split on LF, so a trailing CR is stripped from the last field."""
    names = [
        name or f"_c{index}" for index, name in enumerate(next(csv.reader([header])))
    ]
    reader = spark.read.schema(
        ", ".join(
            f"{quoted(name)} string" for name in [*names, MALFORMED_RECORD_COLUMN]
        )
    )
    # Disable column pruning so that the parser can check each record's field count.
    reader = reader.options(
        columnNameOfCorruptRecord=MALFORMED_RECORD_COLUMN,
        columnPruning=False,
        **_CSV_OPTIONS,
    )
    records = reader.csv(
        list(map(_escape_glob, files)), multiLine=multi_line, lineSep="\n"
    )
    trim_exprs = {
        names[-1]: rf"nullif(regexp_replace({quoted(names[-1])}, r'\r\z', ''), '')",
        MALFORMED_RECORD_COLUMN: rf"trim(BOTH '\r\n' FROM {MALFORMED_RECORD_COLUMN})",
    }
    return with_sql_columns(records, trim_exprs).filter(
        f"{MALFORMED_RECORD_COLUMN} IS DISTINCT FROM ''"
    )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    """Group file paths by header line. The result is no larger than Spark's own file listing.

    For a small number of files, only the first line of each is read. That costs one Spark job per file,
    so larger sets are scanned together.
    """
    lines = spark.read.text(path, lineSep="\n")
    if len(files := lines.inputFiles()) <= _MAX_FILES_FOR_HEADER_PROBE:
        lines_by_file = {
            file: spark.read.text(_escape_glob(unquote(file)), lineSep="\n")
            for file in files
        }
        headers = [
            (file, line)
            for file, df in lines_by_file.items()
            for (line,) in df.filter(_NOT_BLANK).take(1)
        ]
    else:
        first_blocks = lines.filter(f"_metadata.file_block_start = 0 AND {_NOT_BLANK}")
        indexed_lines = first_blocks.selectExpr(
            "_metadata.file_path AS file",
            "monotonically_increasing_id() AS place",
            "value",
        )
        headers = (
            indexed_lines.groupBy("file").agg(F.min_by("value", "place")).collect()
        )
    files_by_header = defaultdict(list)
    for file, header in sorted(headers):
        files_by_header[header.removesuffix("\r")].append(unquote(file))
    return list(files_by_header.items())


def _escape_glob(file: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", file)


def normalize_ids(df: DataFrame, column: str = "player_id") -> DataFrame:
    """Cast IDs to strings, normalizing integer values so that ``1``, ``01`` and ``1.0`` match."""
    id_string = f"string({quoted(column)})"
    digits = (
        rf"nullif(regexp_extract({id_string}, r'\A\s*([+-]?[0-9]+)(\.0*)?\s*\z'), '')"
    )
    return with_sql_columns(
        df, {column: f"coalesce(string(try_cast({digits} AS bigint)), {id_string})"}
    )


def unreadable_values(df: DataFrame, parsed_columns: Mapping[str, Column]) -> DataFrame:
    """Return each ``column`` and non-null ``value`` that parses to null, with its row count in ``rows``."""
    parse_failures = [
        F.struct(
            F.lit(name).alias("column"),
            F.when(parsed.isNull(), F.col(quoted(name))).alias("value"),
        )
        for name, parsed in parsed_columns.items()
    ]
    return (
        df.select(F.inline(F.array(*parse_failures)))
        .dropna()
        .groupBy("column", "value")
        .agg(*aliased_exprs(rows="count(*)"))
    )


def cast_numeric_columns(
    df: DataFrame, columns: Iterable[str], or_text: Iterable[str] = ()
) -> DataFrame:
    """Cast string columns to ``bigint`` if all their numeric values are integer literals, otherwise to ``double``.

    Non-numeric values become null, except in ``or_text`` columns, which remain strings if they contain any.
    Columns missing from ``df`` are skipped. Unlisted columns are unchanged, so ``007`` keeps its leading zeros.
    """
    or_text = list(or_text)
    names = [name for name in dict.fromkeys([*columns, *or_text]) if name in df.columns]

    def infer_type_sql(name: str) -> str:
        column = quoted(name)
        numeric_count = f"count(try_cast({column} AS double))"
        # Failed casts are slow, so skip the bigint cast for values with a decimal point.
        integer_count = (
            f"count(if(contains({column}, '.'), NULL, try_cast({column} AS bigint)))"
        )
        return f"""CASE WHEN {name in or_text} AND {numeric_count} < count({column}) THEN 'string'
            WHEN {integer_count} < {numeric_count} THEN 'double' ELSE 'bigint' END"""

    types = df.agg(
        *aliased_exprs({name: infer_type_sql(name) for name in names})
    ).first()
    return with_sql_columns(
        df, {name: f"try_cast({quoted(name)} AS {types[name]})" for name in names}
    )


def write_csv(df: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write a directory of CSV part files, each with a header. Reading them in name order preserves row order."""
    writer = df.write.options(
        timestampNTZFormat=_TIME_FORMAT,
        timestampFormat=f"{_TIME_FORMAT}XXX",
        **_CSV_OPTIONS,
    )
    with (
        replacing(df.sparkSession, path) if replace else nullcontext(path)
    ) as output_dir:
        writer.csv(output_dir)
