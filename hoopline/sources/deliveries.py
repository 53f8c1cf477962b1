"""Parse tables of delivered CSV files, stored as one whole file per row, into typed rows.

Every file has its own header, so Spark's CSV reader cannot be used. Files are split into records and
fields with regular expressions on the executors, and columns are resolved by name for each file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import with_sql_columns, aliased_exprs
from hoopline.functions.parsing import parse_strictly
from hoopline.sources.tables import repartition_small_input, write_report, write_table
from hoopline.sources.workspace import cached

# RFC 4180 fields and non-empty records. Possessive quantifiers keep matching linear on long notes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_CONTENT_WITHOUT_BOM = (
    r"if(startswith(content, '\uFEFF'), substring(content, 2), coalesce(content, ''))"
)


@dataclass(frozen=True)
class FileSchema:
    """Column types and required columns for one kind of file."""

    kind: str
    types: Mapping[str, str]
    required: tuple[str, ...]


LOG_FILE_SCHEMA = FileSchema(
    kind="game_logs",
    types={
        "game_date": "date",
        "player_id": "bigint",
        "player_name": "string",
        "team": "string",
        "opponent": "string",
        "minutes": "bigint",
        "points": "bigint",
        "rebounds": "bigint",
        "assists": "bigint",
        "threes": "bigint",
        "note": "string",
    },
    required=(
        "game_date",
        "player_id",
        "player_name",
        "team",
        "opponent",
        "minutes",
        "points",
    ),
)

BOARD_FILE_SCHEMA = FileSchema(
    kind="prop_board",
    types={
        "player_id": "bigint",
        "player_name": "string",
        "market": "string",
        "line": "double",
        "over_odds": "bigint",
        "under_odds": "bigint",
        "sportsbook": "string",
        "injury_note": "string",
    },
    required=("player_id", "market", "line"),
)


def check_headers(files: DataFrame, schema: FileSchema) -> DataFrame:
    """Return one row per file with its missing required columns and whether it is accepted."""
    return _with_missing_columns(files, schema).selectExpr(
        f"'{schema.kind}' AS kind",
        "file_id",
        "file_name",
        "array_join(missing, ', ') AS missing_columns",
        "size(missing) = 0 AS accepted",
    )


def split_records(files: DataFrame, schema: FileSchema) -> DataFrame:
    """Split accepted files into data records, numbered from 1 per file, each with its header and fields."""
    accepted_files = _with_missing_columns(files, schema).filter("size(missing) = 0")
    records = accepted_files.selectExpr(
        "file_id",
        "header",
        f"posexplode(regexp_extract_all({_CONTENT_WITHOUT_BOM}, r'{_RECORD_PATTERN}', 0)) AS (row_no, record)",
    )
    return records.filter("row_no > 0").selectExpr(
        "file_id",
        "bigint(row_no) AS row_no",
        "header",
        f"{_split_fields_sql('record')} AS fields",
    )


def split_fields(files: DataFrame) -> DataFrame:
    """Explode well-formed records into one row per field, with ``file_id``, ``column_name`` and ``value``.

    No columns are required. The header is treated as a record of nulls, so columns without data are included.
    """
    records = _with_header(files).selectExpr(
        "file_id",
        "header",
        f"posexplode(regexp_extract_all({_CONTENT_WITHOUT_BOM}, r'{_RECORD_PATTERN}', 0)) AS (row_no, record)",
    )
    parsed_records = with_sql_columns(records, fields=_split_fields_sql("record"))
    values_sql = "if(row_no > 0 AND size(fields) = size(header), fields, array())"
    return parsed_records.selectExpr(
        "file_id", f"inline(arrays_zip(header, {values_sql})) AS (column_name, value)"
    )


def cast_records(records: DataFrame, schema: FileSchema) -> DataFrame:
    """Cast well-formed records to the schema's types. Unknown columns go into the ``extra_columns`` map."""

    def get_field_sql(name: str) -> str:
        return f"nullif(get(fields, int(array_position(header, {name})) - 1), '')"

    known_columns = ", ".join(f"'{name}'" for name in schema.types)
    extra_columns = f"array_except(header, array({known_columns}))"
    untyped_df = records.filter("size(fields) = size(header)").select(
        "file_id",
        "row_no",
        *aliased_exprs({name: get_field_sql(f"'{name}'") for name in schema.types}),
        *aliased_exprs(
            extra_columns=f"map_from_arrays({extra_columns}, transform({extra_columns}, name -> {get_field_sql('name')}))"
        ),
    )
    return untyped_df.withColumns(
        {name: parse_strictly(name, dtype) for name, dtype in schema.types.items()}
    )


def load_delivery(files: DataFrame, schema: FileSchema, output_dir: str) -> DataFrame:
    """Write ``rows``, ``rejected_files`` and ``rejected_records`` under ``output_dir``; return the rows."""
    rejected_files = (
        check_headers(files, schema).filter("NOT accepted").drop("accepted")
    )
    write_report(
        rejected_files,
        f"{output_dir}/rejected_files",
        f"{schema.kind} files lack required columns",
    )
    with cached(split_records(repartition_small_input(files), schema)) as records:
        malformed_records = records.filter("size(fields) != size(header)")
        write_report(
            malformed_records,
            f"{output_dir}/rejected_records",
            f"{schema.kind} records do not fit their header",
        )
        return write_table(
            cast_records(records, schema), f"{output_dir}/rows", replace=True
        )


def _with_header(files: DataFrame) -> DataFrame:
    first_records = with_sql_columns(
        files, record=f"regexp_extract({_CONTENT_WITHOUT_BOM}, r'{_RECORD_PATTERN}', 0)"
    )
    return with_sql_columns(first_records, header=_split_fields_sql("record")).drop(
        "record"
    )


def _with_missing_columns(files: DataFrame, schema: FileSchema) -> DataFrame:
    return _with_header(files).withColumn(
        "missing", F.array_except(F.lit(sorted(schema.required)), "header")
    )


def _split_fields_sql(record: str) -> str:
    """Build SQL that splits a record into unquoted fields. Most records have no quotes and use a plain split."""
    return f"""if(
        contains({record}, '"'),
        transform(
            regexp_extract_all({record} || ',', r'({_FIELD_PATTERN}),', 1),
            field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)
        ),
        split({record}, ',', -1)
    )"""
