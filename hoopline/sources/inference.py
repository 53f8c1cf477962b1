"""Infer the types of string columns from all of their values.

Each value sets the bit of the first type it matches. Bits are combined with bitwise OR, which is independent of
row order and partitioning, so only one small bitmask per column is shuffled. Null and empty values set no bit.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import select_columns, quoted
from hoopline.functions.parsing import parse_datetime, parse_strictly
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import stage

_BIGINT = 1
_DOUBLE = 2
_DATE = 4
_TIMESTAMP = 8
_STRING = 16

# The value types each column type accepts, narrowest first. Any other combination falls back to string.
_TYPE_BITMASKS = {
    "bigint": _BIGINT,
    "double": _BIGINT | _DOUBLE,
    "date": _DATE,
    "timestamp": _DATE | _TIMESTAMP,
}

_NUMBER_PATTERN = r"\A([+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?|NaN)\z"


def profile_columns(fields: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Aggregate ``column_name`` and ``value`` rows into one profile per file and column.

    ``filled`` counts non-empty values, and ``text_fields`` counts those that are not numbers, dates or timestamps.
    ``column_type`` is inferred per file and ``common_type`` across all files; each is null if there are no values.
    """
    column_stats = stage(
        fields.withColumn("bit", _type_bit("value"))
        .groupBy(*file_key, "column_name")
        .agg(
            F.count("bit").alias("filled"),
            F.count_if(F.col("bit") == _STRING).alias("text_fields"),
            F.bit_or("bit").alias("bits"),
        )
    )
    common_types = column_stats.groupBy("column_name").agg(
        _type_name(F.bit_or("bits")).alias("common_type")
    )
    column_type = _type_name(F.col("bits")).alias("column_type")
    profiles = join_lookup(column_stats, common_types, ["column_name"])
    return profiles.select(
        *file_key, "column_name", "filled", "text_fields", column_type, "common_type"
    )


def infer_common_types(
    dfs: Sequence[DataFrame], columns: Collection[str]
) -> dict[str, str]:
    """Infer a common Spark type across ``dfs`` for each string column in ``columns``.

    Timestamps are inferred as ``timestamp_ntz``. Columns without values remain strings.
    """
    string_dfs = [
        select_columns(df, (name for name in columns if (name, "string") in df.dtypes))
        for df in dfs
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        string_dfs,
    )
    if not combined_df.columns:
        return {}
    inferred_types = combined_df.agg(
        *(_type_name(F.bit_or(_type_bit(name))) for name in combined_df.columns)
    ).first()
    spark_types = {None: "string", "timestamp": "timestamp_ntz"}
    return {
        name: spark_types.get(dtype, dtype)
        for name, dtype in zip(combined_df.columns, inferred_types)
    }


def _type_bit(column: str) -> Column:
    value = F.col(quoted(column))
    return (
        F.when(
            value.rlike(_NUMBER_PATTERN),
            F.nvl2(parse_strictly(column, "bigint"), F.lit(_BIGINT), F.lit(_DOUBLE)),
        )
        .when(parse_strictly(column, "date").isNotNull(), _DATE)
        .when(parse_datetime(column).isNotNull(), _TIMESTAMP)
        .when(value != "", _STRING)
    )


def _type_name(bits: Column) -> Column:
    candidates = [
        F.when(bits.bitwiseOR(mask) == mask, name)
        for name, mask in _TYPE_BITMASKS.items()
    ]
    return F.coalesce(*candidates, F.when(bits.isNotNull(), "string"))
