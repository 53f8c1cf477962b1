"""Player name normalization for case-, accent- and whitespace-insensitive matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return " ".join(unaccented.lower().split())


def normalize_name_column(column: str) -> Column:
    """Normalize names for matching. Spark lacks Unicode decomposition, so a pandas UDF handles each distinct name."""

    @F.pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(
            {name: _normalize_name(name) for name in names.dropna().unique()}
        ).astype("string")

    return normalize_udf(column)


def abbreviate_first_name(column: str) -> Column:
    """Abbreviate a normalized name as sportsbooks do: ``ana lopez`` becomes ``a. lopez``."""
    return F.regexp_replace(column, r"^([^ ])[^ ]*", "$1.")
