"""Whole-table column transforms driven by the schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.functions.dates import ntz


def drop_blank(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn empty strings into NULL in ``columns``, then drop rows with a NULL there.

    Only the exact empty string counts as blank; ``' '`` is kept.
    """
    cleaned = df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})
    return cleaned.na.drop("any", subset=list(columns))


def normalize_types(df: DataFrame) -> DataFrame:
    """Keep text columns as text and turn every other column into a double.

    Numbers keep their value, dates become days since 1970-01-01 and
    timestamps seconds since 1970-01-01 00:00:00 (zone-free). One ``select``.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        kind = field.dataType
        if isinstance(kind, T.StringType):
            out = c
        elif isinstance(kind, T.DateType):
            out = F.unix_date(c).cast("double")
        elif isinstance(kind, T.TimestampNTZType):
            micros = F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), c)
            out = micros.cast("double") / F.lit(1_000_000.0)
        elif isinstance(kind, T.TimestampType):
            out = F.unix_micros(c).cast("double") / F.lit(1_000_000.0)
        elif isinstance(kind, T.BooleanType):
            out = c.cast("int").cast("double")
        else:
            out = c.cast("double")
        cols.append(out.alias(field.name))
    return df.select(*cols)
