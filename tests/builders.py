"""Small panel tables built by tests, written as Parquet under a scratch folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcraft.sources.schemas import SCHEMAS
from panelcraft.sources.tables import PanelTables, table_path


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark: SparkSession, root: str, **rows: list[tuple]) -> PanelTables:
    """Write every panel table under ``root``: the given rows, the rest empty."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.mode("overwrite").parquet(table_path(root, name))
    return PanelTables(spark, root)


def frame(spark: SparkSession, ddl: str, data: list[tuple]) -> DataFrame:
    return spark.createDataFrame(data, ddl)
