"""Access to the panel's source tables: Parquet or CSV under one root, or a database."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelcraft.sources.csv import COMMA, CsvDialect, read_csv
from panelcraft.sources.jdbc import read_jdbc
from panelcraft.sources.schemas import SCHEMAS

# Opens a table by session, root and name.
TableReader = Callable[[SparkSession, str, str], DataFrame]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one panel table with its declared schema.

    The scan is lazy: Catalyst prunes columns and pushes filters into the
    Parquet reader, so callers select and filter freely afterwards.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def csv_tables(dialect: CsvDialect = COMMA) -> TableReader:
    """Reads the tables from ``<root>/<name>.csv``, a file or a folder of files."""
    return lambda spark, root, name: read_csv(spark, f"{root.rstrip('/')}/{name}.csv", SCHEMAS[name], dialect)


# Numeric columns that split the growing tables into ranges of about equal size.
RANGE_COLUMNS = {
    "members": "p_id", "member_events": "evt_id", "member_attributes": "pv_p_id", "devices": "pdev_id",
    "geo_states": "id", "device_activity": "panelist_key", "member_panels": "ppa_p_id", "device_logins": "login_id",
}


def database_tables(partition_columns: Mapping[str, str] | None = None,
                    options: Mapping[str, str] | None = None, quote: str = '"') -> TableReader:
    """Reads the tables from the database whose JDBC address is the root.

    Growing tables are read in parallel ranges of a numeric column:
    :data:`RANGE_COLUMNS`, or the one that ``partition_columns`` names. Filters
    stay in Spark, since a database may hold texts for equal that differ in
    case or trailing blanks. Pass ``pushDownPredicate`` among the options to send them.
    """
    columns = RANGE_COLUMNS | dict(partition_columns or {})
    options = {"pushDownPredicate": "false"} | dict(options or {})
    return lambda spark, url, name: read_jdbc(spark, url, name, SCHEMAS[name], columns.get(name), options=options, quote=quote)


class PanelTables:
    """Lazily opened panel tables of one data root, Parquet unless ``reader`` says otherwise.

    Attribute access returns the table as a ``DataFrame``; each is opened once
    per instance, so plans built from one instance share their scans.
    """

    def __init__(self, spark: SparkSession, root: str, reader: TableReader = read_table):
        self.spark = spark
        self.root = root
        self.reader = reader

    def table(self, name: str) -> DataFrame:
        return self.reader(self.spark, self.root, name)

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def member_events(self) -> DataFrame:
        return self.table("member_events")

    @cached_property
    def member_attributes(self) -> DataFrame:
        return self.table("member_attributes")

    @cached_property
    def devices(self) -> DataFrame:
        return self.table("devices")

    @cached_property
    def daily_activity(self) -> DataFrame:
        return self.table("daily_activity")

    @cached_property
    def geo_states(self) -> DataFrame:
        return self.table("geo_states")

    @cached_property
    def device_activity(self) -> DataFrame:
        return self.table("device_activity")

    @cached_property
    def mail_events(self) -> DataFrame:
        return self.table("mail_events")

    @cached_property
    def member_panels(self) -> DataFrame:
        return self.table("member_panels")

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")

    @cached_property
    def connector_mappings(self) -> DataFrame:
        return self.table("connector_mappings")

    @cached_property
    def mapping_snapshots(self) -> DataFrame:
        return self.table("mapping_snapshots")

    @cached_property
    def device_logins(self) -> DataFrame:
        return self.table("device_logins")
