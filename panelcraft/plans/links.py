"""Rows whose ids lead nowhere, before joins silently drop or blank them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.sources.tables import PanelTables

# Each child column with the parent column that it refers to.
LINKS = {
    "member_events.evt_p_id": "members.p_id",
    "member_attributes.pv_p_id": "members.p_id",
    "devices.pdev_p_id": "members.p_id",
    "member_panels.ppa_p_id": "members.p_id",
    "daily_activity.panelist_code": "members.p_codigo",
    "geo_states.panelist_code": "members.p_codigo",
    "mail_events.mail_tags_panelist": "members.p_codigo",
    "device_activity.panelist_key": "members.panelist_key",
    "members.p_ub_id": "locations.ub_id",
    "members.p_cam_id": "campaigns.cam_id",
    "campaigns.cam_primera_encuesta_co_id": "connector_mappings.comp_co_id",
}


def _plain(value: Column) -> Column:
    """A text without spaces at its ends, with A-Z in lower case."""
    return F.translate(F.trim(value), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def link_counts(tables: PanelTables, child: str, parent: str) -> DataFrame:
    """One row about a link: ``total`` child rows, those ``missing`` a value, and
    the ``orphans`` whose value no parent has, with their distinct values. The
    ``mendable`` ones would match but for case or spaces at their ends."""
    (table, column), (other, key) = child.split("."), parent.split(".")
    values = tables.table(table).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    parents = tables.table(other).select(F.col(key).alias("value")).where("value IS NOT NULL").distinct()
    found = values.join(parents.withColumn("found", F.lit(True)), "value", "left")
    mend = F.lit(False)
    if dict(parents.dtypes)["value"] == "string":
        plain = parents.select(_plain(F.col("value")).alias("plain")).distinct().withColumn("near", F.lit(True))
        found = found.withColumn("plain", _plain(F.col("value"))).join(plain, "plain", "left")
        mend = F.col("near").isNotNull()
    orphan = F.col("value").isNotNull() & F.col("found").isNull()

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    return found.agg(rows(F.lit(True)).alias("total"), rows(F.col("value").isNull()).alias("missing"), rows(orphan).alias("orphans"),
                     F.count(F.when(orphan, 1)).alias("orphan_values"), rows(orphan & mend).alias("mendable")).select(
        F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*")


def link_audit(tables: PanelTables) -> DataFrame:
    """:func:`link_counts` of every link in :data:`LINKS`."""
    return reduce(DataFrame.unionByName, [link_counts(tables, child, parent) for child, parent in LINKS.items()])
