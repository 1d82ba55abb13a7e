"""The mapping audit of every day that has a copy of the mappings, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.config import AuditConfig
from panelcraft.operators.aggregates import missing_pairs
from panelcraft.session import materialize
from panelcraft.sources.tables import PanelTables

FINDING = ("report", "source_var", "dest_var", "campaign", "panel")


def extracts(tables: PanelTables, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """The audit's extract of each ``run_date``: that day's copy of the mappings,
    and the members who had registered within the lookback by its first instant.

    ``cfg.as_of`` and ``cfg.run_date`` don't count here.
    """
    dates = tables.mapping_snapshots.select(F.col("snapshot_date").alias("run_date")).distinct()
    start = F.col("run_date").cast("timestamp_ntz")
    scope = tables.members.where((F.col("p_estado") == cfg.status) & (F.col("p_pais") == cfg.country))
    recent = ((F.col("p_fecha_registro") <= start)
              & (F.col("p_fecha_registro") >= start - F.make_ym_interval(F.lit(0), F.lit(cfg.lookback_months))))
    panels = tables.member_panels.select("ppa_p_id", F.col("pa_nombre").alias("panel"))
    first = dates.agg(F.min("run_date")).scalar().cast("timestamp_ntz") - F.make_ym_interval(F.lit(0), F.lit(cfg.lookback_months))
    scope = scope.where(F.col("p_fecha_registro") >= first)
    # A member counts on few run dates. Days and panels are made distinct before they meet the mappings.
    days = scope.select("p_id", "p_cam_id", F.to_date("p_fecha_registro").alias("registered"), "p_fecha_registro").select(
        "p_id", "p_cam_id", "p_fecha_registro", F.explode(F.sequence(
            "registered", F.date_add("registered", 31 * cfg.lookback_months + 1))).alias("run_date"))
    members = days.join(dates, "run_date").where(recent)
    recruiting = (members.join(panels, members["p_id"] == panels["ppa_p_id"], "left")
                  .select("run_date", F.col("p_cam_id").alias("cam_id"), "panel").distinct())
    campaigns = tables.campaigns.where(F.col("cam_primera_encuesta_sm2_desk_title").like(cfg.title_pattern)).select(
        "cam_id", F.col("cam_nombre").alias("campaign"), F.col("cam_primera_encuesta_co_id").alias("comp_co_id"))
    mappings = tables.mapping_snapshots.select(
        F.col("snapshot_date").alias("run_date"), "comp_co_id", F.col("comp_source_var_name").alias("source_var"),
        F.col("vd_nombre").alias("dest_var")).distinct()
    return (recruiting.join(campaigns, "cam_id").join(mappings, ["run_date", "comp_co_id"], "left")
            .select("run_date", "source_var", "dest_var", "panel", "campaign").distinct())


def findings(extract: DataFrame, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """The distinct findings of the four checks for each ``run_date`` of :func:`extracts`."""
    expected = extract.where(F.col("panel") == cfg.expected_panel)
    reference = (F.lit(cfg.reference_var) if cfg.reference_var is not None else F.min("source_var")).alias("reference")
    references = expected.groupBy("run_date").agg(reference)
    baseline = expected.join(references, "run_date").where("source_var = reference").groupBy("run_date").agg(
        F.count(F.lit(1)).alias("baseline"))
    counts = extract.groupBy("run_date", "source_var").agg(F.count(F.lit(1)).alias("n")).join(baseline, "run_date", "left")

    named = extract.where("source_var IS NOT NULL AND dest_var IS NOT NULL")
    majority = named.groupBy("run_date", "source_var").agg(F.mode("dest_var", True).alias("majority"))
    minority = named.join(majority, ["run_date", "source_var"]).where("dest_var != majority")
    found = {
        "count_deviation": counts.where(F.col("n") != F.coalesce("baseline", F.lit(0))).select("run_date", "source_var"),
        "missing_campaigns": missing_pairs(extract, "source_var", "campaign", within=["run_date"]),
        "minority_mappings": minority.select("run_date", "source_var", "dest_var", "campaign"),
        "panel_corrections": minority.select("run_date", "panel"),
    }
    rows = None
    for name, part in found.items():
        part = part.select("run_date", F.lit(name).alias("report"), *[
            F.col(c) if c in part.columns else F.lit(None).cast("string").alias(c) for c in FINDING[1:]])
        rows = part if rows is None else rows.unionByName(part)
    return rows.distinct()


def audit_trend(tables: PanelTables, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """Each run date's findings beside those of the run before: ``status`` is
    ``new``, ``old``, or ``gone`` if only the earlier run had it."""
    dates = tables.mapping_snapshots.select(F.col("snapshot_date").alias("run_date")).where("run_date IS NOT NULL").distinct()
    order = Window.orderBy("run_date")  # a row for each day
    runs = dates.select("run_date", F.lag("run_date").over(order).alias("previous_run_date")).where("previous_run_date IS NOT NULL")
    # Every check reads the extract, and each run's findings are read twice.
    found = materialize(findings(materialize(extracts(tables, cfg)), cfg))
    now = runs.join(found, "run_date").withColumn("now", F.lit(True))
    before = (runs.join(found.withColumnRenamed("run_date", "previous_run_date"), "previous_run_date").withColumn("now", F.lit(False)))
    status = (F.when(F.bool_and("now"), "new").when(F.bool_or("now"), "old").otherwise("gone")).alias("status")
    return (now.unionByName(before).groupBy("run_date", "previous_run_date", *FINDING).agg(status))
