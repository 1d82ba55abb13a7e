"""The mapping audit: campaigns whose variable mappings are missing or odd.

The audit scope is the campaigns with a matching first-survey title that
recently recruited active members of one country. For each source variable
it reports

* count deviations: variables whose row count differs from the count of a
  reference variable in the expected panel;
* missing campaigns: campaigns in scope that do not map the variable;
* minority mappings: campaigns mapping the variable to another destination
  than the one most rows use;
* panel corrections: for each panel among the minority rows, one campaign
  to change and the expected panel.

The extract is computed once and reused by all four checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.config import AuditConfig
from panelcraft.functions.dates import within_months
from panelcraft.operators.ordering import number_rows
from panelcraft.operators.aggregates import (
    baseline_count,
    first_distinct,
    first_per_group,
    majority_value,
    missing_items,
    missing_pairs,
)
from panelcraft.sources.tables import PanelTables

EXTRACT_COLUMNS = ("source_var", "dest_var", "panel", "campaign")


def _scope_members(tables: PanelTables, cfg: AuditConfig, by_country: bool) -> DataFrame:
    m = tables.members
    cond = (F.col("p_estado") == F.lit(cfg.status)) & within_months(
        "p_fecha_registro", cfg.as_of, cfg.lookback_months)
    if by_country:
        cond = cond & F.col("p_pais").isNotNull()
    else:
        cond = cond & (F.col("p_pais") == F.lit(cfg.country))
    cols = ["p_id", "p_cam_id"] + (["p_pais"] if by_country else [])
    return m.where(cond).select(*cols)


def _extract(tables: PanelTables, cfg: AuditConfig, by_country: bool) -> DataFrame:
    members = _scope_members(tables, cfg, by_country)
    panels = tables.member_panels.select("ppa_p_id", F.col("pa_nombre").alias("panel"))
    group = ["p_pais"] if by_country else []
    # Reduce the member side to distinct (campaign id, panel) before meeting
    # the mapping lookup, so members never multiply against mappings.
    member_side = (members.join(panels, members["p_id"] == panels["ppa_p_id"], "left")
                   .select(*group, "p_cam_id", "panel").distinct())
    campaigns = (tables.campaigns
                 .where(F.col("cam_primera_encuesta_sm2_desk_title").like(cfg.title_pattern))
                 .select("cam_id", F.col("cam_nombre").alias("campaign"),
                         F.col("cam_primera_encuesta_co_id").alias("co_id")))
    scoped = campaigns.join(member_side, campaigns["cam_id"] == member_side["p_cam_id"], "inner")
    mappings = tables.connector_mappings.select(
        "comp_co_id", F.col("comp_source_var_name").alias("source_var"),
        F.col("vd_nombre").alias("dest_var"))
    joined = scoped.join(mappings, scoped["co_id"] == mappings["comp_co_id"], "left")
    cols = ([F.col("p_pais").alias("country")] if by_country else []) + list(EXTRACT_COLUMNS)
    return joined.select(*cols).distinct()


def mapping_extract(tables: PanelTables, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """Distinct (source_var, dest_var, panel, campaign) of the audit scope.

    Scope members have status ``cfg.status``, country exactly ``cfg.country``
    and registered at or after ``cfg.as_of`` minus ``cfg.lookback_months``.
    Scope campaigns match ``cfg.title_pattern`` (SQL LIKE, case-sensitive).
    A campaign without mappings gives NULL mapping columns and a member
    without panels a NULL panel.
    """
    return _extract(tables, cfg, by_country=False)


def mapping_extract_by_country(tables: PanelTables, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """:func:`mapping_extract` for every non-NULL member country at once,
    with a leading ``country`` column (exact text)."""
    return _extract(tables, cfg, by_country=True)


def destinations_per_variable(extract: DataFrame) -> DataFrame:
    """Distinct destinations per source variable; NULL counts as one of each."""
    return extract.groupBy("source_var").agg(
        F.count_distinct(F.struct("dest_var")).alias("n_destinations"))


def destination_counts(extract: DataFrame) -> DataFrame:
    """Extract rows per (source_var, dest_var); NULL forms its own group."""
    return extract.groupBy("source_var", "dest_var").agg(F.count(F.lit(1)).alias("n"))


def ordered_destination_counts(extract: DataFrame) -> DataFrame:
    """:func:`destination_counts` numbered by (source_var, dest_var), NULLs
    first, in that order.

    Positions come from a distributed sort (:func:`number_rows`), not from a
    window without partitions, which would pass every row through one task.
    """
    counts = destination_counts(extract)
    order = [F.col("source_var").asc_nulls_first(), F.col("dest_var").asc_nulls_first()]
    numbered = number_rows(counts, order, "pos")
    return (numbered.select(F.col("pos").cast("int").alias("pos"), "source_var", "dest_var", "n")
            .orderBy("pos"))


def reference_variable(extract: DataFrame, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """One row: the smallest non-NULL source variable in the expected panel."""
    if cfg.reference_var is not None:
        return extract.sparkSession.range(1).select(F.lit(cfg.reference_var).alias("reference_var"))
    return first_distinct(extract, "source_var", F.col("panel") == F.lit(cfg.expected_panel))


def baseline(extract: DataFrame, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """One row: the reference variable and its row count in the expected panel."""
    return baseline_count(extract, "source_var", F.col("panel") == F.lit(cfg.expected_panel),
                          cfg.reference_var)


def count_deviation(extract: DataFrame, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """Variables whose row count ``n`` differs from the baseline, once per
    extract row of the variable, with that row's campaign.

    The baseline counts the expected panel only while ``n`` counts all
    panels, so the reference variable can flag itself; with no rows in the
    expected panel the baseline is 0 and every variable is flagged.
    """
    expected = baseline(extract, cfg).select("baseline").scalar()
    counts = extract.groupBy("source_var").agg(F.count(F.lit(1)).alias("n"))
    flagged = counts.where(F.col("n") != expected)
    rows = extract.select(F.col("source_var").alias("__sv"), "campaign")
    out = flagged.join(rows, flagged["source_var"].eqNullSafe(rows["__sv"]), "inner")
    return out.select("source_var", "n", "campaign")


def missing_campaigns(extract: DataFrame) -> DataFrame:
    """Per source variable, the sorted ``", "``-joined campaigns that do not map it.

    The universe is every campaign of the extract, a NULL campaign written
    ``NA``; a campaign whose only rows have no variable stays in it and is
    missing for every variable. Fully mapped variables are omitted.
    """
    missing = missing_items(extract, "source_var", "campaign")
    return (missing.where(F.size("missing") > 0)
            .select("source_var", F.array_join("missing", ", ").alias("missing_campaigns")))


def missing_campaign_pairs(extract: DataFrame) -> DataFrame:
    """One row per (source_var, campaign) with no mapping: the long form of
    :func:`missing_campaigns`."""
    return missing_pairs(extract, "source_var", "campaign")


def missing_campaigns_by_country(extract_by_country: DataFrame) -> DataFrame:
    """:func:`missing_campaigns` with the universe and lists built per country."""
    missing = missing_items(extract_by_country, "source_var", "campaign", within=["country"])
    return missing.select("country", "source_var",
                          F.array_join("missing", ", ").alias("missing_campaigns"))


def majority_destinations(extract: DataFrame) -> DataFrame:
    """Per source variable, the non-NULL destination on most extract rows
    (ties to the smallest in binary order)."""
    return majority_value(extract, "source_var", "dest_var", "majority_dest")


def minority_rows(extract: DataFrame) -> DataFrame:
    """Extract rows whose non-NULL destination differs from their variable's majority."""
    majority = majority_destinations(extract)
    rows = extract.where(F.col("source_var").isNotNull() & F.col("dest_var").isNotNull())
    return (rows.join(majority, "source_var", "inner")
            .where(F.col("dest_var") != F.col("majority_dest"))
            .select(*EXTRACT_COLUMNS))


def minority_mappings(extract: DataFrame) -> DataFrame:
    """Distinct (source_var, dest_var, campaign) of the minority rows."""
    return minority_rows(extract).select("source_var", "dest_var", "campaign").distinct()


def panel_corrections(extract: DataFrame, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """For each panel among the minority rows: its first campaign by
    (source_var, campaign), NULLs first, and the expected panel.

    The panel itself is never tested, so the expected panel can be advised
    to move to itself, and a campaign in a wrong panel whose mappings agree
    with the majority is not reported.
    """
    first = first_per_group(minority_rows(extract), "panel", "campaign", ["source_var", "campaign"])
    return first.select("campaign", F.col("panel").alias("current_panel"),
                        F.lit(cfg.expected_panel).alias("correct_panel"))


AUDIT_REPORT_COLUMNS = ("report", "source_var", "dest_var", "campaign", "n",
                        "missing_campaigns", "current_panel", "correct_panel")


def audit_reports(extract: DataFrame, cfg: AuditConfig = AuditConfig()) -> dict[str, DataFrame]:
    """The four checks over one extract, by report name."""
    return {
        "count_deviation": count_deviation(extract, cfg),
        "missing_campaigns": missing_campaigns(extract),
        "minority_mappings": minority_mappings(extract),
        "panel_corrections": panel_corrections(extract, cfg),
    }


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports in one table, tagged by ``report``; absent columns are NULL."""
    types = {"n": "bigint"}
    out = None
    for name, df in reports.items():
        cols = [F.lit(name).alias("report")]
        for c in AUDIT_REPORT_COLUMNS[1:]:
            kind = types.get(c, "string")
            cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out
