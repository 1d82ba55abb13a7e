"""Runnable jobs: each takes a Spark session and the folder holding the panel
tables (``<root>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that publish (snapshots, CSV exports, ingested tables) write under the
session's shared work folder (see :func:`panelcraft.session.work_root`) and
return what they published, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.config import (
    AGE_EDGES,
    AGE_LABELS,
    ANDROID_OTHER_BELOW,
    ANDROID_VERSIONS,
    INVITATION,
    PARTICIPATION,
    SENIORITY_EDGES,
    SENIORITY_LABELS,
    STANDARD_SURVEY,
    STATUS_FROZEN,
    AuditConfig,
    CohortConfig,
)
from panelcraft.functions.dates import age_years, as_date, calendar_months, date_lit, within_months
from panelcraft.functions.frames import drop_blank, normalize_types
from panelcraft.functions.labels import band, equals_flag, phase, recode, status_flag
from panelcraft.operators.aggregates import (
    activity_counts,
    activity_matrix,
    activity_matrix_wide,
    activity_total,
    first_per_group,
    join_values,
)
from panelcraft.operators.joins import attach_attributes, enrich, resolve_region
from panelcraft.plans import audit, churn, cohort, devices, funnel, links, mapping_history, meter, timelines, weights
from panelcraft.plans import audit_trend as trend
from panelcraft.session import materialize, staged_copies_removed, work_dir
from panelcraft.sources.csv import SEMICOLON_NA, read_csv, write_csv
from panelcraft.sources.schemas import MEMBER_ATTRIBUTES
from panelcraft.sources.sinks import export_dated, write_snapshot
from panelcraft.sources.tables import PanelTables, TableReader, read_table

COHORT = CohortConfig()
AUDIT = AuditConfig()

# Instant of the registration lookback example: one calendar month before
# it is 2022-04-30 18:45:00.
LOOKBACK_AS_OF = dt.datetime(2022, 5, 31, 18, 45, 0)


def _t(spark: SparkSession, root: str) -> PanelTables:
    return PanelTables(spark, root)


def _extract(spark: SparkSession, root: str, cfg: AuditConfig = AUDIT) -> DataFrame:
    return audit.mapping_extract(_t(spark, root), cfg)


# ------------------------------------------------------------- daily activity

def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (member code, day) rows of daily activity; codes compare exactly."""
    return _t(spark, root).daily_activity.select("panelist_code", "date").distinct()


def activity_counts_long(spark: SparkSession, root: str) -> DataFrame:
    """Rows per member code and dated day, repeats included."""
    return activity_counts(_t(spark, root).daily_activity, "panelist_code", "date")


def activity_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Dated daily activity rows per member code."""
    return activity_total(_t(spark, root).daily_activity, "panelist_code", "date")


def activity_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Per member code, counts of each report day as a fixed array, and their total."""
    return activity_matrix(_t(spark, root).daily_activity, "panelist_code", "date",
                           COHORT.activity_start, COHORT.activity_days)


def activity_matrix_observed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per member code, one count column per date occurring in the data, and the total."""
    return activity_matrix_wide(_t(spark, root).daily_activity, "panelist_code", "date")


def cohort_semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity rows of cohort member codes, never duplicated."""
    return cohort.cohort_activity(_t(spark, root), COHORT)


# ------------------------------------------------------------- members

def status_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Frozen flag ("1" / "0") of every member."""
    m = _t(spark, root).members
    return m.select("p_id", status_flag("p_estado", STATUS_FROZEN).alias("frozen"))


def to_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Registration date of every member, with the birth date."""
    m = _t(spark, root).members
    return m.select("p_id", as_date("p_fecha_registro").alias("p_fecha_registro_date"),
                    "p_fecha_nacimiento")


def age_years_job(spark: SparkSession, root: str) -> DataFrame:
    """Age in whole 365.25-day years on the report date."""
    m = _t(spark, root).members
    return m.select("p_id", age_years("p_fecha_nacimiento", COHORT.as_of).alias("age"))


def age_band_job(spark: SparkSession, root: str) -> DataFrame:
    """Age band label of every member on the report date."""
    m = _t(spark, root).members
    age = age_years("p_fecha_nacimiento", COHORT.as_of)
    return m.select("p_id", band(age, AGE_EDGES, (None, *AGE_LABELS)).alias("age_band"))


def rule_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """The report's original age-range column, frozen flag overwritten by bands."""
    return cohort.age_range_rules(_t(spark, root).members, COHORT)


def normalize_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Members with text kept and every other column as a double."""
    return normalize_types(_t(spark, root).members)


def filter_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Members registered within one calendar month before a fixed instant."""
    m = _t(spark, root).members
    return (m.where(within_months("p_fecha_registro", LOOKBACK_AS_OF, 1))
            .select("p_id", "p_codigo", "p_fecha_registro"))


def region_lookup(spark: SparkSession, root: str) -> DataFrame:
    """First-level region name of every member, where a lookup exists."""
    t = _t(spark, root)
    return resolve_region(t.members, t.locations, COHORT.region_countries).select("p_id", "p_codigo", "region")


def enrich_merge(spark: SparkSession, root: str) -> DataFrame:
    """Members merged with geolocation states on member code, NULL matching NULL."""
    t = _t(spark, root)
    m = t.members.select("p_id", "p_codigo")
    g = t.geo_states.select("panelist_code", "state")
    return enrich(m, g, "p_codigo", "panelist_code", null_safe=True).select("p_id", "p_codigo", "state")


def attribute_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every member with both attribute groups' answers, one column per group."""
    t = _t(spark, root)
    out = attach_attributes(t.members.select("p_id"), t.member_attributes, "p_id", {
        "pv_valor": COHORT.main_attribute_ids, "sel": COHORT.sel_attribute_ids})
    return out.select("p_id", "pv_valor", "sel")


def left_join_chain(spark: SparkSession, root: str) -> DataFrame:
    """Members walked to their recruitment campaign and their panels."""
    t = _t(spark, root)
    m = t.members.select("p_id", "p_cam_id")
    c = t.campaigns.select("cam_id", "cam_nombre")
    p = t.member_panels.select("ppa_p_id", "pa_nombre")
    out = m.join(c, m["p_cam_id"] == c["cam_id"], "left")
    out = out.join(p, out["p_id"] == p["ppa_p_id"], "left")
    return out.select("p_id", "cam_nombre", "pa_nombre")


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Every member with an activated flag, 0 when missing."""
    return cohort.member_activation_flags(_t(spark, root), COHORT)


# ------------------------------------------------------------- events and cohort

def filter_in(spark: SparkSession, root: str) -> DataFrame:
    """Participation events with an activation outcome."""
    e = _t(spark, root).member_events
    cond = (F.col("evt_tipo") == F.lit(PARTICIPATION)) & F.col("evt_subtipo_participacion").isin(
        list(COHORT.activation_subtypes))
    return e.where(cond).select("evt_id", "evt_p_id", "enc_nombre", "evt_subtipo_participacion")


def typed_event_join(spark: SparkSession, root: str) -> DataFrame:
    """Recruitment invitations attached to the invited members."""
    inv = cohort.invitations(_t(spark, root), COHORT)
    return inv.select("evt_id", "p_id", "p_codigo", "enc_nombre", "evt_fecha_creacion")


def cohort_members(spark: SparkSession, root: str) -> DataFrame:
    """The distinct invited members."""
    return cohort.cohort_members(_t(spark, root), COHORT)


def cohort_activations(spark: SparkSession, root: str) -> DataFrame:
    """Activation events of the recruitment surveys."""
    return cohort.activations(_t(spark, root), COHORT)


def cohort_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Invitations, invited and activated members per recruitment survey."""
    return cohort.segment_summary(_t(spark, root), COHORT)


def presence_flag(spark: SparkSession, root: str) -> DataFrame:
    """Cohort codes flagged activated, one row per matching activation."""
    return cohort.activation_presence(_t(spark, root), COHORT)


def launch_phase(spark: SparkSession, root: str) -> DataFrame:
    """Soft or full launch of every invitation."""
    inv = cohort.invitations(_t(spark, root), COHORT)
    return inv.select("evt_id", phase("evt_fecha_creacion", COHORT.launch_cutoff).alias("launch"))


def test_arm_flag(spark: SparkSession, root: str) -> DataFrame:
    """1 for invitations to the A/B survey, else 0."""
    inv = cohort.invitations(_t(spark, root), COHORT)
    return inv.select("evt_id", equals_flag("enc_nombre", COHORT.ab_survey).alias("additional_test"))


def _tenure(spark: SparkSession, root: str) -> DataFrame:
    inv = cohort.invitations(_t(spark, root), COHORT)
    months = calendar_months(as_date("p_fecha_registro"), as_date("evt_fecha_creacion"))
    return inv.withColumn("number_of_months", months)


def tenure_months(spark: SparkSession, root: str) -> DataFrame:
    """Calendar months from registration to invitation."""
    return _tenure(spark, root).select("evt_id", "p_id", "number_of_months")


def seniority_band(spark: SparkSession, root: str) -> DataFrame:
    """Seniority class of every invitation's member tenure."""
    t = _tenure(spark, root)
    return t.select("evt_id", band("number_of_months", SENIORITY_EDGES, SENIORITY_LABELS).alias("seniority"))


def cohort_extract(spark: SparkSession, root: str) -> DataFrame:
    """Recruitment invitations with profile, attribute groups and newest device."""
    return cohort.cohort_extract(_t(spark, root), COHORT)


def cutoff_flags(spark: SparkSession, root: str) -> DataFrame:
    """Install-before and login-after flags of each invitation's newest devices."""
    rows = cohort.with_cutoff_flags(cohort.invitation_devices(_t(spark, root), COHORT), COHORT)
    return rows.select("evt_id", "pdev_id", "installed_before", "logged_in_after")


def geo_state_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation states of cohort members."""
    return cohort.geo_states_of_cohort(_t(spark, root), COHORT)


def meter_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Meter app status of cohort members known to the warehouse."""
    return cohort.meter_status_of_cohort(_t(spark, root), COHORT)


def mail_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Opens and clicks of recruitment mail per cohort code, zero-filled."""
    return cohort.mail_engagement(_t(spark, root), COHORT)


def open_click_flags(spark: SparkSession, root: str) -> DataFrame:
    """Opened / clicked marks (1 or NULL) per cohort code."""
    return cohort.open_click_flags(_t(spark, root), COHORT)


def union_rows(spark: SparkSession, root: str) -> DataFrame:
    """Openers and clickers of recruitment mail stacked and tagged."""
    return cohort.mail_lists(_t(spark, root), COHORT)


def primary_device(spark: SparkSession, root: str) -> DataFrame:
    """Most active smartphone of each cohort code."""
    return cohort.primary_device(_t(spark, root), COHORT)


def usage_class(spark: SparkSession, root: str) -> DataFrame:
    """Meter class of each cohort code from its primary smartphone's activity."""
    return cohort.usage_class(_t(spark, root), COHORT)


def meter_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Active meter days and the longest inactive run of each cohort code since the invitation."""
    return cohort.meter_gaps(_t(spark, root), COHORT)


def cohort_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Invitations, activations and first meter activity per recruitment survey and day."""
    return funnel.cohort_funnel(_t(spark, root), COHORT)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each survey's meter users who are still active, week by week."""
    return funnel.cohort_retention(_t(spark, root), COHORT)


def ab_test_effect(spark: SparkSession, root: str) -> DataFrame:
    """Conversion of the A/B survey against the standard survey of the same country."""
    return funnel.ab_test_effect(_t(spark, root), COHORT.ab_survey, STANDARD_SURVEY, COHORT)


def geo_state_at_invitation(spark: SparkSession, root: str) -> DataFrame:
    """Every invitation with the geolocation state in force at its time."""
    return timelines.geo_state_at_invitation(_t(spark, root), COHORT)


def mail_project_report(spark: SparkSession, root: str) -> DataFrame:
    """Mails sent, opened and clicked and members activated by each recruitment project."""
    return timelines.mail_project_report(_t(spark, root), COHORT)


def cohort_report(spark: SparkSession, root: str, cfg: CohortConfig = COHORT) -> DataFrame:
    """Build the cohort report and publish it as a snapshot table.

    ``cfg`` carries the run's parameters: the ``as_of`` date, the recruitment
    surveys, the install / login cutoff rules, the activity window and the
    lookup ids.
    """
    with staged_copies_removed(spark):
        report = cohort.cohort_report(_t(spark, root), cfg)
        return write_snapshot(report, "panel_cohort_report", work_dir(spark, "tables"))


def snapshot_sink(spark: SparkSession, root: str) -> DataFrame:
    """Publish the cohort extract as a snapshot twice; the table holds the last write."""
    extract = cohort.cohort_extract(_t(spark, root), COHORT)
    target = work_dir(spark, "tables")
    write_snapshot(extract, "panel_cohort_extract", target)
    return write_snapshot(extract, "panel_cohort_extract", target)


# ------------------------------------------------------------- devices and meter

def os_version_label(spark: SparkSession, root: str) -> DataFrame:
    """Android version name of every device's OS level."""
    d = _t(spark, root).devices
    label = recode("pdev_os", ANDROID_VERSIONS, (ANDROID_OTHER_BELOW, "Other"))
    return d.select("pdev_id", label.alias("android_vers"))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Each member's most recently created devices, ties kept."""
    d = cohort.newest_devices(_t(spark, root).devices)
    return d.select("pdev_id", "pdev_p_id", "pdev_creation_timestamp", "pdev_last_login_timestamp")


def group_max(spark: SparkSession, root: str) -> DataFrame:
    """Latest device creation and login time per member."""
    d = _t(spark, root).devices
    return d.groupBy("pdev_p_id").agg(F.max("pdev_creation_timestamp").alias("max_created"),
                                      F.max("pdev_last_login_timestamp").alias("max_login"))


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Meter activity of type all on smartphones after the start date key."""
    return meter.filtered_activity(_t(spark, root).device_activity, COHORT.meter)


def device_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Filtered smartphone activity rows per device."""
    return meter.device_row_counts(_t(spark, root).device_activity, COHORT.meter)


def attach_group_count(spark: SparkSession, root: str) -> DataFrame:
    """Filtered activity rows with their device's row count."""
    return meter.rows_with_device_count(_t(spark, root).device_activity, COHORT.meter)


def top_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Most active smartphone of each warehouse member."""
    return meter.primary_device_per_member(_t(spark, root).device_activity, COHORT.meter)


def device_activity_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the meter fact into a new clean partitioned table with a quarantine."""
    base = work_dir(spark, "ingest", fresh=True)
    return meter.ingest_device_activity(_t(spark, root).device_activity,
                                        f"{base}/device_activity", f"{base}/device_activity_quarantine")


def daily_active_members_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active meter members per valid day."""
    return meter.daily_active_members(_t(spark, root).device_activity)


def meter_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Meter readings joined into sessions of each member's device."""
    return timelines.meter_sessions(_t(spark, root).device_activity)


def meter_reach(spark: SparkSession, root: str) -> DataFrame:
    """Members reached in every range of 1, 7 and 28 days, from daily sketches saved first."""
    path = work_dir(spark, "daily_reach", fresh=True)
    timelines.save_daily_reach(_t(spark, root).device_activity, path)
    return timelines.reach(spark.read.parquet(path), date_lit("2022-02-15"), date_lit("2022-06-30"))


def meter_churn_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each active meter member's risk of falling silent within four weeks. The
    model learns from the four weeks before and is saved for later scoring."""
    tables, path = _t(spark, root), work_dir(spark, "churn_model", fresh=True)
    churn.train(tables, churn.SCORED_DAY - dt.timedelta(days=churn.WEEKS * 7)).write().save(path)
    return churn.score(tables, churn.load(path), churn.SCORED_DAY)


def panel_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the members who used the meter in May 2022, for the whole active panel."""
    return weights.panel_weights(_t(spark, root), dt.date(2022, 5, 1), dt.date(2022, 5, 31), COHORT)


def shared_device_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of members linked by shared phones."""
    return devices.shared_device_groups(_t(spark, root).device_logins)


# ------------------------------------------------------------- profile answers and text

def drop_blank_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile answers that are neither NULL nor empty."""
    return drop_blank(_t(spark, root).member_attributes, ["pv_valor"])


def csv_dialect(spark: SparkSession, root: str) -> DataFrame:
    """Profile answers written as semicolon text with NA for NULL, read back."""
    path = work_dir(spark, "exports/member_attributes_semicolon")
    write_csv(_t(spark, root).member_attributes, path, SEMICOLON_NA)
    return read_csv(spark, path, MEMBER_ATTRIBUTES, SEMICOLON_NA)


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation rows in the report's shape, date dropped."""
    g = _t(spark, root).geo_states
    return g.select(F.col("panelist_code").alias("p_codigo"), F.col("state").alias("geoloc_state"))


def filter_like(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns whose first-survey title matches the audit pattern."""
    c = _t(spark, root).campaigns
    return (c.where(F.col("cam_primera_encuesta_sm2_desk_title").like(AUDIT.title_pattern))
            .select("cam_id", "cam_nombre", "cam_primera_encuesta_sm2_desk_title"))


# ------------------------------------------------------------- mapping audit

def mapping_extract(spark: SparkSession, root: str) -> DataFrame:
    """Distinct mapping tuples of the audit scope."""
    return _extract(spark, root)


def destinations_per_variable(spark: SparkSession, root: str) -> DataFrame:
    """Distinct destinations per source variable."""
    return audit.destinations_per_variable(_extract(spark, root))


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows per (source variable, destination)."""
    return audit.destination_counts(_extract(spark, root))


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per-variable destination counts, numbered in (variable, destination) order."""
    return audit.ordered_destination_counts(_extract(spark, root))


def group_mode(spark: SparkSession, root: str) -> DataFrame:
    """Majority destination per source variable."""
    return audit.majority_destinations(_extract(spark, root))


def group_first(spark: SparkSession, root: str) -> DataFrame:
    """First campaign of each panel by (source variable, campaign)."""
    return first_per_group(_extract(spark, root), "panel", "campaign", ["source_var", "campaign"])


def group_string_agg(spark: SparkSession, root: str) -> DataFrame:
    """Sorted campaign list of each panel."""
    return join_values(_extract(spark, root), "panel", "campaign", "campaigns")


def first_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The audit's reference variable."""
    return audit.reference_variable(_extract(spark, root), AUDIT)


def baseline_count(spark: SparkSession, root: str) -> DataFrame:
    """Reference variable and its row count in the expected panel."""
    return audit.baseline(_extract(spark, root), AUDIT)


def count_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Variables whose row count differs from the baseline, with their campaigns."""
    return audit.count_deviation(_extract(spark, root), AUDIT)


def missing_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns in scope that do not map each source variable."""
    return audit.missing_campaigns(_extract(spark, root))


def missing_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Missing (source variable, campaign) pairs in long form."""
    return audit.missing_campaign_pairs(_extract(spark, root))


def minority_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Mappings whose destination differs from their variable's majority."""
    return audit.minority_mappings(_extract(spark, root))


def panel_corrections(spark: SparkSession, root: str) -> DataFrame:
    """One campaign to change per panel among the minority mappings."""
    return audit.panel_corrections(_extract(spark, root), AUDIT)


def audit_all_countries(spark: SparkSession, root: str) -> DataFrame:
    """Missing-campaign audit for every member country in one pass."""
    ex = audit.mapping_extract_by_country(_t(spark, root), AUDIT)
    return audit.missing_campaigns_by_country(ex)


def _export(reports: dict[str, DataFrame], folder: str, cfg: AuditConfig = AUDIT) -> DataFrame:
    named = {"variable_missing_campaign_df": "missing_campaigns", "output_df1": "minority_mappings",
             "output_df2": "panel_corrections"}
    return export_dated({name: reports[report] for name, report in named.items()}, folder, cfg.run_date)


def dated_export(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three audit reports as dated CSV files."""
    reports = audit.audit_reports(materialize(_extract(spark, root)), AUDIT)
    return _export(reports, work_dir(spark, "exports/dated_export"))


def mapping_audit(spark: SparkSession, root: str, cfg: AuditConfig = AUDIT, reader: TableReader = read_table) -> DataFrame:
    """The mapping audit end to end: extract once, four checks, dated exports.

    ``cfg`` carries the run's parameters: the scope (country, member status,
    campaign title pattern, lookback), ``as_of``, the run date of the exports
    and the expected panel. Each report is computed once, for its file and the result.
    ``reader`` opens the tables, for example from the database whose address is ``root``.
    """
    extract = materialize(audit.mapping_extract(PanelTables(spark, root, reader), cfg))
    reports = {name: materialize(report) for name, report in audit.audit_reports(extract, cfg).items()}
    _export(reports, work_dir(spark, "exports/mapping_audit"), cfg)
    return audit.stack_reports(reports)


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """The missing-campaign report written as CSV and read back."""
    report = audit.missing_campaigns(_extract(spark, root))
    path = work_dir(spark, "exports/missing_campaigns_csv")
    write_csv(report, path)
    return read_csv(spark, path, "source_var string, missing_campaigns string")


def audit_trend(spark: SparkSession, root: str) -> DataFrame:
    """New, old and mended mapping faults of every day with a copy of the mappings."""
    return trend.audit_trend(_t(spark, root), AUDIT)


def link_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table whose id leads nowhere."""
    return links.link_audit(_t(spark, root))


def mapping_history_job(spark: SparkSession, root: str) -> DataFrame:
    """When each mapping was in force. The history of all copies but the last is
    written as a table, then the last day's copy is added to what was stored."""
    copies = _t(spark, root).mapping_snapshots
    last = copies.agg(F.max("snapshot_date")).first()[0]
    history = materialize(mapping_history.history_of(copies.where(F.col("snapshot_date") < date_lit(str(last)))))
    return materialize(mapping_history.add_copy(history, copies.where(F.col("snapshot_date") == date_lit(str(last))), last)) if last else history
