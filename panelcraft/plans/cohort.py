"""The cohort report: invited members enriched for recruitment follow-up.

The cohort is every invitation to the recruitment surveys. Each invitation
row carries the member's profile, two attribute groups and newest device,
then is joined on member code to activations, geolocation states, the
primary smartphone, meter status, region, mail engagement and the daily
activity matrix, and gets derived flags, bands and labels.

Every side table is restricted to the cohort's member codes with a semi
join before it is aggregated or joined, and all report joins after the
extract share one key, the member code, so the growing report side is
shuffled once and its partitioning reused by the later joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.config import INVITATION, PARTICIPATION, STATUS_FROZEN, CohortConfig, MeterFilter
from panelcraft.config import (
    AGE_EDGES,
    AGE_LABELS,
    ANDROID_OTHER_BELOW,
    ANDROID_VERSIONS,
    SENIORITY_EDGES,
    SENIORITY_LABELS,
)
from panelcraft.functions.dates import age_years, as_date, calendar_months, date_lit, parse_date_key
from panelcraft.functions.labels import (
    apply_rules,
    band,
    cutoff_for,
    equals_flag,
    installed_before,
    logged_in_after,
    phase,
    recode,
    status_flag,
)
from panelcraft.operators.aggregates import activity_matrix
from panelcraft.operators.joins import (
    attach_attributes,
    events_for,
    latest_per_key,
    resolve_region,
    restrict_to,
    top_per_group,
)
from panelcraft.session import materialize
from panelcraft.sources.tables import PanelTables

EXTRACT_COLUMNS = (
    "p_codigo", "enc_nombre", "evt_fecha_creacion", "sel", "p_pais", "p_sexo",
    "p_fecha_nacimiento", "p_fecha_registro", "p_estado", "pdev_p_id",
    "pdev_creation_timestamp", "pdev_last_login_timestamp", "pdev_session_status",
    "pdev_platform", "pdev_os", "pv_valor", "pdev_version_code", "pdev_version_name",
)

REPORT_COLUMNS = (
    "p_codigo", "enc_nombre", "sel", "p_pais", "p_sexo", "p_fecha_nacimiento",
    "p_fecha_registro", "p_estado", "pdev_p_id", "pdev_creation_timestamp",
    "pdev_last_login_timestamp", "pdev_session_status", "pdev_platform", "pdev_os",
    "pv_valor", "pdev_version_code", "pdev_version_name", "installed_before",
    "logged_in_after", "activated", "geoloc_state", "frozen", "age_range", "launch",
    "device_key", "n", "meter_status", "region", "age", "number_of_months", "seniority",
    "android_vers", "opened", "clicked", "additional_test", "day_counts", "days",
)


# ---------------------------------------------------------------- cohort

def invitations(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Invitation events to the recruitment surveys joined to their members.

    One row per event with all member columns; events of unknown members and
    other or near-miss survey names (case, blanks) drop out.
    """
    return events_for(tables.members, tables.member_events, INVITATION, cfg.surveys)


def cohort_members(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Members with at least one invitation, once each: p_id and p_codigo.

    A semi join of members against the invitation events, so members are
    never duplicated and no distinct is needed.
    """
    inv = tables.member_events.where(
        (F.col("evt_tipo") == F.lit(INVITATION)) & F.col("enc_nombre").isin(list(cfg.surveys)))
    return restrict_to(tables.members, inv, "p_id", "evt_p_id").select("p_id", "p_codigo")


def cohort_codes(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """The distinct non-NULL member codes of the cohort (column ``p_codigo``)."""
    return (cohort_members(tables, cfg).where(F.col("p_codigo").isNotNull())
            .select("p_codigo").distinct())


def _codes(tables: PanelTables, cfg: CohortConfig, codes: DataFrame | None) -> DataFrame:
    return cohort_codes(tables, cfg) if codes is None else codes


# Member columns the report's member-keyed side tables read.
CODED_MEMBER_COLUMNS = ("p_codigo", "panelist_key", "meter_status", "p_ub_id", "p_pais")


def _coded_members(tables: PanelTables, codes: DataFrame, coded: DataFrame | None) -> DataFrame:
    """Members whose code is a cohort code (``coded`` when already built)."""
    if coded is not None:
        return coded
    return restrict_to(tables.members, codes, "p_codigo")


def activations(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Participations in the recruitment surveys with an activation outcome,
    with the member's code and status.

    The event need not match an invitation to the same survey.
    """
    events = events_for(tables.members, tables.member_events, PARTICIPATION,
                        cfg.surveys, cfg.activation_subtypes)
    return events.select("evt_id", "p_codigo", "p_estado", "evt_subtipo_participacion")


def activation_presence(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Each cohort code with ``activated`` 1 once per matching activation, or a
    single 0 row when it has none."""
    acts = restrict_to(activations(tables, cfg), cohort_codes(tables, cfg), "p_codigo")
    marks = acts.select(F.col("p_codigo").alias("__code"), F.lit(1).alias("activated"))
    codes = cohort_codes(tables, cfg)
    out = codes.join(marks, codes["p_codigo"] == marks["__code"], "left")
    return out.select("p_codigo", F.coalesce("activated", F.lit(0)).cast("int").alias("activated"))


def recruitment_events(tables: PanelTables,
                       cfg: CohortConfig = CohortConfig()) -> tuple[DataFrame, DataFrame]:
    """(:func:`invitations`, :func:`activations`) from one scan of the event and
    member tables, saved once to the shared folder with the columns that the report reads."""
    e = tables.member_events
    chosen = e.where(F.col("enc_nombre").isin(list(cfg.surveys)) & (
        (F.col("evt_tipo") == F.lit(INVITATION))
        | ((F.col("evt_tipo") == F.lit(PARTICIPATION))
           & F.col("evt_subtipo_participacion").isin(list(cfg.activation_subtypes)))))
    joined = chosen.join(tables.members, chosen["evt_p_id"] == tables.members["p_id"], "inner")
    profile = [c for c in EXTRACT_COLUMNS if c in tables.members.columns]
    events = materialize(joined.select("evt_id", "enc_nombre", "evt_tipo", "evt_subtipo_participacion",
                                       "evt_fecha_creacion", "p_id", *profile))
    inv = events.where(F.col("evt_tipo") == F.lit(INVITATION))
    acts = (events.where(F.col("evt_tipo") == F.lit(PARTICIPATION))
            .select("evt_id", "p_codigo", "p_estado", "evt_subtipo_participacion"))
    return inv, acts


def member_activation_flags(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Every member with ``activated`` 1 if their code has an activation, else 0."""
    codes = activations(tables, cfg).select(F.col("p_codigo").alias("__code")).distinct()
    m = tables.members.select("p_id", "p_codigo")
    out = m.join(codes.withColumn("__hit", F.lit(1)), m["p_codigo"] == codes["__code"], "left")
    return out.select("p_id", "p_codigo", F.coalesce("__hit", F.lit(0)).cast("int").alias("activated"))


def segment_summary(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Per recruitment survey: invitation rows, invited members and invited
    members whose code has an activation in any recruitment survey."""
    inv, acts = invitations(tables, cfg), activations(tables, cfg)
    per_member = inv.groupBy("enc_nombre", "p_id", "p_codigo").agg(F.count(F.lit(1)).alias("__rows"))
    act_codes = (acts.select(F.col("p_codigo").alias("__code")).distinct()
                 .withColumn("__act", F.lit(1)))
    flagged = per_member.join(act_codes, per_member["p_codigo"] == act_codes["__code"], "left")
    return flagged.groupBy("enc_nombre").agg(
        F.sum("__rows").cast("long").alias("invitations"),
        F.count(F.lit(1)).alias("members"),
        F.count("__act").alias("activated_members"),
    )


# ---------------------------------------------------------------- extract

def newest_devices(devices: DataFrame) -> DataFrame:
    """Each member's devices with the member's latest creation time, ties kept."""
    return latest_per_key(devices, "pdev_p_id", "pdev_creation_timestamp")


def extract_rows(tables: PanelTables, cfg: CohortConfig = CohortConfig(),
                 inv: DataFrame | None = None) -> DataFrame:
    """Invitations with both attribute groups and newest devices, all columns kept
    (including evt_id, p_id and pdev_id).

    ``inv`` is :func:`invitations`, when the caller has already built it.
    Devices are cut to the invited members before the latest-per-member
    aggregate; attribute rows are cut by the left join itself.
    """
    inv = invitations(tables, cfg) if inv is None else inv
    with_attrs = attach_attributes(inv, tables.member_attributes, "p_id", {
        "pv_valor": cfg.main_attribute_ids,
        "sel": cfg.sel_attribute_ids,
    })
    devices = newest_devices(restrict_to(tables.devices, inv, "pdev_p_id", "p_id"))
    return with_attrs.join(devices, with_attrs["p_id"] == devices["pdev_p_id"], "left")


def cohort_newest_devices(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Newest devices of cohort members only."""
    cohort = cohort_members(tables, cfg)
    return newest_devices(restrict_to(tables.devices, cohort, "pdev_p_id", "p_id"))


def invitation_devices(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Invitations with their member's newest devices (ties multiply, none is NULL)."""
    inv = invitations(tables, cfg)
    devices = cohort_newest_devices(tables, cfg)
    return inv.join(devices, inv["p_id"] == devices["pdev_p_id"], "left")


def cohort_extract(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Every recruitment invitation with the member's profile, both attribute
    groups and newest device: the report's 18 source columns.

    Rows multiply by attribute answers of each group and by tied devices.
    """
    return extract_rows(tables, cfg).select(*EXTRACT_COLUMNS)


def with_cutoff_flags(df: DataFrame, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Add ``installed_before`` and ``logged_in_after`` against each row's cutoff."""
    cutoff = cutoff_for("p_pais", "enc_nombre", cfg.cutoffs)
    return df.withColumns({
        "installed_before": installed_before("pdev_creation_timestamp", cutoff),
        "logged_in_after": logged_in_after("pdev_last_login_timestamp", cutoff),
    })


# ---------------------------------------------------------------- side tables

def filtered_activity(device_activity: DataFrame, meter: MeterFilter = MeterFilter()) -> DataFrame:
    """Rows after ``meter.after_date_key`` of the activity and device type; NULLs fail.

    The three predicates reach the Parquet scan.
    """
    return device_activity.where(
        (F.col("activity_date_key") > F.lit(meter.after_date_key))
        & (F.col("activity_type") == F.lit(meter.activity_type))
        & (F.col("device_type") == F.lit(meter.device_type)))


def device_counts(rows: DataFrame) -> DataFrame:
    """Row count ``n`` per device_key."""
    return rows.groupBy("device_key").agg(F.count(F.lit(1)).alias("n"))


def _device_total() -> Column:
    """A device's rows over all its members, from rows combined per member and
    device. Few members share a device, so the window's groups stay small."""
    return F.sum("__rows").over(Window.partitionBy("device_key")).cast("long")


def primary_device_per_key(rows: DataFrame) -> DataFrame:
    """Per panelist_key, its device with the most rows overall (lowest key on a tie).

    Rows are first combined per (panelist_key, device_key), so a heavy meter
    is reduced map-side before any shuffle.
    """
    pairs = rows.groupBy("panelist_key", "device_key").agg(F.count(F.lit(1)).alias("__rows"))
    scored = pairs.select("panelist_key", "device_key", _device_total().alias("n"))
    return top_per_group(scored, "panelist_key", "device_key", "n")


def primary_device(tables: PanelTables, cfg: CohortConfig = CohortConfig(),
                   codes: DataFrame | None = None, coded: DataFrame | None = None) -> DataFrame:
    """Each cohort code's most active smartphone and its row count ``n``.

    ``n`` counts the filtered rows of the device over all cohort members;
    the device with the largest ``n`` wins, the lowest key on a tie.
    """
    codes = _codes(tables, cfg, codes)
    keyed = (_coded_members(tables, codes, coded)
             .where(F.col("panelist_key").isNotNull()).select("panelist_key", "p_codigo"))
    pairs = (filtered_activity(tables.device_activity, cfg.meter)
             .groupBy("panelist_key", "device_key").agg(F.count(F.lit(1)).alias("__rows")))
    pairs = restrict_to(pairs, keyed, "panelist_key")
    scored = (pairs.withColumn("n", _device_total()).join(keyed, "panelist_key", "inner")
              .select("p_codigo", "device_key", "n").distinct())
    return top_per_group(scored, "p_codigo", "device_key", "n")


def usage_class(tables: PanelTables, cfg: CohortConfig = CohortConfig(),
                codes: DataFrame | None = None) -> DataFrame:
    """Each cohort code with its primary device's ``n`` and ``meter_class``:
    1 if ``n`` reaches the days since the invitation date minus one, 2 if
    lower, NULL without a primary device."""
    days = (cfg.as_of - cfg.invite_date).days
    codes = _codes(tables, cfg, codes)
    best = primary_device(tables, cfg, codes).select("p_codigo", "n")
    out = codes.join(best, "p_codigo", "left")
    cls = (F.when(F.col("n") >= F.lit(days - 1), F.lit(1))
           .when(F.col("n") < F.lit(days - 1), F.lit(2)))
    return out.select("p_codigo", "n", cls.cast("int").alias("meter_class"))


def meter_gaps(tables: PanelTables, cfg: CohortConfig = CohortConfig(),
               codes: DataFrame | None = None) -> DataFrame:
    """Per cohort code: ``active_days``, the days from the invitation date up to
    ``as_of`` (exclusive) with meter activity of the configured type on the
    configured device type, and ``longest_gap``, the longest run of days in
    that window without any. A code counts the activity of every warehouse
    key its members have; a code without activity has one gap of the whole
    window.

    Activity is first reduced to distinct (code, day) pairs, so the window
    that orders each code's days holds at most one row per day of the
    window, however many rows a heavy meter writes.
    """
    codes = _codes(tables, cfg, codes)
    start, end = cfg.invite_date, cfg.as_of
    length = (end - start).days
    keyed = (restrict_to(tables.members, codes, "p_codigo")
             .where(F.col("panelist_key").isNotNull()).select("panelist_key", "p_codigo"))
    m = cfg.meter
    day = parse_date_key("activity_date_key")
    rows = tables.device_activity.where(
        (F.col("activity_type") == F.lit(m.activity_type)) & (F.col("device_type") == F.lit(m.device_type))
        & (F.col("activity_date_key") >= F.lit(int(start.strftime("%Y%m%d"))))
        & (F.col("activity_date_key") < F.lit(int(end.strftime("%Y%m%d")))))
    key_days = restrict_to(rows, keyed, "panelist_key").select(
        "panelist_key", F.datediff(day, date_lit(start)).alias("__day")).where(F.col("__day").isNotNull()).distinct()
    code_days = key_days.join(keyed, "panelist_key", "inner").select("p_codigo", "__day").distinct()
    previous = F.lag("__day").over(Window.partitionBy("p_codigo").orderBy("__day"))
    gaps = code_days.select("p_codigo", "__day", (F.col("__day") - F.coalesce(previous, F.lit(-1)) - 1).alias("__gap"))
    per_code = gaps.groupBy("p_codigo").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.max("__gap").alias("__inner"),
        (F.lit(length) - 1 - F.max("__day")).alias("__tail"))
    out = codes.join(per_code, "p_codigo", "left")
    longest = F.coalesce(F.greatest("__inner", "__tail"), F.lit(length))
    return out.select("p_codigo", F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
                      longest.cast("int").alias("longest_gap"))


def geo_states_of_cohort(tables: PanelTables, cfg: CohortConfig = CohortConfig(),
                         codes: DataFrame | None = None) -> DataFrame:
    """Geolocation states of cohort codes as (p_codigo, geoloc_state); the date is dropped."""
    geo = restrict_to(tables.geo_states, _codes(tables, cfg, codes), "panelist_code", "p_codigo")
    return geo.select(F.col("panelist_code").alias("p_codigo"), F.col("state").alias("geoloc_state"))


def meter_status_of_cohort(tables: PanelTables, cfg: CohortConfig = CohortConfig(),
                           codes: DataFrame | None = None, coded: DataFrame | None = None) -> DataFrame:
    """Meter app status of members whose code is a cohort code and who have a warehouse key."""
    m = _coded_members(tables, _codes(tables, cfg, codes), coded)
    return m.where(F.col("panelist_key").isNotNull()).select("p_codigo", "meter_status")


def regions_of_cohort(tables: PanelTables, cfg: CohortConfig = CohortConfig(),
                      codes: DataFrame | None = None, coded: DataFrame | None = None) -> DataFrame:
    """Region name of members whose code is a cohort code, as (p_codigo, region)."""
    m = _coded_members(tables, _codes(tables, cfg, codes), coded)
    return resolve_region(m, tables.locations, cfg.region_countries).select("p_codigo", "region")


def recruitment_mail(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Mail events of the recruitment projects with a member code."""
    return tables.mail_events.where(
        F.col("mail_tags_project").isin(list(cfg.projects)) & F.col("mail_tags_panelist").isNotNull())


def mail_engagement(tables: PanelTables, cfg: CohortConfig = CohortConfig(),
                    codes: DataFrame | None = None) -> DataFrame:
    """Per cohort code: distinct opened and clicked messages of recruitment mail
    and their 0 / 1 flags; codes without engagement get zeros.

    Events are reduced to distinct (code, type, message) before counting, so
    repeats and second opens count once.
    """
    codes = _codes(tables, cfg, codes)
    mail = restrict_to(recruitment_mail(tables, cfg)
                       .where(F.col("event_type").isin("Open", "Click")),
                       codes, "mail_tags_panelist", "p_codigo")
    distinct_events = mail.select(F.col("mail_tags_panelist").alias("p_codigo"),
                                  "event_type", "mail_message_id").distinct()
    counts = distinct_events.groupBy("p_codigo").agg(
        F.count(F.when(F.col("event_type") == "Open", F.lit(1))).alias("n_opens"),
        F.count(F.when(F.col("event_type") == "Click", F.lit(1))).alias("n_clicks"))
    out = codes.join(counts, "p_codigo", "left")
    n_opens = F.coalesce("n_opens", F.lit(0)).cast("long")
    n_clicks = F.coalesce("n_clicks", F.lit(0)).cast("long")
    return out.select(
        "p_codigo", n_opens.alias("n_opens"), n_clicks.alias("n_clicks"),
        F.when(n_opens > 0, 1).otherwise(0).cast("int").alias("opened"),
        F.when(n_clicks > 0, 1).otherwise(0).cast("int").alias("clicked"))


def mail_lists(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Distinct openers and clickers of recruitment mail stacked, tagged by ``kind``."""
    mail = recruitment_mail(tables, cfg)
    opens = (mail.where(F.col("event_type") == "Open")
             .select(F.col("mail_tags_panelist").alias("p_codigo")).distinct()
             .withColumn("kind", F.lit("open")))
    clicks = (mail.where(F.col("event_type") == "Click")
              .select(F.col("mail_tags_panelist").alias("p_codigo")).distinct()
              .withColumn("kind", F.lit("click")))
    return opens.unionByName(clicks)


def open_click_flags(tables: PanelTables, cfg: CohortConfig = CohortConfig(),
                     codes: DataFrame | None = None) -> DataFrame:
    """Per cohort code: ``opened`` and ``clicked`` 1 or NULL (never 0)."""
    codes = _codes(tables, cfg, codes)
    lists = restrict_to(mail_lists(tables, cfg), codes, "p_codigo")
    flags = lists.groupBy("p_codigo").agg(
        F.max(F.when(F.col("kind") == "open", F.lit(1))).alias("opened"),
        F.max(F.when(F.col("kind") == "click", F.lit(1))).alias("clicked"))
    out = codes.join(flags, "p_codigo", "left")
    return out.select("p_codigo", F.col("opened").cast("int"), F.col("clicked").cast("int"))


def cohort_activity(tables: PanelTables, cfg: CohortConfig = CohortConfig(),
                    codes: DataFrame | None = None) -> DataFrame:
    """Daily activity rows of cohort codes, unchanged and never duplicated."""
    return restrict_to(tables.daily_activity, _codes(tables, cfg, codes), "panelist_code", "p_codigo")


def cohort_activity_matrix(tables: PanelTables, cfg: CohortConfig = CohortConfig(),
                           codes: DataFrame | None = None) -> DataFrame:
    """Activity matrix of the cohort codes over the configured days."""
    matrix = activity_matrix(cohort_activity(tables, cfg, codes), "panelist_code", "date",
                             cfg.activity_start, cfg.activity_days)
    return matrix.withColumnRenamed("panelist_code", "p_codigo")


# ---------------------------------------------------------------- report

def _left_on_code(df: DataFrame, side: DataFrame) -> DataFrame:
    renamed = side.withColumnRenamed("p_codigo", "__code")
    return df.join(renamed, df["__spread_code"] == renamed["__code"], "left").drop("__code")


def report_rows(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """The report before projection: extract rows joined on member code to every
    side table, with all derived columns.

    The recruitment events (invitations and activations, one scan of the
    event and member tables) and the cohort's member codes are each built
    once and saved to the shared folder, and every side table is cut to the
    cohort from those copies.
    """
    inv, acts = recruitment_events(tables, cfg)
    codes = materialize(inv.where(F.col("p_codigo").isNotNull()).select("p_codigo").distinct())
    base = extract_rows(tables, cfg, inv)
    acts = restrict_to(acts, codes, "p_codigo")
    act_marks = acts.select("p_codigo", F.lit(1).alias("activated"))

    # Rows without a code match nothing. Keyed by their event, they spread over all tasks.
    no_code = F.concat(F.lit("\0"), F.coalesce(F.col("evt_id").cast("string"), F.lit("")))
    out = _left_on_code(base.withColumn("__spread_code", F.coalesce("p_codigo", no_code)), act_marks)
    out = out.withColumn("activated", F.coalesce("activated", F.lit(0)).cast("int"))
    coded = materialize(restrict_to(tables.members, codes, "p_codigo").select(*CODED_MEMBER_COLUMNS))
    out = _left_on_code(out, geo_states_of_cohort(tables, cfg, codes))
    out = _left_on_code(out, primary_device(tables, cfg, codes, coded))
    out = _left_on_code(out, meter_status_of_cohort(tables, cfg, codes, coded)
                        .withColumnRenamed("meter_status", "__meter"))
    out = out.withColumn("meter_status", F.col("__meter")).drop("__meter")
    out = _left_on_code(out, regions_of_cohort(tables, cfg, codes, coded))
    out = _left_on_code(out, open_click_flags(tables, cfg, codes))
    out = _left_on_code(out, cohort_activity_matrix(tables, cfg, codes))

    age = age_years("p_fecha_nacimiento", cfg.as_of)
    months = calendar_months(as_date("p_fecha_registro"), as_date("evt_fecha_creacion"))
    cutoff = cutoff_for("p_pais", "enc_nombre", cfg.cutoffs)
    return out.withColumns({
        "installed_before": installed_before("pdev_creation_timestamp", cutoff),
        "logged_in_after": logged_in_after("pdev_last_login_timestamp", cutoff),
        "frozen": status_flag("p_estado", STATUS_FROZEN),
        "age_range": band(age, AGE_EDGES, (None, *AGE_LABELS)),
        "launch": phase("evt_fecha_creacion", cfg.launch_cutoff),
        "age": age,
        "number_of_months": months,
        "seniority": band(months, SENIORITY_EDGES, SENIORITY_LABELS),
        "android_vers": recode("pdev_os", ANDROID_VERSIONS, (ANDROID_OTHER_BELOW, "Other")),
        "additional_test": equals_flag("enc_nombre", cfg.ab_survey),
        "p_fecha_nacimiento": as_date("p_fecha_nacimiento"),
        "p_fecha_registro": as_date("p_fecha_registro"),
    })


def cohort_report(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """The published cohort report: one row per invitation and fan-out of its
    side tables (never deduplicated), in the report's column order."""
    return report_rows(tables, cfg).select(*REPORT_COLUMNS)


# ---------------------------------------------------------------- member columns

def age_range_rules(members: DataFrame, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """The original age-range column: the frozen flag overwritten by age bands.

    Rules run in order and the last match wins, so members under 16 or with
    no birth date keep ``"0"`` or ``"1"``.
    """
    age = age_years("p_fecha_nacimiento", cfg.as_of)
    rules = [(age.between(lo, hi - 1), label)
             for lo, hi, label in zip(AGE_EDGES, AGE_EDGES[1:], AGE_LABELS)]
    rules.append((age > F.lit(AGE_EDGES[-1] - 1), AGE_LABELS[-1]))
    frozen = status_flag("p_estado", STATUS_FROZEN)
    return members.select("p_id", apply_rules(frozen, rules).alias("age_range"))


def merge_engagement_files(report: DataFrame, opens: DataFrame, clicks: DataFrame,
                           key: str = "p_codigo") -> DataFrame:
    """Left-merge external open and click lists into ``report`` on ``key``.

    Every column of the lists is kept (a name already in the report gets an
    ``_open`` or ``_click`` suffix), each matching list row repeats the
    report row, and ``opened`` / ``clicked`` are 1 for matched rows and NULL
    otherwise.
    """
    out = report
    for side, suffix, flag in ((opens, "_open", "opened"), (clicks, "_click", "clicked")):
        taken = set(out.columns)
        renamed = side.select(
            F.col(key).alias("__merge_key"),
            *[F.col(c).alias(c + suffix if c in taken else c) for c in side.columns if c != key],
            F.lit(1).alias(flag))
        out = out.join(renamed, out[key] == renamed["__merge_key"], "left").drop("__merge_key")
        out = out.withColumn(flag, F.col(flag).cast("int"))
    return out
