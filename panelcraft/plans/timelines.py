"""Jobs that follow members and devices through time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.config import CohortConfig
from panelcraft.functions.dates import date_key_reason, parse_date_key
from panelcraft.plans.cohort import invitations
from panelcraft.plans.funnel import activation_times, survey_events
from panelcraft.plans.meter import FIRST_DATE_KEY, LAST_DATE_KEY, valid_activity_rows
from panelcraft.sources.tables import PanelTables

# Readings farther apart than this belong to different sessions.
SESSION_GAP_SECONDS = 30 * 60

# Size of a day's sketch, as a power of two. The estimate's standard error is about 0.8 %.
SKETCH_BITS = 14
RANGES = (1, 7, 28)


def carry_forward(states: DataFrame, events: DataFrame, key: str, *order: Column) -> DataFrame:
    """``events`` (``key``, ``at``, ``event``) with ``last``, the ``known`` value
    of the same key's latest state (``key``, ``at``, ``known``) up to that time,
    the same instant included. Among equal times the last by ``order`` counts.

    Both are put on one time line for each key, so the work grows with the rows
    and not with the pairs of states and events.
    """
    line = states.unionByName(events, allowMissingColumns=True)
    so_far = (Window.partitionBy(key).orderBy("at", F.col("event").isNotNull(), *order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return line.withColumn("last", F.last("known", ignorenulls=True).over(so_far)).where("event IS NOT NULL").select(key, "at", "event", "last")


def geo_state_at_invitation(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Every recruitment invitation with the geolocation state in force at its time.

    That is the member's latest state recorded up to that moment, by the largest
    id among equals; ``state_since`` tells when it was recorded. Both are NULL
    without such a state, time or member code.
    """
    asked = invitations(tables, cfg).select("evt_id", "p_codigo", "enc_nombre", "evt_fecha_creacion")
    dated = F.col("p_codigo").isNotNull() & F.col("evt_fecha_creacion").isNotNull()
    states = tables.geo_states.where("panelist_code IS NOT NULL AND date IS NOT NULL").select(
        F.col("panelist_code").alias("p_codigo"), F.col("date").alias("at"), F.struct("state", "date", "id").alias("known"))
    events = asked.where(dated).select("p_codigo", F.col("evt_fecha_creacion").alias("at"), F.struct("evt_id", "enc_nombre").alias("event"))
    found = carry_forward(states, events, "p_codigo", F.col("known.id")).select(
        "event.evt_id", "p_codigo", "event.enc_nombre", F.col("at").alias("evt_fecha_creacion"),
        F.col("last.state").alias("geoloc_state"), F.col("last.date").alias("state_since"))
    none = asked.where(~dated).withColumns({"geoloc_state": F.lit(None).cast("string"), "state_since": F.lit(None).cast("timestamp_ntz")})
    return found.unionByName(none)


def mail_project_report(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Distinct mails ``sent``, ``delivered``, ``opened`` and ``clicked`` of every
    recruitment project, and the members it ``activated``.

    A member's first activation is credited to the project whose mail they last
    opened or clicked before it, by the smallest tag among equals, and to the row
    without a project if there is none.
    """
    mail = tables.mail_events.where(F.col("mail_tags_project").isin(list(cfg.projects)))
    kinds = {"sent": "Send", "delivered": "Delivery", "opened": "Open", "clicked": "Click"}
    mails = (mail.where(F.col("event_type").isin(list(kinds.values()))).select("mail_tags_project", "event_type", "mail_message_id").distinct()
             .groupBy(F.col("mail_tags_project").alias("project"))
             .agg(*[F.count(F.when(F.col("event_type") == kind, 1)).alias(name) for name, kind in kinds.items()]))

    acts = activation_times(survey_events(tables, cfg), cfg).groupBy("p_id").agg(F.min("at").alias("at"))
    first = acts.join(tables.members.select("p_id", "p_codigo").distinct(), "p_id").select("p_codigo", "at", F.struct("p_id").alias("event"))
    touched = mail.where(F.col("event_type").isin("Open", "Click") & F.col("mail_tags_panelist").isNotNull()).select(
        F.col("mail_tags_panelist").alias("p_codigo"), F.col("mail_timestamp").alias("at"), F.struct("mail_tags_project").alias("known"))
    credited = carry_forward(touched, first.where("p_codigo IS NOT NULL"), "p_codigo", F.desc("known.mail_tags_project")).select(
        F.col("last.mail_tags_project").alias("project")).unionByName(first.where("p_codigo IS NULL").select(F.lit(None).cast("string").alias("project")))
    projects = tables.spark.createDataFrame([(p,) for p in (*cfg.projects, None)], "project string")
    rows = (projects.withColumn("activated", F.lit(0)).unionByName(credited.withColumn("activated", F.lit(1)))
            .groupBy("project").agg(F.sum("activated").cast("long").alias("activated")))
    return rows.join(mails, "project", "left").select("project", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in kinds], "activated")


def reading_time(date_key: str = "activity_date_key", time_key: str = "activity_time_key") -> Column:
    """The time of a meter reading, from its ``yyyyMMdd`` and ``HHmmss`` keys; NULL if either is impossible."""
    clock = F.col(time_key)
    hours, minutes, seconds = F.floor(clock / 10000), F.floor(clock / 100) % 100, clock % 100
    real = clock.between(0, 235959) & (minutes < 60) & (seconds < 60)
    after = F.make_dt_interval(F.lit(0), hours.cast("int"), minutes.cast("int"), seconds)
    return F.when(real, parse_date_key(date_key).cast("timestamp_ntz") + after)


def meter_sessions(device_activity: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                   first: int = FIRST_DATE_KEY, last: int = LAST_DATE_KEY) -> DataFrame:
    """Joins the readings of each member's device into sessions, in which none
    follows the one before by more than ``gap_seconds``.

    ``moments`` counts a session's distinct reading times. Repeated rows are
    dropped map-side first, so a busy test meter is small before it is sorted.
    Readings with an impossible date or time are left out.
    """
    valid = device_activity.where(F.col("activity_date_key").between(first, last)
                                  & date_key_reason("activity_date_key", first, last).isNull())
    moments = valid.select("panelist_key", "device_key", reading_time().alias("at")).where("at IS NOT NULL").distinct()
    session = F.session_window("at", f"{gap_seconds} seconds")  # a reading just at a session's end joins it
    return moments.groupBy("panelist_key", "device_key", session.alias("session")).agg(
        F.count(F.lit(1)).alias("moments"), F.max("at").alias("session_end")).select(
        "panelist_key", "device_key", F.col("session.start").alias("session_start"), "session_end", "moments")


def save_daily_reach(device_activity: DataFrame, path: str, first: int = FIRST_DATE_KEY, last: int = LAST_DATE_KEY) -> None:
    """Adds a row for each day of ``device_activity`` to the table at ``path``:
    the ``day`` and a sketch of the members active on it.

    Days may come in any number of calls. A day that comes twice gets two rows,
    which count as one when they are read.
    """
    valid, _ = valid_activity_rows(device_activity.select("activity_date_key", "panelist_key"), first, last)
    (valid.where("panelist_key IS NOT NULL").groupBy(parse_date_key("activity_date_key").alias("day"))
     .agg(F.hll_sketch_agg("panelist_key", F.lit(SKETCH_BITS)).alias("members")).write.mode("append").parquet(path))


def reach(daily: DataFrame, first_day: Column, last_day: Column, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Estimated distinct members active in every range of ``ranges`` days that
    lies within ``first_day`` to ``last_day``, from the saved daily sketches alone."""
    wanted = (daily.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ranges))).alias("days"))
              .select("days", F.explode(F.sequence(F.date_add(first_day, F.col("days") - 1), last_day)).alias("last_day")))
    member_of = daily.select("members", F.explode(F.array(*map(F.lit, ranges))).alias("days"), "day").select(
        "members", "days", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("last_day"))
    merged = member_of.groupBy("last_day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("members")).alias("found"))
    return wanted.join(merged, ["last_day", "days"], "left").select(
        "last_day", "days", F.coalesce("found", F.lit(0)).cast("double").alias("active_members"))
