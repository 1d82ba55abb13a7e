"""How invited members convert: activation, first meter use, and staying active."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.config import INVITATION, PARTICIPATION, CohortConfig
from panelcraft.functions.dates import as_date, date_lit, parse_date_key
from panelcraft.operators.joins import restrict_to
from panelcraft.plans.cohort import filtered_activity
from panelcraft.sources.tables import PanelTables

# The last day that the meter's data covers.
LAST_DAY = dt.date(2022, 6, 30)


def survey_events(tables: PanelTables, cfg: CohortConfig) -> DataFrame:
    """Events of the recruitment surveys that have a time and a known member."""
    events = tables.member_events.where(F.col("enc_nombre").isin(list(cfg.surveys)) & F.col("evt_fecha_creacion").isNotNull())
    return restrict_to(events, tables.members, "evt_p_id", "p_id")


def dated_invitations(events: DataFrame) -> DataFrame:
    """The invitations among :func:`survey_events`."""
    return events.where(F.col("evt_tipo") == INVITATION).select(
        "enc_nombre", F.col("evt_p_id").alias("p_id"), F.col("evt_fecha_creacion").alias("entry"))


def survey_entries(events: DataFrame) -> DataFrame:
    """Each survey's members with their ``entry``, the earliest invitation, and its ``entry_day``."""
    return (dated_invitations(events).groupBy("enc_nombre", "p_id").agg(F.min("entry").alias("entry"))
            .withColumn("entry_day", as_date("entry")))


def activation_times(events: DataFrame, cfg: CohortConfig) -> DataFrame:
    """``p_id`` and ``at`` of every activation, of any recruitment survey."""
    return events.where((F.col("evt_tipo") == PARTICIPATION)
                        & F.col("evt_subtipo_participacion").isin(list(cfg.activation_subtypes))).select(
        F.col("evt_p_id").alias("p_id"), F.col("evt_fecha_creacion").alias("at"))


def meter_days(tables: PanelTables, members: DataFrame, cfg: CohortConfig) -> DataFrame:
    """``p_id`` and ``at``, once for each day on which one of ``members`` used the meter.

    The fact is cut to these members' keys before its days are made distinct,
    so activity of everyone else is never shuffled for it.
    """
    keys = restrict_to(tables.members.where("panelist_key IS NOT NULL"), members, "p_id").select("p_id", "panelist_key").distinct()
    rows = restrict_to(filtered_activity(tables.device_activity, cfg.meter), keys, "panelist_key")
    days = (rows.select("panelist_key", "activity_date_key").distinct()
            .select("panelist_key", parse_date_key("activity_date_key").alias("at")).where("at IS NOT NULL"))
    return keys.join(days, "panelist_key").select("p_id", "at")


def cohort_funnel(tables: PanelTables, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Per recruitment survey and calendar day: ``invitations`` sent, members
    ``invited`` for the first time, members who ``activated`` and members
    ``first_active`` on their meter.

    A member enters a survey at the earliest invitation to it and counts once
    in each stage. The activation is the first at or after that moment, of any
    recruitment survey; the meter day is the first from that day on, activated
    or not. ``activation_days`` and ``activity_days`` are the mean days since
    the members entered, NULL where none is counted. Invitations without a
    time or a known member are left out.
    """
    events = survey_events(tables, cfg)
    entries = survey_entries(events)

    def first_after(later: DataFrame, entry: str) -> DataFrame:
        return (entries.join(later, "p_id").where(F.col("at") >= F.col(entry)).groupBy("enc_nombre", "p_id", "entry")
                .agg(as_date(F.min("at")).alias("day"))
                .select("enc_nombre", "day", F.datediff("day", as_date("entry")).alias("wait")))

    none = F.lit(None).cast("int").alias("wait")
    stages = {
        "invitations": dated_invitations(events).select("enc_nombre", as_date("entry").alias("day"), none),
        "invited": entries.select("enc_nombre", as_date("entry").alias("day"), none),
        "activated": first_after(activation_times(events, cfg), "entry"),
        "first_active": first_after(meter_days(tables, entries, cfg), "entry_day"),
    }
    rows = None
    for name, stage in stages.items():
        stage = stage.withColumn("stage", F.lit(name))
        rows = stage if rows is None else rows.unionByName(stage)
    waits = {"activation_days": "activated", "activity_days": "first_active"}
    return rows.groupBy("enc_nombre", "day").agg(
        *[F.count(F.when(F.col("stage") == name, 1)).alias(name) for name in stages],
        *[F.avg(F.when(F.col("stage") == stage, F.col("wait"))).alias(name) for name, stage in waits.items()])


def cohort_retention(tables: PanelTables, cfg: CohortConfig = CohortConfig(), last_day: dt.date = LAST_DAY) -> DataFrame:
    """Per recruitment survey and week since its members began to use the
    meter: members ``observed`` through the whole week by ``last_day``, those
    ``active`` in it, and their share, ``retention``.

    A member begins on the first meter day from the day they entered the survey.
    Weeks that ``last_day`` cuts short don't count, so a recent starter is never
    taken for a lost one.
    """
    entries = survey_entries(survey_events(tables, cfg))
    used = (entries.join(meter_days(tables, entries, cfg), "p_id").where(F.col("at") >= F.col("entry_day"))
            .groupBy("enc_nombre", "p_id").agg(F.collect_set("at").alias("days")))  # a day each, some months at most
    start = F.array_min("days")
    whole = F.floor((F.datediff(date_lit(last_day), start) + 1) / 7).cast("int")
    weeks = F.array_distinct(F.transform("days", lambda day: F.floor(F.datediff(day, start) / 7).cast("int")))
    members = (used.select("enc_nombre", whole.alias("whole"), weeks.alias("weeks")).where("whole > 0")
               .select("enc_nombre", F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("week"), "weeks"))
    return members.groupBy("enc_nombre", "week").agg(
        F.count(F.lit(1)).alias("observed"),
        F.count(F.when(F.array_contains("weeks", F.col("week")), 1)).alias("active")).withColumn(
        "retention", F.col("active") / F.col("observed"))


def ab_test_effect(tables: PanelTables, test: str, control: str, cfg: CohortConfig = CohortConfig(),
                   days: int = 28, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Whether the ``test`` survey converts members better than ``control``.

    Every member is watched for ``days`` days from the day they entered; those
    whose time isn't over by ``last_day`` are left out, so both arms are judged
    alike however their invitations were spread. One row for each outcome,
    ``activated`` and ``first_active``, with both arms' members and rates, the
    difference and its 95 % confidence interval. An empty arm has no rate, and
    then there is no difference.
    """
    events = survey_events(tables, cfg)
    entries = survey_entries(events).where(F.col("enc_nombre").isin(test, control)
                                           & (F.date_add("entry_day", days - 1) <= date_lit(last_day)))

    def reached(later: DataFrame, entry: str) -> DataFrame:
        inside = (F.col("at") >= F.col(entry)) & (as_date("at") < F.date_add("entry_day", days))
        return entries.join(later, "p_id").where(inside).select("enc_nombre", "p_id").distinct()

    outcomes = {"activated": reached(activation_times(events, cfg), "entry"),
                "first_active": reached(meter_days(tables, entries, cfg), "entry_day")}
    flagged = entries
    for name, members in outcomes.items():
        flagged = flagged.join(members.withColumn(name, F.lit(1)), ["enc_nombre", "p_id"], "left")
    arms = {"test": F.col("enc_nombre") == test, "control": F.col("enc_nombre") == control}
    counts = flagged.agg(
        *[F.count(F.when(arm, 1)).alias(f"{side}_members") for side, arm in arms.items()],
        *[F.count(F.when(arm, F.col(name))).alias(f"{side}_{name}") for side, arm in arms.items() for name in outcomes])
    rows = counts.select("*", F.explode(F.array(*[F.struct(
        F.lit(name).alias("outcome"), *[F.col(f"{side}_{name}").alias(side) for side in arms]) for name in outcomes])).alias("row"))
    rates = {side: F.col(f"row.{side}") / F.nullif(F.col(f"{side}_members"), F.lit(0)) for side in arms}
    rated = rows.select("row.outcome", *[c for side, rate in rates.items() for c in (f"{side}_members", rate.alias(f"{side}_rate"))])
    spread = 1.96 * F.sqrt(sum((F.col(f"{side}_rate") * (1 - F.col(f"{side}_rate")) / F.nullif(F.col(f"{side}_members"), F.lit(0))
                                for side in arms), F.lit(0.0)))
    return (rated.withColumn("difference", F.col("test_rate") - F.col("control_rate"))
            .withColumns({"ci_low": F.col("difference") - spread, "ci_high": F.col("difference") + spread}))
