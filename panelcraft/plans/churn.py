"""The risk that an active meter member falls silent."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.config import STATUS_ACTIVE, MeterFilter
from panelcraft.functions.dates import date_lit, ntz, parse_date_key
from panelcraft.plans.cohort import filtered_activity
from panelcraft.sources.tables import PanelTables

SCORED_DAY = dt.date(2022, 6, 1)

# Members count as active, and later as silent, over this many weeks.
WEEKS = 4
# How far back activity and mails are looked at. Where the data begins later, shares of days are of those it covers.
HISTORY_DAYS = 91

FEATURES = ("share", "days_7", "days_28", "idle", "idle_log", "opened", "clicked", "known", "status_active", "meter_ok",
            "tenure", "age")


def _meter_days(tables: PanelTables, first: dt.date, end: dt.date, meter: MeterFilter) -> DataFrame:
    """``panelist_key`` and ``day``, once each, from ``first`` up to but not including ``end``."""
    keys = F.col("activity_date_key").between(int(f"{first:%Y%m%d}"), int(f"{end - dt.timedelta(days=1):%Y%m%d}"))
    return (filtered_activity(tables.device_activity, meter).where(keys & F.col("panelist_key").isNotNull())
            .select("panelist_key", "activity_date_key").distinct()
            .select("panelist_key", parse_date_key("activity_date_key").alias("day")).where("day IS NOT NULL"))


def features(tables: PanelTables, day: dt.date, meter: MeterFilter = MeterFilter()) -> DataFrame:
    """What is known at the start of ``day`` about every ``panelist_key`` with a
    meter day in the ``WEEKS`` weeks before: past activity, mails and profile.

    Nothing dated ``day`` or later is read. Keys without a member have no profile
    and no mails; a profile that several members share counts by its largest values.
    """
    ago = F.datediff(date_lit(day), "day")
    covered = min(HISTORY_DAYS, (day - dt.datetime.strptime(str(meter.after_date_key), "%Y%m%d").date()).days - 1)
    used = _meter_days(tables, day - dt.timedelta(days=HISTORY_DAYS), day, meter).groupBy("panelist_key").agg(
        (F.count(F.lit(1)) * (HISTORY_DAYS / covered)).alias("share"),
        *[F.count(F.when(ago <= n, 1)).alias(f"days_{n}") for n in (7, 28)], F.min(ago).alias("idle"))
    active = used.where(F.col("idle") <= WEEKS * 7).withColumn("idle_log", F.log1p("idle"))

    since = F.col("mail_timestamp").between(ntz(f"{day - dt.timedelta(days=HISTORY_DAYS)} 00:00:00"), ntz(f"{day} 00:00:00"))
    mails = (tables.mail_events.where(since & (F.col("mail_timestamp") < ntz(f"{day} 00:00:00")) & F.col("event_type").isin("Open", "Click"))
             .groupBy(F.col("mail_tags_panelist").alias("p_codigo"))
             .agg(F.max((F.col("event_type") == "Open").cast("double")).alias("opened"),
                  F.max((F.col("event_type") == "Click").cast("double")).alias("clicked")))
    members = tables.members.where("panelist_key IS NOT NULL").join(mails, "p_codigo", "left")
    profile = members.groupBy("panelist_key").agg(
        F.max("opened").alias("opened"), F.max("clicked").alias("clicked"), F.lit(1.0).alias("known"),
        F.max((F.col("p_estado") == STATUS_ACTIVE).cast("double")).alias("status_active"),
        F.max((F.col("meter_status") == "ok").cast("double")).alias("meter_ok"),
        F.max(F.log1p(F.greatest(F.lit(0), F.datediff(date_lit(day), F.to_date("p_fecha_registro"))) / 30.0)).alias("tenure"),
        F.max(F.least(F.lit(100), F.datediff(date_lit(day), "p_fecha_nacimiento") / 365.25) / 10).alias("age"))
    found = active.join(profile, "panelist_key", "left")
    return found.select("panelist_key", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def train(tables: PanelTables, day: dt.date, meter: MeterFilter = MeterFilter()) -> PipelineModel:
    """A model of who, active before ``day``, has no meter day in the ``WEEKS``
    weeks from it on. Those weeks must be over when the model is used."""
    later = _meter_days(tables, day, day + dt.timedelta(days=WEEKS * 7), meter).select("panelist_key").distinct()
    rows = features(tables, day, meter).join(later.withColumn("stayed", F.lit(1)), "panelist_key", "left")
    labelled = rows.withColumn("silent", F.col("stayed").isNull().cast("double"))
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
             LogisticRegression(labelCol="silent", regParam=1e-4, maxIter=50)]
    return Pipeline(stages=steps).fit(labelled)


def load(path: str) -> PipelineModel:
    """A model saved with ``model.write().save(path)``."""
    return PipelineModel.load(path)


def score(tables: PanelTables, model: PipelineModel, day: dt.date, meter: MeterFilter = MeterFilter()) -> DataFrame:
    """``churn_risk``, the chance of no meter day in the ``WEEKS`` weeks from
    ``day`` on, for every ``panelist_key`` active in the ``WEEKS`` weeks before."""
    return model.transform(features(tables, day, meter)).select(
        "panelist_key", vector_to_array("probability")[1].alias("churn_risk"))
