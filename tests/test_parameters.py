"""The report and audit entry points take their run parameters."""

from __future__ import annotations

import dataclasses

from pyspark.sql import functions as F

from panelcraft import jobs
from panelcraft.config import AuditConfig, CohortConfig


def test_cohort_report_for_one_survey_keeps_its_invitations(spark, sf001):
    full = jobs.cohort_report(spark, sf001)
    survey = full.groupBy("enc_nombre").count().orderBy(F.desc("count"), "enc_nombre").first().enc_nombre
    cfg = dataclasses.replace(CohortConfig(), surveys=(survey,))
    one = jobs.cohort_report(spark, sf001, cfg)
    assert {r.enc_nombre for r in one.select("enc_nombre").distinct().collect()} == {survey}
    assert one.count() == full.where(F.col("enc_nombre") == survey).count()


def test_mapping_audit_for_another_country_matches_the_all_country_audit(spark, sf001):
    every = jobs.audit_all_countries(spark, sf001)
    country = every.groupBy("country").count().orderBy(F.desc("count"), "country").first().country
    cfg = dataclasses.replace(AuditConfig(), country=country)
    got = (jobs.mapping_audit(spark, sf001, cfg).where(F.col("report") == "missing_campaigns")
           .select("source_var", "missing_campaigns"))
    want = every.where(F.col("country") == country).select("source_var", "missing_campaigns")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
