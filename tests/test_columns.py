"""Column functions on hand-built rows, boundaries included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcraft.config import (
    AGE_EDGES, AGE_LABELS, ANDROID_OTHER_BELOW, ANDROID_VERSIONS, SENIORITY_EDGES, SENIORITY_LABELS,
    CohortConfig,
)
from panelcraft.functions.dates import (
    age_years, calendar_months, date_stamp, is_date_key, months_before, parse_date_key, within_months,
)
from panelcraft.functions.frames import drop_blank, normalize_types
from panelcraft.functions.labels import apply_rules, band, phase, recode, status_flag
from panelcraft.plans.cohort import with_cutoff_flags
from tests.builders import frame, ts

AB = CohortConfig().ab_survey
REGULAR = "RKT_720533_ES_m_weekly_recruitment_V3"


def test_cutoff_flags_follow_first_matching_rule(spark):
    rows = [
        ("MX", REGULAR, ts("2022-03-02 00:00:00"), ts("2022-03-02 00:00:01"), 1, 1),
        ("BR", REGULAR, ts("2022-03-02 00:00:01"), None, 0, 0),
        ("MX", AB, ts("2022-04-01 00:00:00"), ts("2022-05-01 00:00:00"), 1, 0),
        ("ES", REGULAR, ts("2022-03-10 00:00:00"), ts("2022-03-27 00:00:01"), 1, 1),
        ("ES", AB, ts("2022-04-01 00:00:00"), ts("2022-05-01 00:00:00"), 0, 1),
        ("CL", AB, ts("2022-04-01 00:00:00"), ts("2022-06-01 00:00:00"), 1, 1),
        ("CL", REGULAR, ts("2022-01-01 00:00:00"), ts("2022-06-01 00:00:00"), None, None),
        ("CL", REGULAR, None, None, 0, 0),
        ("es", REGULAR, ts("2022-01-01 00:00:00"), ts("2022-06-01 00:00:00"), None, None),
    ]
    df = frame(spark, "p_pais string, enc_nombre string, pdev_creation_timestamp timestamp_ntz, "
                      "pdev_last_login_timestamp timestamp_ntz, want_i int, want_l int", rows)
    got = with_cutoff_flags(df).collect()
    for r in got:
        assert (r.installed_before, r.logged_in_after) == (r.want_i, r.want_l), r


def test_age_years_and_bands_at_boundaries(spark):
    cases = [
        (dt.date(2006, 6, 2), 15, None), (dt.date(2006, 6, 1), 16, "16_24"),
        (dt.date(1997, 6, 1), 24, "16_24"), (dt.date(1997, 5, 31), 25, "25_34"),
        (dt.date(1957, 6, 1), 64, "55_64"), (dt.date(1957, 5, 31), 65, "65+"),
        (dt.date(1900, 1, 1), 122, "65+"), (None, None, None),
    ]
    df = frame(spark, "birth date, want_age int, want_band string", cases)
    age = age_years("birth", dt.date(2022, 6, 1))
    out = df.select(age.alias("age"), band(age, AGE_EDGES, (None, *AGE_LABELS)).alias("band"),
                    "want_age", "want_band").collect()
    for r in out:
        assert (r.age, r.band) == (r.want_age, r.want_band), r


def test_calendar_months_ignore_the_day(spark):
    df = frame(spark, "r date, i date, want int", [
        (dt.date(2022, 2, 28), dt.date(2022, 3, 1), 1),
        (dt.date(2022, 3, 1), dt.date(2022, 3, 31), 0),
        (dt.date(2022, 5, 1), dt.date(2022, 3, 2), -2),
        (None, dt.date(2022, 3, 2), None),
    ])
    for r in df.select(calendar_months("r", "i").alias("m"), "want").collect():
        assert r.m == r.want


def test_seniority_bands(spark):
    cases = [(-1, 1), (3, 1), (4, 2), (11, 2), (12, 3), (35, 3), (36, 4), (71, 4), (72, 5), (None, None)]
    df = frame(spark, "m int, want int", cases)
    for r in df.select(band("m", SENIORITY_EDGES, SENIORITY_LABELS).alias("s"), "want").collect():
        assert r.s == r.want


def test_android_labels_parse_text(spark):
    cases = [("27", "Other"), ("28", "9"), ("29", "10"), ("30", "11"), ("31", "12"), ("32", None),
             ("15.4", "Other"), ("unknown", None), ("", None), (None, None), ("28.5", None)]
    df = frame(spark, "os string, want string", cases)
    label = recode("os", ANDROID_VERSIONS, (ANDROID_OTHER_BELOW, "Other"))
    for r in df.select(label.alias("v"), "want").collect():
        assert r.v == r.want


def test_launch_phase_and_status_flag(spark):
    df = frame(spark, "t timestamp_ntz, s int", [
        (ts("2022-03-02 00:03:14"), 81), (ts("2022-03-02 00:03:15"), 70), (None, None)])
    out = df.select(phase("t", dt.datetime(2022, 3, 2, 0, 3, 15)).alias("p"),
                    status_flag("s", 81).alias("f")).collect()
    assert [(r.p, r.f) for r in out] == [("soft", "1"), ("full", "0"), (None, "0")]


def test_rules_run_in_order_and_last_match_wins(spark):
    df = frame(spark, "v string, a int", [("0", 30), ("1", 70), ("1", 10), ("0", None)])
    rules = [(F.col("a") >= 20, "adult"), (F.col("a") >= 65, "senior")]
    out = [r.x for r in df.select(apply_rules("v", rules).alias("x")).collect()]
    assert out == ["adult", "senior", "1", "0"]


def test_lookback_keeps_time_and_clamps_the_day(spark):
    bound = spark.range(1).select(months_before(dt.datetime(2022, 5, 31, 18, 45), 1).alias("b")).first().b
    assert bound == dt.datetime(2022, 4, 30, 18, 45)
    df = frame(spark, "t timestamp_ntz", [(ts("2022-04-30 18:44:59"),), (ts("2022-04-30 18:45:00"),),
                                          (ts("2022-07-01 00:00:00"),), (None,)])
    kept = df.where(within_months("t", dt.datetime(2022, 5, 31, 18, 45), 1)).count()
    assert kept == 2


def test_date_keys_must_be_real_dates(spark):
    df = frame(spark, "k int", [(20220228,), (20220230,), (20220431,), (0,), (None,), (20221301,)])
    got = [r.d for r in df.select(parse_date_key("k").alias("d")).collect()]
    assert got == [dt.date(2022, 2, 28), None, None, None, None, None]


def test_date_key_check_matches_the_calendar(spark):
    def real(k):
        try:
            dt.date(k // 10000, k // 100 % 100, k % 100)
            return k > 0
        except ValueError:
            return False

    keys = [y * 10000 + m * 100 + d for y in (1900, 1999, 2000, 2022, 2024, 2100)
            for m in range(0, 14) for d in range(0, 33)]
    keys += [0, -1, -20220101, 101, 99991231, 100000101, 2147483647]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k int")
    got = {r.k: r.ok for r in df.select("k", is_date_key("k").alias("ok")).collect()}
    assert got.pop(None) is None
    assert got == {k: real(k) for k in keys}


def test_date_stamp_format():
    assert date_stamp("output_df1", dt.date(2022, 6, 1)) == "output_df1_2022_06_01"


def test_drop_blank_keeps_spaces(spark):
    df = frame(spark, "k int, v string", [(1, ""), (2, None), (3, " "), (4, "Sí"), (4, "Sí")])
    assert sorted(r.k for r in drop_blank(df, ["v"]).collect()) == [3, 4, 4]


def test_normalize_types_casts_everything_but_text(spark):
    df = frame(spark, "a long, s string, d date, t timestamp_ntz",
               [(3, "x", dt.date(1970, 1, 11), ts("1970-01-02 00:00:01.5")), (None, None, None, None)])
    out = normalize_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["double", "string", "double", "double"]
    first, second = out.collect()
    assert (first.a, first.s, first.d, first.t) == (3.0, "x", 10.0, 86401.5)
    assert (second.a, second.s, second.d, second.t) == (None, None, None, None)
