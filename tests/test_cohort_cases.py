"""Cohort operators on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from panelcraft.config import RECRUITMENT_SURVEYS
from panelcraft.operators.aggregates import activity_matrix, activity_total
from panelcraft.operators.joins import latest_per_key, top_per_group
from panelcraft.plans import cohort
from tests.builders import frame, ts, write_tables

SURVEY = RECRUITMENT_SURVEYS[5]

# Members, codes, events and devices below are made up for the tests.


def test_latest_per_key_keeps_ties_and_skips_null_times(spark):
    df = frame(spark, "pdev_id long, pdev_p_id long, pdev_creation_timestamp timestamp_ntz", [
        (1, 10, ts("2022-03-01 10:00:00")), (2, 10, ts("2022-03-01 10:00:00")),
        (3, 10, ts("2022-02-01 10:00:00")), (4, 20, None), (5, 20, None)])
    got = sorted(r.pdev_id for r in latest_per_key(df, "pdev_p_id", "pdev_creation_timestamp").collect())
    assert got == [1, 2]


def test_top_per_group_breaks_ties_by_lowest_item(spark):
    df = frame(spark, "m string, device_key long, n long", [("a", 9, 3), ("a", 7, 3), ("b", 9, 5), ("b", 7, 1)])
    got = sorted(tuple(r) for r in top_per_group(df, "m", "device_key", "n").collect())
    assert got == [("a", 7, 3), ("b", 9, 5)]


def test_activity_matrix_counts_repeats_and_keeps_undated_codes(spark):
    d1, d2 = dt.date(2022, 3, 1), dt.date(2022, 3, 2)
    df = frame(spark, "panelist_code string, date date",
               [("a", d1), ("a", d1), ("a", d2), ("b", d2), ("c", None), ("d", dt.date(2022, 5, 1))])
    m = {r.panelist_code: r for r in activity_matrix(df, "panelist_code", "date", d1, 61).collect()}
    assert m["a"].day_counts[:2] == [2, 1] and m["a"].days == 3
    assert m["b"].day_counts[:2] == [0, 1] and m["b"].days == 1
    assert m["c"].days == 0 and m["d"].days == 0
    assert all(len(r.day_counts) == 61 and sum(r.day_counts) == r.days for r in m.values())
    totals = {r.panelist_code: r.days for r in activity_total(df, "panelist_code", "date").collect()}
    assert totals == {"a": 3, "b": 1, "c": 0, "d": 1}


def _member(p_id, code, country="ES", status=70, key=None):
    return (p_id, code, country, 1, dt.date(1990, 1, 1), ts("2020-01-15 08:00:00"), status, None, None,
            key, None, "ok")


def test_report_keeps_side_table_fan_out(spark, scratch):
    tables = write_tables(
        spark, scratch,
        members=[_member(1, "aaaaaaaaaaaa"), _member(2, "bbbbbbbbbbbb")],
        member_events=[
            (100, 1, 5, SURVEY, 20, None, ts("2022-03-02 00:01:00")),
            (101, 1, 5, SURVEY, 21, "CO_1", ts("2022-03-03 00:00:00")),
            (102, 1, 5, SURVEY, 21, "CO_2", ts("2022-03-04 00:00:00")),
            (103, 2, 5, SURVEY.lower(), 20, None, ts("2022-03-02 00:01:00")),
        ],
        geo_states=[(1, "aaaaaaaaaaaa", "HOME_CONFIRMED", ts("2022-03-01 00:00:00")),
                    (2, "aaaaaaaaaaaa", "HOME_PENDING", ts("2022-03-02 00:00:00")),
                    (3, "aaaaaaaaaaaa", None, ts("2022-03-03 00:00:00"))],
    )
    report = cohort.cohort_report(tables).collect()
    assert len(report) == 6
    assert {r.activated for r in report} == {1}
    assert sorted(str(r.geoloc_state) for r in report) == sorted(
        ["HOME_CONFIRMED", "HOME_PENDING", "None"] * 2)
    assert {r.launch for r in report} == {"soft"}
    assert all(r.day_counts is None and r.days is None for r in report)


def test_member_without_activation_gets_zero(spark, scratch):
    tables = write_tables(
        spark, scratch,
        members=[_member(1, "aaaaaaaaaaaa")],
        member_events=[(100, 1, 5, SURVEY, 20, None, ts("2022-03-02 00:04:00")),
                       (101, 1, 5, SURVEY, 21, "co_1", ts("2022-03-03 00:00:00")),
                       (102, 1, 5, SURVEY, 21, "CO_10", ts("2022-03-03 00:00:00"))],
    )
    (row,) = cohort.cohort_report(tables).collect()
    assert row.activated == 0 and row.launch == "full" and row.opened is None


def test_primary_device_counts_over_all_cohort_members(spark, scratch):
    def act(key, device, date_key):
        return (key, device, date_key, 120000, "all", "smartphone", "installed", "active", 20220101)

    tables = write_tables(
        spark, scratch,
        members=[_member(1, "aaaaaaaaaaaa", key=11), _member(2, "bbbbbbbbbbbb", key=12)],
        member_events=[(100, 1, 5, SURVEY, 20, None, ts("2022-03-02 00:01:00")),
                       (101, 2, 5, SURVEY, 20, None, ts("2022-03-02 00:01:00"))],
        device_activity=[act(11, 7, 20220302), act(11, 7, 20220302), act(11, 9, 20220303),
                         act(12, 9, 20220304), act(12, 9, 20220301), act(11, 9, 0)],
    )
    got = sorted(tuple(r) for r in cohort.primary_device(tables).collect())
    assert got == [("aaaaaaaaaaaa", 7, 2), ("bbbbbbbbbbbb", 9, 2)]


def test_meter_gaps_match_a_day_by_day_count(spark, scratch):
    # Made up for the test: activity on both window edges, an exact repeat, an impossible
    # date, a NULL key, a tablet row, a code shared with an uninvited member and a code
    # without a warehouse key.
    members = [_member(1, "aaaaaaaaaaaa", key=10), _member(2, "bbbbbbbbbbbb", key=20),
               _member(3, "bbbbbbbbbbbb", key=30), _member(4, "cccccccccccc"),
               _member(5, "dddddddddddd", key=50), _member(6, None, key=60),
               _member(7, "eeeeeeeeeeee", key=70)]
    invited = [1, 2, 4, 5, 6]
    events = [(100 + p, p, 5, SURVEY, 20, None, ts("2022-03-02 00:01:00")) for p in invited]

    def act(key, date_key, device="smartphone", kind="all"):
        return (key, key * 10, date_key, 100, kind, device, "installed", "active", 20220101)

    activity = [act(10, 20220302), act(10, 20220302), act(10, 20220305), act(10, 20220531),
                act(10, 20220601), act(10, 20220230), act(10, None), act(10, 20220401, "tablet"),
                act(10, 20220402, kind="other"), act(30, 20220410), act(60, 20220320), act(70, 20220320)]
    tables = write_tables(spark, scratch, members=members, member_events=events, device_activity=activity)

    start, end = dt.date(2022, 3, 2), dt.date(2022, 6, 1)
    length = (end - start).days
    keys = {}
    for m in members:
        if m[1] is not None and m[9] is not None:
            keys.setdefault(m[9], m[1])
    codes = {m[1] for m in members if m[0] in invited and m[1] is not None}
    days = {c: set() for c in codes}
    for key, _, date_key, _, kind, device, *_ in activity:
        if key not in keys or keys[key] not in codes or kind != "all" or device != "smartphone" or date_key is None:
            continue
        try:
            day = dt.date(date_key // 10000, date_key // 100 % 100, date_key % 100)
        except ValueError:
            continue
        if start <= day < end:
            days[keys[key]].add((day - start).days)
    want = {}
    for code, active in days.items():
        longest, run = 0, 0
        for d in range(length):
            run = 0 if d in active else run + 1
            longest = max(longest, run)
        want[code] = (len(active), longest)

    got = {r.p_codigo: (r.active_days, r.longest_gap) for r in cohort.meter_gaps(tables).collect()}
    assert got == want
    assert want["aaaaaaaaaaaa"] == (3, 86) and want["cccccccccccc"] == (0, length)
