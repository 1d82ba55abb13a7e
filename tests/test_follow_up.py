"""Jobs that follow members, phones and mappings over time, where SQL can't state the result."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft import jobs
from panelcraft.config import AuditConfig
from panelcraft.operators.aggregates import missing_pairs
from panelcraft.plans import audit, audit_trend, churn, timelines
from panelcraft.plans.devices import shared_device_groups
from panelcraft.plans.mapping_history import add_copy, history_of
from panelcraft.plans.weights import rake
from panelcraft.sources.tables import PanelTables
from tests.builders import frame, ts, write_tables
from tests.oracle import duck, sql_rows


def test_groups_of_members_who_share_phones(spark):
    # Sign-ins are made up for the test.
    users = [(1, "A1"), (2, "a1"), (2, "b"), (3, "b"), (3, "c"), (4, "d"), (5, None), (6, ""), (7, ""), (8, "0" * 16), (9, "0" * 16),
             (None, "d"), (10, "e"), (11, "e"), (11, "e"), *((n, "shop") for n in range(20, 60))]
    logins = frame(spark, "login_id long, login_p_id long, hardware_id string", [(i, *u) for i, u in enumerate(users)])
    found = {r.p_id: (r.group_id, r.members, r.phones) for r in shared_device_groups(logins).collect()}
    assert found == {1: (1, 3, 3), 2: (1, 3, 3), 3: (1, 3, 3), 10: (10, 2, 1), 11: (10, 2, 1), **{n: (20, 40, 1) for n in range(20, 60)}}


def test_groups_on_the_panel(spark, sf001):
    _, rows = sql_rows(duck(sf001), "SELECT DISTINCT login_p_id, lower(hardware_id) FROM device_logins WHERE login_p_id IS NOT NULL "
                                    "AND hardware_id IS NOT NULL AND hardware_id NOT IN ('', '0000000000000000')")
    group = {m: m for m, _ in rows}
    users = defaultdict(list)
    for member, phone in rows:
        users[phone].append(member)
    while True:
        before = dict(group)
        for members in users.values():
            low = min(group[m] for m in members)
            group |= {m: low for m in members}
        if group == before:
            break
    sizes = Counter(group.values())
    found = {r.p_id: (r.group_id, r.members) for r in jobs.shared_device_groups(spark, sf001).collect()}
    assert found == {m: (g, sizes[g]) for m, g in group.items() if sizes[g] > 1}


def test_sessions_join_readings_up_to_half_an_hour_apart(spark):
    times = [(20220302, 235959), (20220303, 2959), (20220303, 2959), (20220303, 10000), (20220303, 5), (20220303, 6000), (20220230, 1), (20220303, None)]
    readings = frame(spark, "panelist_key long, device_key long, activity_date_key int, activity_time_key int", [(1, 2, *t) for t in times])
    found = sorted((r.session_start, r.session_end, r.moments) for r in timelines.meter_sessions(readings).collect())
    assert found == [(ts("2022-03-02 23:59:59"), ts("2022-03-03 00:29:59"), 3), (ts("2022-03-03 01:00:00"), ts("2022-03-03 01:00:00"), 1)]


def test_reach_of_any_range_from_saved_days(spark, sf001, scratch):
    activity = PanelTables(spark, sf001).device_activity
    for part in ("activity_date_key < 20220501", "activity_date_key >= 20220501"):  # later days need no earlier ones
        timelines.save_daily_reach(activity.where(part), f"{scratch}/daily")
    found = timelines.reach(spark.read.parquet(f"{scratch}/daily"), F.lit("2022-02-15").cast("date"), F.lit("2022-06-30").cast("date")).collect()
    assert len(found) == 375
    days = defaultdict(set)
    for key, member in sql_rows(duck(sf001), "SELECT DISTINCT activity_date_key, panelist_key FROM device_activity WHERE "
                                             "activity_date_key BETWEEN 20220215 AND 20220630")[1]:
        days[key].add(member)
    for r in found:
        exact = len(set().union(*(days[int(f"{r.last_day - dt.timedelta(days=n):%Y%m%d}")] for n in range(r.days))))
        assert abs(r.active_members - exact) <= 0.05 * exact


def test_churn_scores_learn_from_the_past_alone(spark, sf001, scratch):
    tables = PanelTables(spark, sf001)
    day = churn.SCORED_DAY
    model = churn.train(tables, day - dt.timedelta(days=28))
    scores = {r.panelist_key: r.churn_risk for r in churn.score(tables, model, day).collect()}

    class Past(PanelTables):
        device_activity = tables.device_activity.where("activity_date_key < 20220601")
        mail_events = tables.mail_events.where("mail_timestamp < '2022-06-01'")

    past = Past(spark, sf001)
    again = {r.panelist_key: r.churn_risk for r in churn.score(past, churn.train(past, day - dt.timedelta(days=28)), day).collect()}
    assert again.keys() == scores.keys() and np.allclose([again[k] for k in scores], list(scores.values()))
    active = {k for k, in sql_rows(duck(sf001), "SELECT DISTINCT panelist_key FROM device_activity WHERE activity_type = 'all' AND device_type = "
                                                "'smartphone' AND activity_date_key BETWEEN 20220504 AND 20220531")[1]}
    assert scores.keys() == active and all(0 <= s <= 1 for s in scores.values())


def test_weights_meet_every_total(spark, sf001):
    weights = {r.p_id: r.weight for r in jobs.panel_weights(spark, sf001).collect()}
    assert all(w > 0 for w in weights.values())
    members = sql_rows(duck(sf001), "SELECT p_id, p_pais, p_sexo, CASE WHEN a < 16 THEN NULL WHEN a < 25 THEN 1 WHEN a < 35 THEN 2 WHEN a < 45 THEN 3 "
                                    "WHEN a < 55 THEN 4 WHEN a < 65 THEN 5 ELSE a - a + 6 END FROM (SELECT *, floor(date_diff('day', p_fecha_nacimiento, "
                                    "DATE '2022-06-01') / 365.25) AS a FROM members WHERE p_estado = 70)")[1]
    sampled = [{m[t] for m in members if m[0] in weights} for t in (1, 2, 3)]
    stands = [m for m in members if all(m[t + 1] in values for t, values in enumerate(sampled))]
    for trait in (1, 2, 3):
        reached = defaultdict(float)
        for m in members:
            if m[0] in weights:
                reached[m[trait]] += weights[m[0]]
        wanted = Counter(m[trait] for m in stands)
        assert all(abs(reached[v] - n) <= 1e-4 * n for v, n in wanted.items())


def test_contradicting_totals_are_an_error():
    with pytest.raises(ValueError, match="no weights"):  # every sampled woman is young, but most young people are men
        rake([("f", "young"), ("m", "old"), ("m", "young"), ("f", "old")], np.array([1.0, 1.0, 0.0, 0.0]), np.array([1.0, 5.0, 9.0, 1.0]))


def test_adding_copies_day_by_day_gives_the_same_history(spark):
    days = [dt.date(2022, 5, n) for n in (1, 2, 4, 5)]
    held = {("a", None): (0, 1, 3), ("b", 2): (1, 2), (None, 3): (0, 1, 2, 3)}
    ddl = "comp_co_id long, snapshot_date date, comp_source_var_name string, comp_destination_vd_id long, vd_nombre string"
    copies = frame(spark, ddl, [(1, days[i], name, target, "x") for (name, target), at in held.items() for i in at] * 2)
    history = history_of(copies.where(F.col("snapshot_date") == days[0]))
    for day in (days[1], *days[1:]):  # one day comes twice
        history = add_copy(history, copies.where(F.col("snapshot_date") == day), day)
    whole = sorted(history_of(copies).collect(), key=str)
    assert len(whole) == 4 and sorted(history.collect(), key=str) == whole


def test_findings_of_a_day_are_those_of_its_own_audit(spark, sf0001):
    tables, cfg = PanelTables(spark, sf0001), AuditConfig()
    found = defaultdict(set)
    for r in audit_trend.findings(audit_trend.extracts(tables, cfg), cfg).collect():
        found[r.run_date].add(tuple(r)[1:])
    for day in (dt.date(2022, 5, 2), dt.date(2022, 5, 31), dt.date(2022, 6, 30)):
        class Day(PanelTables):
            members = tables.members.where(F.col("p_fecha_registro") <= F.lit(f"{day} 00:00:00").cast("timestamp_ntz"))
            connector_mappings = tables.mapping_snapshots.where(F.col("snapshot_date") == day).drop("snapshot_date")

        own = replace(cfg, as_of=dt.datetime.combine(day, dt.time()))
        extract = audit.mapping_extract(Day(spark, sf0001), own)
        assert found[day] == {
            *(("count_deviation", r.source_var, None, None, None) for r in audit.count_deviation(extract, own).collect()),
            *(("missing_campaigns", r.source_var, None, r.campaign, None) for r in missing_pairs(extract, "source_var", "campaign").collect()),
            *(("minority_mappings", *r, None) for r in audit.minority_mappings(extract).collect()),
            *(("panel_corrections", None, None, None, r.current_panel) for r in audit.panel_corrections(extract, own).collect())}, day


def test_trend_tells_new_old_and_mended_faults(spark, scratch):
    # One campaign maps "age" to another destination than two others, on the second and third of four days.
    member = [(n, f"c{n}", "ES", 1, None, ts("2022-05-20 10:00:00"), 70, None, n, None, None, None) for n in (1, 2, 3)]
    days = [dt.date(2022, 6, n) for n in (1, 2, 4, 5)]
    tables = write_tables(
        spark, scratch, members=member, member_panels=[(n, 1, "panel_esp") for n in (1, 2, 3)],
        campaigns=[(n, f"camp{n}", n, "FIRST_ACTIVITY_ES") for n in (1, 2, 3)],
        mapping_snapshots=[(n, day, "age", 5, "other" if n == 3 and i in (1, 2) else "age") for i, day in enumerate(days) for n in (1, 2, 3)])
    trend = audit_trend.audit_trend(tables)
    assert not any("/members.parquet" in name for name in trend.inputFiles())  # the extract is made once, not for each check
    rows = trend.where("report = 'minority_mappings'").collect()
    assert sorted((r.run_date.day, r.previous_run_date.day, r.dest_var, r.campaign, r.status) for r in rows) == [
        (2, 1, "other", "camp3", "new"), (4, 2, "other", "camp3", "old"), (5, 4, "other", "camp3", "gone")]
