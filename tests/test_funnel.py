"""The cohort funnel on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from panelcraft.config import RECRUITMENT_SURVEYS, CohortConfig
from panelcraft.plans.funnel import cohort_funnel
from tests.builders import ts, write_tables

FIRST, SECOND = RECRUITMENT_SURVEYS[:2]
DONE = CohortConfig().activation_subtypes[0]


def _member(p_id, key):
    return (p_id, f"code{p_id}", "ES", 1, dt.date(1990, 1, 1), ts("2020-01-15 08:00:00"), 70, None, None, key, None, "ok")


def _meter(key, day, kind="smartphone"):
    return (key, 1, day, 0, "all", kind, None, None, None)


def test_members_count_once_in_each_stage(spark, scratch):
    # Members, events and meter rows are made up for the test.
    tables = write_tables(
        spark, scratch,
        members=[_member(1, 11), _member(2, None), _member(3, 33)],
        member_events=[
            (1, 1, 5, FIRST, 20, None, ts("2022-03-02 10:00:00")),
            (2, 1, 5, FIRST, 20, None, ts("2022-03-04 10:00:00")),  # invited again
            (3, 1, 5, FIRST, 21, DONE, ts("2022-03-02 09:00:00")),  # before the invitation
            (4, 1, 5, SECOND, 21, DONE, ts("2022-03-05 00:00:00")),  # by another survey
            (5, 2, 5, FIRST, 20, None, ts("2022-03-02 11:00:00")),
            (6, 2, 5, FIRST, 21, DONE, ts("2022-03-02 11:00:00")),
            (7, 3, 5, FIRST, 20, None, None),
            (8, 9, 5, FIRST, 20, None, ts("2022-03-02 11:00:00")),  # an unknown member
        ],
        device_activity=[_meter(11, 20220302), _meter(11, 20220302), _meter(11, 20220309), _meter(11, 20220230),
                         _meter(33, 20220303)])
    assert sorted(tuple(r) for r in cohort_funnel(tables).collect()) == [
        (FIRST, dt.date(2022, 3, 2), 2, 2, 1, 1, 0.0, 0.0),
        (FIRST, dt.date(2022, 3, 4), 1, 0, 0, 0, None, None),
        (FIRST, dt.date(2022, 3, 5), 0, 0, 1, 0, 3.0, None),
    ]
