"""Distributed row numbering and the missing-item operators, against brute force."""

from __future__ import annotations

import itertools

import pytest

from panelcraft.operators.aggregates import missing_items, missing_pairs
from tests.builders import frame


def _null_first(v):
    return (v is not None, v if v is not None else "")


# Made up for the test: (group, key, item) rows with a NULL item, a NULL key,
# a NULL group, repeated rows, a key mapping every item and groups of one item.
GRID_ROWS = [
    ("g1", "a", "x"), ("g1", "a", "y"), ("g1", "a", "y"), ("g1", "b", "z"),
    ("g1", "c", "x"), ("g1", "c", "y"), ("g1", "c", "z"), ("g1", "c", None),
    ("g1", None, "w"), ("g1", "d", None),
    ("g2", "a", "q"), ("g2", "e", "q"),
    ("g3", "f", "m"), ("g3", "f", "n"), ("g3", "h", "p"),
    (None, "a", "x"), (None, "k", "v"), (None, "k", None),
]


def _brute(rows, grouped):
    groups = {}
    for g, k, i in rows:
        gkey = g if grouped else None
        universe, present = groups.setdefault(gkey, (set(), {}))
        universe.add(i if i is not None else "NA")
        if k is not None:
            present.setdefault(k, set()).add(i if i is not None else "NA")
    out = {}
    for gkey, (universe, present) in groups.items():
        for k, have in present.items():
            if universe - have:
                out[(gkey, k)] = sorted(universe - have)
    return out


@pytest.mark.parametrize("grouped", [False, True])
def test_missing_items_match_brute_force(spark, grouped):
    df = frame(spark, "g string, k string, i string", GRID_ROWS).repartition(3)
    within = ["g"] if grouped else []
    got = {((r.g if grouped else None), r.k): list(r.missing)
           for r in missing_items(df, "k", "i", within=within).collect()}
    assert got == _brute(GRID_ROWS, grouped)


@pytest.mark.parametrize("grouped", [False, True])
def test_missing_pairs_are_the_long_form(spark, grouped):
    df = frame(spark, "g string, k string, i string", GRID_ROWS)
    within = ["g"] if grouped else []
    out = missing_pairs(df, "k", "i", within=within)
    got = sorted((((r.g if grouped else None), r.k, r.i) for r in out.collect()), key=repr)
    want = sorted(((gk, k, i) for (gk, k), items in _brute(GRID_ROWS, grouped).items() for i in items), key=repr)
    assert got == want


def test_numbered_path_on_a_larger_grid(spark):
    # Every third (key, item) pair removed from a 40 x 60 grid.
    rows = [("g", f"k{k:02d}", f"i{i:02d}") for k, i in itertools.product(range(40), range(60))
            if (k + i) % 3]
    df = frame(spark, "g string, k string, i string", rows).repartition(5)
    got = {r.k: list(r.missing) for r in missing_items(df, "k", "i").collect()}
    want = {k: v for (_, k), v in _brute(rows, False).items()}
    assert got == want


def test_large_gaps_are_expanded_in_chunks(spark, monkeypatch):
    from panelcraft.operators import aggregates

    monkeypatch.setattr(aggregates, "GAP_CHUNK", 3)
    # Of 50 items, one key maps all, one only the first and last, one every other.
    rows = [("g", "full", f"i{i:02d}") for i in range(50)]
    rows += [("g", "lone", "i00"), ("g", "lone", "i49")]
    rows += [("g", "half", f"i{i:02d}") for i in range(0, 50, 2)]
    df = frame(spark, "g string, k string, i string", rows)
    got = {r.k: list(r.missing) for r in missing_items(df, "k", "i").collect()}
    assert got == {k: v for (_, k), v in _brute(rows, False).items()}
    assert len(got["lone"]) == 48
