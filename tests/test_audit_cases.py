"""The mapping audit checks on a small hand-made extract, and on an empty one."""

from __future__ import annotations

from panelcraft.config import AuditConfig
from panelcraft.plans import audit
from tests.builders import frame

CFG = AuditConfig(expected_panel="main")

# Made up for the test: extract rows with a split majority, a NULL destination
# and a campaign without variables.
EXTRACT = [
    ("age", "age", "main", "c1"),
    ("age", "age", "main", "c2"),
    ("age", "kids", "other", "c3"),
    ("sex", "sex", "main", "c1"),
    ("sex", "gender", "main", "c2"),
    ("zip", "zip", "main", "c1"),
    ("zip", None, "main", "c2"),
    ("zip", "zip", "other", "c3"),
    (None, None, "main", "c4"),
]
DDL = "source_var string, dest_var string, panel string, campaign string"


def _extract(spark, rows=EXTRACT):
    return frame(spark, DDL, rows)


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_destinations_per_variable_counts_null_once(spark):
    got = dict((r.source_var, r.n_destinations) for r in audit.destinations_per_variable(_extract(spark)).collect())
    assert got == {"age": 2, "sex": 2, "zip": 2, None: 1}


def test_count_deviation_against_reference_variable(spark):
    ex = _extract(spark)
    assert audit.baseline(ex, CFG).first().asDict() == {"reference_var": "age", "baseline": 2}
    got = _set(audit.count_deviation(ex, CFG))
    want = [("age", 3, "c1"), ("age", 3, "c2"), ("age", 3, "c3"),
            ("zip", 3, "c1"), ("zip", 3, "c2"), ("zip", 3, "c3"), (None, 1, "c4")]
    assert got == _set(frame(spark, "source_var string, n long, campaign string", want))


def test_missing_campaigns_includes_campaign_without_variables(spark):
    got = {r.source_var: r.missing_campaigns for r in audit.missing_campaigns(_extract(spark)).collect()}
    assert got == {"age": "c4", "sex": "c3, c4", "zip": "c4"}


def test_minority_mappings_and_tie_to_smallest(spark):
    ex = _extract(spark)
    assert {r.source_var: r.majority_dest for r in audit.majority_destinations(ex).collect()} == {
        "age": "age", "sex": "gender", "zip": "zip"}
    assert sorted(tuple(r) for r in audit.minority_mappings(ex).collect()) == [
        ("age", "kids", "c3"), ("sex", "sex", "c1")]


def test_panel_corrections_take_first_minority_campaign(spark):
    got = sorted(tuple(r) for r in audit.panel_corrections(_extract(spark), CFG).collect())
    assert got == [("c1", "main", "main"), ("c3", "other", "main")]


def test_missing_pairs_and_present_pairs_make_the_grid(spark):
    ex = _extract(spark)
    missing = {tuple(r) for r in audit.missing_campaign_pairs(ex).collect()}
    present = {(r.source_var, r.campaign or "NA") for r in ex.collect() if r.source_var is not None}
    variables = {r.source_var for r in ex.collect() if r.source_var is not None}
    universe = {r.campaign or "NA" for r in ex.collect()}
    assert not missing & present
    assert missing | present == {(v, c) for v in variables for c in universe}


def test_one_corrupted_mapping_adds_one_minority_row(spark):
    # Made up for the test: four agreeing mappings, then one deliberately corrupted.
    clean = [("age", "age", "main", f"c{i}") for i in range(1, 5)]
    corrupted = clean[:3] + [("age", "kids", "main", "c4")]
    assert audit.minority_mappings(_extract(spark, clean)).count() == 0
    assert [tuple(r) for r in audit.minority_mappings(_extract(spark, corrupted)).collect()] == [
        ("age", "kids", "c4")]


def test_no_rows_in_expected_panel_flags_every_variable(spark):
    ex = _extract(spark)
    cfg = AuditConfig(expected_panel="nowhere")
    assert audit.baseline(ex, cfg).first().asDict() == {"reference_var": None, "baseline": 0}
    assert audit.count_deviation(ex, cfg).count() == ex.count()


def test_empty_extract_gives_empty_reports(spark):
    empty = frame(spark, DDL, [])
    reports = audit.audit_reports(empty, CFG)
    assert all(df.count() == 0 for df in reports.values())
    assert audit.stack_reports(reports).count() == 0
    assert audit.baseline(empty, CFG).first().asDict() == {"reference_var": None, "baseline": 0}
