"""Derived labels and flags of the cohort report.

Each function returns a ``Column`` built from ``when`` chains, so the labels
are computed inside the scan's codegen stage with no Python in the hot path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcraft.config import CutoffRule
from panelcraft.functions.dates import ntz

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(value: ColumnOrName, edges: Sequence[float], labels: Sequence) -> Column:
    """Label ``value`` by the half-open interval of ``edges`` it falls in.

    ``labels`` has one more entry than ``edges``: ``labels[0]`` for values
    below ``edges[0]``, ``labels[i]`` for ``edges[i-1] <= value < edges[i]``
    and the last for ``value >= edges[-1]``. NULL stays NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs exactly one more label than edges")
    v = _col(value)
    expr = None
    for edge, label in reversed(list(zip(edges, labels[1:]))):
        cond = v >= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.when(v.isNotNull(), F.lit(labels[0]))
    kinds = {type(x) for x in labels if x is not None}
    if kinds == {int}:
        return expr.cast("int")
    return expr.cast("string")


def recode(value: ColumnOrName, mapping: Sequence[tuple[float, str]],
           below: tuple[float, str] | None = None) -> Column:
    """Map numeric codes to labels; text input is parsed as a number first.

    ``mapping`` lists exact (code, label) pairs; ``below`` = (limit, label)
    labels every value under ``limit``. Unparsable text and anything else
    gives NULL.
    """
    v = _col(value).try_cast("double")
    expr = None
    for code, label in mapping:
        cond = v == F.lit(float(code))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if below is not None:
        limit, label = below
        cond = v < F.lit(float(limit))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.cast("string")


def cutoff_for(country: ColumnOrName, survey: ColumnOrName,
               rules: Sequence[CutoffRule]) -> Column:
    """The cutoff instant of each row: the first matching rule's, else NULL."""
    c, s = _col(country), _col(survey)
    expr = None
    for rule in rules:
        cond = F.lit(True)
        if rule.countries is not None:
            cond = cond & c.isin(list(rule.countries))
        if rule.survey is not None:
            cond = cond & (s == F.lit(rule.survey))
        expr = F.when(cond, ntz(rule.cutoff)) if expr is None else expr.when(cond, ntz(rule.cutoff))
    return expr


def installed_before(created: ColumnOrName, cutoff: Column) -> Column:
    """1 if the device was created before the cutoff, 0 if not or never.

    A NULL creation time gives 0 whatever the cutoff; a row with no cutoff
    gives NULL.
    """
    t = _col(created)
    return (
        F.when(t.isNull(), F.lit(0))
        .when(cutoff.isNull(), F.lit(None))
        .when(t < cutoff, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def logged_in_after(last_login: ColumnOrName, cutoff: Column) -> Column:
    """1 if the last login is at or after the cutoff, 0 if before or never.

    A NULL login gives 0 whatever the cutoff; a row with no cutoff gives NULL.
    """
    t = _col(last_login)
    return (
        F.when(t.isNull(), F.lit(0))
        .when(cutoff.isNull(), F.lit(None))
        .when(t >= cutoff, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def phase(ts: ColumnOrName, cutoff: dt.datetime, before: str = "soft",
          after: str = "full") -> Column:
    """``before`` for times before ``cutoff``, ``after`` from it on, NULL for NULL."""
    t = _col(ts)
    return F.when(t < ntz(cutoff), F.lit(before)).when(t >= ntz(cutoff), F.lit(after))


def status_flag(status: ColumnOrName, code: int) -> Column:
    """``"1"`` when the status equals ``code``, otherwise ``"0"`` (NULL too)."""
    return F.when(_col(status) == F.lit(code), F.lit("1")).otherwise(F.lit("0"))


def equals_flag(value: ColumnOrName, target: str) -> Column:
    """1 when ``value`` is exactly ``target``, otherwise 0."""
    return F.when(_col(value) == F.lit(target), F.lit(1)).otherwise(F.lit(0)).cast("int")


def apply_rules(current: ColumnOrName, rules: Sequence[tuple[Column, object]]) -> Column:
    """Run "where predicate, set value" rules in order over ``current``.

    Later rules overwrite earlier ones, so the last matching rule wins; rows
    no rule matches keep ``current``. Built as one ``when`` chain in reverse
    rule order.
    """
    expr = None
    for cond, value in reversed(list(rules)):
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    base = _col(current)
    return base if expr is None else expr.otherwise(base)
