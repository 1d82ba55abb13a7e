"""Aggregations and set operations of the two pipelines.

Every aggregate here is a plain ``groupBy`` or a global aggregate, so Spark
combines map-side before the shuffle. The few operators that must put a
group's values into one row (a joined string) first reduce the group to its
distinct values, which the lookup tables bound.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions.dates import date_lit
from panelcraft.operators.joins import null_first_key
from panelcraft.operators.ordering import number_rows


def activity_counts(df: DataFrame, key: str, date: str) -> DataFrame:
    """Rows per ``(key, date)`` with a non-NULL date: the long activity matrix."""
    return (df.where(F.col(date).isNotNull())
            .groupBy(key, date).agg(F.count(F.lit(1)).alias("n")))


def activity_matrix(df: DataFrame, key: str, date: str, start: dt.date,
                    days: int) -> DataFrame:
    """One row per ``key`` with ``day_counts``, the row count of each of ``days``
    days from ``start`` (0 where absent), and ``days``, their sum.

    A fixed date list keeps the schema independent of the data. The counts
    are conditional sums of one aggregate, so a key with many rows is
    combined map-side. Rows dated outside the window or NULL count nowhere,
    but their key still gets a row.
    """
    offset = F.datediff(F.col(date), date_lit(start))
    staged = df.select(F.col(key), offset.alias("__day"))
    sums = [F.sum(F.when(F.col("__day") == F.lit(i), F.lit(1)).otherwise(F.lit(0))).cast("long")
            for i in range(days)]
    counts = staged.groupBy(key).agg(F.array(*sums).alias("day_counts"))
    total = F.aggregate("day_counts", F.lit(0).cast("long"), lambda acc, x: acc + x)
    return counts.withColumn("days", total)


def activity_matrix_wide(df: DataFrame, key: str, date: str,
                         dates: Sequence[dt.date] | None = None) -> DataFrame:
    """One row per ``key`` and one count column ``d_yyyyMMdd`` per date, plus ``days``.

    Without ``dates`` the columns are the dates that occur in the data (Spark
    lists them itself); passing ``dates`` fixes the schema.
    """
    dated = df.where(F.col(date).isNotNull()).select(
        key, F.date_format(F.col(date), "yyyyMMdd").alias("__day"))
    values = None if dates is None else [d.strftime("%Y%m%d") for d in dates]
    wide = dated.groupBy(key).pivot("__day", values).count()
    day_cols = [c for c in wide.columns if c != key]
    keys = df.select(key).distinct()
    out = keys.join(wide, key, "left")
    filled = [F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(f"d_{c}") for c in day_cols]
    out = out.select(F.col(key), *filled)
    total = sum((F.col(f"d_{c}") for c in day_cols), F.lit(0).cast("long"))
    return out.withColumn("days", total.cast("long"))


def activity_total(df: DataFrame, key: str, date: str) -> DataFrame:
    """Rows with a non-NULL date per ``key``; 0 for keys with only NULL dates."""
    return df.groupBy(key).agg(F.count(F.col(date)).alias("days"))


def majority_value(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """The most frequent non-NULL ``value`` per non-NULL ``key``; ties go to the
    smallest value in binary order. Keys whose values are all NULL are omitted.
    """
    votes = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
             .groupBy(key, value).agg(F.count(F.lit(1)).alias("__votes")))
    best = F.min(F.struct((-F.col("__votes")).alias("neg"), F.col(value).alias("v")))
    return votes.groupBy(key).agg(best.alias("__best")).select(key, F.col("__best.v").alias(name))


def first_per_group(df: DataFrame, key: str, value: str,
                    order_by: Sequence[str]) -> DataFrame:
    """``value`` of each group's first row ordered by ``order_by`` ascending,
    NULLs first, binary order. NULL ``key`` is one group.
    """
    order = null_first_key(*order_by)
    first = F.min(F.struct(order.alias("o"), F.col(value).alias("v")))
    return df.groupBy(key).agg(first.alias("__first")).select(key, F.col("__first.v").alias(value))


def join_values(df: DataFrame, key: str, value: str, name: str, sep: str = ", ",
                null_as: str = "NA") -> DataFrame:
    """Each group's distinct values, NULL written ``null_as``, sorted in binary
    order and joined with ``sep``. The group is first reduced to distinct
    values, so only those are gathered into the row.
    """
    values = df.select(key, F.coalesce(F.col(value), F.lit(null_as)).alias("__v")).distinct()
    return values.groupBy(key).agg(
        F.array_join(F.sort_array(F.collect_list("__v")), sep).alias(name))


def first_distinct(df: DataFrame, column: str, scope: Column) -> DataFrame:
    """One row: the smallest non-NULL ``column`` among rows in ``scope`` (NULL if none)."""
    return df.where(scope).agg(F.min(column).alias("reference_var"))


def baseline_count(df: DataFrame, key: str, scope: Column,
                   reference: str | None = None) -> DataFrame:
    """One row: the reference key and the number of ``scope`` rows having it.

    Without ``reference`` the smallest non-NULL key in scope is used. With no
    such rows the key is NULL and the count 0.
    """
    scoped = df.where(scope)
    ref = F.lit(reference) if reference is not None else first_distinct(scoped, key, F.lit(True)).scalar()
    return scoped.agg(
        ref.cast("string").alias("reference_var"),
        F.count(F.when(F.col(key) == ref, F.lit(1))).alias("baseline"),
    )


# Gaps of a numbered universe are expanded in chunks of at most this many items.
GAP_CHUNK = 100_000


def _universe_and_present(df: DataFrame, key: str, item: str, null_item: str,
                          within: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    items = F.coalesce(F.col(item), F.lit(null_item)).alias("__i")
    universe = df.select(*within, items).distinct()
    present = df.where(F.col(key).isNotNull()).select(*within, key, items).distinct()
    return universe, present


def _join_groups(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols`` where NULL matches NULL, keeping ``left``'s copy of them."""
    renamed = right.select(*[F.col(c).alias(f"__right_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(renamed[f"__right_{c}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "inner").drop(*[f"__right_{c}" for c in cols])


def _numbered_missing_pairs(universe: DataFrame, present: DataFrame, key: str,
                            within: Sequence[str]) -> DataFrame:
    """Missing (key, item) pairs, in time linear in input and output.

    Items are numbered in (group, item) order, so each group's items hold one
    run of positions. A key's missing items are the gaps between the
    positions of its present items (and before the first and after the
    last), so only the gaps are expanded and no (key, item) grid is built. One
    key's distinct present items meet in one task.
    """
    order = [F.col(c).asc_nulls_first() for c in within] + [F.col("__i")]
    numbered = number_rows(universe, order, "__pos")
    have = _join_groups(present, numbered, [*within, "__i"]).select(*within, key, "__pos")
    if within:
        bounds = numbered.groupBy(*within).agg(F.min("__pos").alias("__lo"), F.max("__pos").alias("__hi"))
        have = _join_groups(have, bounds, within)
        lo, hi = F.col("__lo"), F.col("__hi")
    else:
        lo, hi = F.lit(1).cast("long"), numbered.agg(F.max("__pos")).scalar()
    previous = F.lag("__pos").over(Window.partitionBy(*within, key).orderBy("__pos"))
    before = have.select(*within, key, F.coalesce(previous + 1, lo).alias("__from"),
                         (F.col("__pos") - 1).alias("__to"))
    after = have.groupBy(*within, key).agg((F.max("__pos") + 1).alias("__from"),
                                           F.max(hi).alias("__to"))
    gaps = before.unionByName(after).where(F.col("__from") <= F.col("__to"))
    # A key missing most of a large universe has one huge gap. Cut gaps into
    # chunks and spread the chunks over partitions before expanding them, so
    # no single task expands a whole gap.
    step = F.lit(GAP_CHUNK).cast("long")
    chunks = (gaps.select(*within, key, "__to", F.explode(F.sequence("__from", "__to", step)).alias("__start"))
              .repartition(*within, key, "__start"))
    last = F.least(F.col("__start") + step - F.lit(1), F.col("__to"))
    spots = chunks.select(*within, key, F.explode(F.sequence("__start", last)).alias("__pos"))
    named = spots.join(numbered.select("__pos", "__i"), "__pos", "inner")
    return named.select(*within, key, "__i")


def missing_items(df: DataFrame, key: str, item: str, null_item: str = "NA",
                  within: Sequence[str] = ()) -> DataFrame:
    """For each non-NULL ``key`` missing at least one item: ``missing``, the
    sorted array of universe items it has no row with.

    The universe is every distinct ``item`` (NULL written ``null_item``),
    taken before NULL keys are dropped; with ``within`` columns, universes
    and keys are per group (a NULL group value is a group of its own). No
    (key, item) grid is built: the universe is numbered and only each key's
    gaps are expanded.
    """
    within = list(within)
    universe, present = _universe_and_present(df, key, item, null_item, within)
    pairs = _numbered_missing_pairs(universe, present, key, within)
    return pairs.groupBy(*within, key).agg(F.sort_array(F.collect_list("__i")).alias("missing"))


def missing_pairs(df: DataFrame, key: str, item: str, null_item: str = "NA",
                  within: Sequence[str] = ()) -> DataFrame:
    """Long form of :func:`missing_items`: one row per (key, missing item)."""
    within = list(within)
    universe, present = _universe_and_present(df, key, item, null_item, within)
    pairs = _numbered_missing_pairs(universe, present, key, within)
    return pairs.withColumnRenamed("__i", item)
