"""Join operators of the cohort report.

Design notes for large inputs:

* No operator here hints a broadcast. Spark broadcasts a side only when its
  estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
  adaptive execution re-checks the real size at runtime, falling back to a
  sort-merge join beyond it. That is the size check. (The only hint of
  the panel operators is on a table bounded by construction: the
  per-partition offsets of :mod:`panelcraft.operators.ordering`.)
* "Latest per key" and "top per group" are written as a partial aggregate
  joined back, not as a window over the key, so a member holding a large
  share of the rows is combined map-side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def events_for(members: DataFrame, events: DataFrame, kind: int,
               surveys: Sequence[str] | None = None,
               subtypes: Sequence[str] | None = None) -> DataFrame:
    """Events of one type, optionally to given surveys and with given outcomes,
    attached to their members.

    Survey names and subtypes compare exactly. An event whose member is
    unknown drops out (inner join), as do events to other surveys.
    """
    cond = F.col("evt_tipo") == F.lit(kind)
    if surveys is not None:
        cond = cond & F.col("enc_nombre").isin(list(surveys))
    if subtypes is not None:
        cond = cond & F.col("evt_subtipo_participacion").isin(list(subtypes))
    chosen = events.where(cond)
    return chosen.join(members, chosen["evt_p_id"] == members["p_id"], "inner")


def attach_attributes(df: DataFrame, attributes: DataFrame, key: str,
                      groups: Mapping[str, Sequence[int]]) -> DataFrame:
    """Left-join one answer column per attribute group.

    ``groups`` maps an output column name to the attribute ids of that group.
    Each group is joined independently, so a row with ``a`` answers in one
    group and ``b`` in another becomes ``max(a,1) * max(b,1)`` rows; no
    answer leaves NULL.
    """
    out = df
    for name, ids in groups.items():
        answers = (attributes.where(F.col("pv_vd_id").isin(list(ids)))
                   .select(F.col("pv_p_id").alias(f"__{name}_key"), F.col("pv_valor").alias(name)))
        out = (out.join(answers, out[key] == answers[f"__{name}_key"], "left")
               .drop(f"__{name}_key"))
    return out


def latest_per_key(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the largest non-NULL ``ts`` of their ``key``.

    Ties all stay; a key whose times are all NULL gives nothing. Written as
    a max aggregate joined back on ``(key, max)``.
    """
    latest = (df.where(F.col(ts).isNotNull())
              .groupBy(F.col(key).alias("__key")).agg(F.max(ts).alias("__latest")))
    cond = (F.col(key) == F.col("__key")) & (F.col(ts) == F.col("__latest"))
    return df.join(latest, cond, "inner").drop("__key", "__latest")


def restrict_to(df: DataFrame, keys: DataFrame, left_key: str,
                right_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``left_key`` equals some key in ``keys``.

    A semi join: each row appears at most once however often its key repeats
    in ``keys``, and NULL matches nothing.
    """
    right_key = right_key or left_key
    k = keys.select(F.col(right_key).alias("__key"))
    return df.join(k, df[left_key] == k["__key"], "left_semi")


def resolve_region(members: DataFrame, locations: DataFrame,
                   countries: Sequence[str]) -> DataFrame:
    """Each member with ``region``: the first-level region name of their location.

    The name is kept only when the member's country is one of ``countries``
    and equals the location's country; otherwise NULL. One row per member
    (location ids are unique).
    """
    locs = (locations.where(F.col("ub_pais").isin(list(countries)))
            .select("ub_id", "ub_pais", F.col("ub_nivel_1_nombre").alias("region")))
    cond = (members["p_ub_id"] == locs["ub_id"]) & (members["p_pais"] == locs["ub_pais"])
    return members.join(locs, cond, "left").drop("ub_id", "ub_pais")


def enrich(df: DataFrame, other: DataFrame, left_key: str, right_key: str,
           null_safe: bool = True) -> DataFrame:
    """Left-join ``other`` on a key where, by default, NULL keys match each other.

    Every left row appears once per matching right row, or once with NULLs.
    A null-safe equality still plans as an equi-join (hash or sort-merge).
    """
    if null_safe:
        cond = df[left_key].eqNullSafe(other[right_key])
    else:
        cond = df[left_key] == other[right_key]
    return df.join(other, cond, "left")


def with_group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Add to every row the number of rows sharing its ``keys``.

    Aggregate then join back: the count is combined map-side, and the join's
    large side can be split by adaptive skew handling.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, keys, "inner").select(*df.columns, name)


def top_per_group(df: DataFrame, group: str, item: str, score: str) -> DataFrame:
    """One row per ``group``: the ``item`` with the largest ``score``, the lowest
    ``item`` on a tie.

    ``min(struct(-score, item))`` is an ordinary aggregate, so a group with a
    large share of the rows is combined map-side rather than sorted whole in
    one task.
    """
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col(item).alias("item")))
    return (df.groupBy(group).agg(best.alias("__best"))
            .select(F.col(group), F.col("__best.item").alias(item),
                    (-F.col("__best.neg")).alias(score)))


def null_first_key(*cols: str) -> Column:
    """A struct that sorts ascending with NULLs first, field by field."""
    parts = []
    for c in cols:
        parts.append(F.col(c).isNotNull().alias(f"{c}__present"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)
