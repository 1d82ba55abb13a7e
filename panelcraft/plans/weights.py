"""Weights that let the members with a meter stand for the whole panel."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.config import AGE_EDGES, AGE_LABELS, STATUS_ACTIVE, CohortConfig
from panelcraft.functions.dates import age_years, is_date_key
from panelcraft.functions.labels import band
from panelcraft.operators.joins import restrict_to
from panelcraft.plans.cohort import filtered_activity
from panelcraft.sources.tables import PanelTables

TRAITS = ("p_pais", "p_sexo", "age_band")
TOLERANCE = 1e-6
ROUNDS = 20_000


def rake(cells: list[tuple], sample: np.ndarray, population: np.ndarray) -> np.ndarray:
    """A weight for each cell of trait values, the product of one factor for each value.

    Each round scales every trait's factors until its weighted ``sample`` meets
    the ``population``. If the targets contradict each other this never ends in
    agreement, which is an error.
    """
    places = [np.unique([repr(c[i]) for c in cells], return_inverse=True)[1] for i in range(len(cells[0]))]
    present = [np.bincount(p, sample) > 0 for p in places]
    kept = np.all([here[p] for here, p in zip(present, places)], axis=0)  # values that no sampled member has are left out
    targets = [np.bincount(p, population * kept) for p in places]
    weights, missed = np.ones(len(cells)), np.inf
    for _ in range(ROUNDS):
        for place, target in zip(places, targets):
            reached = np.bincount(place, weights * sample)
            weights *= np.divide(target, reached, out=np.zeros_like(target), where=reached > 0)[place]
        missed = max(np.max(np.abs(np.bincount(p, weights * sample) - t) / np.maximum(t, 1)) for p, t in zip(places, targets))
        if missed < TOLERANCE or not weights[sample > 0].min() > 1e-100:
            break
    if missed >= TOLERANCE or not (weights[sample > 0] > 1e-100).all():
        raise ValueError("no weights meet the panel's counts of every trait")
    return weights


def panel_weights(tables: PanelTables, first: dt.date, last: dt.date, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """``weight`` of every active member who used the meter from ``first`` to
    ``last``, so that for each country, sex and age band they add up to the active panel.

    Members are counted for each combination of the three traits, and only these
    counts, a few hundred rows, reach the driver.
    """
    traits = tables.members.where(F.col("p_estado") == STATUS_ACTIVE).select(
        "p_id", "panelist_key", "p_pais", "p_sexo",
        band(age_years("p_fecha_nacimiento", cfg.as_of), AGE_EDGES, (None, *AGE_LABELS)).alias("age_band"))
    key = F.col("activity_date_key")
    used = filtered_activity(tables.device_activity, cfg.meter).where(
        key.between(int(f"{first:%Y%m%d}"), int(f"{last:%Y%m%d}")) & is_date_key(key))
    sample = restrict_to(traits, used, "panelist_key")
    counts = (traits.select(*TRAITS, F.lit(0).alias("sampled")).unionByName(sample.select(*TRAITS, F.lit(1).alias("sampled")))
              .groupBy(*TRAITS).agg(F.sum("sampled").alias("sample"), F.sum(1 - F.col("sampled")).alias("population")).collect())
    if not any(r["sample"] for r in counts):
        return sample.select("p_id", F.lit(0.0).alias("weight"))
    cells = [tuple(r[t] for t in TRAITS) for r in counts]
    weights = rake(cells, *(np.array([float(r[c]) for r in counts]) for c in ("sample", "population")))
    table = tables.spark.createDataFrame([(*c, float(w)) for c, w in zip(cells, weights)], "country string, sex int, age string, weight double")
    same = (F.col("p_pais").eqNullSafe(F.col("country")) & F.col("p_sexo").eqNullSafe(F.col("sex"))
            & F.col("age_band").eqNullSafe(F.col("age")))
    return sample.join(table, same).select("p_id", "weight")
