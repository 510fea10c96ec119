"""How likely a species is to be found in water of a given temperature."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelagos.operators.proximity import spread


def _terms(celsius: np.ndarray) -> np.ndarray:
    z = (celsius - 15) / 10
    return np.stack([np.ones_like(z), z, z * z])


def _chance(score: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -score))


def fit_curve(terms: np.ndarray, times: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Weights of a logistic model with a squared penalty, by Newton's method.

    ``terms`` holds the terms of every distinct observation, ``times`` how often
    it occurs, and ``present`` the sums of the terms where the species is
    present: the likelihood depends on its places through these sums alone.
    """

    def loss(w: np.ndarray) -> float:
        return times @ np.logaddexp(0, w @ terms) - w @ present + w @ w / 2

    weights = np.zeros(len(terms))
    now = loss(weights)
    for _ in range(100):
        p = _chance(weights @ terms)
        slope = terms @ (times * p) - present + weights
        step = np.linalg.solve((terms * (times * p * (1 - p))) @ terms.T + np.eye(len(terms)), slope)
        # A full step can overshoot where the curve is nearly flat.
        while (after := loss(weights - step)) > now + 1e-12 * abs(now) and np.abs(step).max() > 1e-12:
            step = step / 2
        weights, now = weights - step, after
        if np.abs(step).max() < 1e-10:
            break
    return weights


def thermal_suitability(located: DataFrame, cell_mean: DataFrame, species: DataFrame, low: int = -2, high: int = 30) -> DataFrame:
    """Per species and whole degree from ``low`` to ``high``: the modelled
    chance that a field cell of this temperature holds the species.

    Every field cell with an all-time mean counts once, as present if a
    footprint cell lies on it, whatever its records. ``n_present`` counts the
    former; without any, ``suitability`` is null.

    Spark reduces a species' places to three sums. The models share the list of
    sea temperatures, which the grid bounds (8 MB at 0.25 degrees).
    """
    sea = cell_mean.where(F.col("sst").isNotNull()).select(F.col("lat").alias("field_lat"), F.col("lon").alias("field_lon"), "sst")
    celsius, times = np.unique(sea.select("sst").toArrow()["sst"].to_numpy(), return_counts=True)
    terms, degrees = _terms(celsius), np.arange(low, high + 1)
    places = located.select("aphia_id", "field_lat", "field_lon").distinct().join(sea, ["field_lat", "field_lon"])
    z = (F.col("sst") - 15) / 10
    sums = places.groupBy("aphia_id").agg(F.count(F.lit(1)).alias("n_present"), F.sum(z).alias("z"), F.sum(z * z).alias("zz"))
    sums = species.select("aphia_id").join(sums, "aphia_id", "left").na.fill(0)

    def fit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                curve = np.nan
                if row.n_present:
                    curve = _chance(fit_curve(terms, times, np.array([row.n_present, row.z, row.zz])) @ _terms(degrees))
                yield pd.DataFrame({"aphia_id": row.aphia_id, "degree": degrees, "n_present": row.n_present, "suitability": curve})

    return spread(sums, "aphia_id").mapInPandas(fit, "aphia_id long, degree int, n_present long, suitability double")
