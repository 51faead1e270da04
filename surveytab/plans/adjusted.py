"""Gaps between groups, adjusted for differences in who is in them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.operators.estimate import replicate_long
from surveytab.sources.respondents import REPLICATE_COUNT, distinct_rows, read_respondents

TERMS = ["intercept", "benefit", "woman", "age", "higher_education"]
HIGHER_EDUCATION = ["12", "13", "14", "15"]


def weighted_logistic(x: np.ndarray, successes: np.ndarray, totals: np.ndarray, steps: int = 60) -> np.ndarray:
    """Maximum-likelihood coefficients by Newton's method, one row per column of weights.

    ``x`` has a row per cell; ``successes`` and ``totals`` hold each cell's
    weights, one column per replicate.  A row is NaN if the likelihood has no
    unique finite maximum: the used cells do not determine all terms, or some
    combination of them separates the outcomes and the coefficients never settle.
    """
    scale = np.abs(x).max(axis=0).clip(1)
    z, fits = x / scale, np.full((totals.shape[1], x.shape[1]), np.nan)
    for r in range(totals.shape[1]):
        used = totals[:, r] > 0
        a, n, y = z[used], totals[used, r], successes[used, r]
        if np.linalg.matrix_rank(a) < x.shape[1]:
            continue
        n, y, beta = n / n.sum(), y / n.sum(), np.zeros(x.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-(a @ beta)))
            curve = (a * (n * p * (1 - p))[:, None]).T @ a
            if np.linalg.cond(curve) > 1e13:
                break
            step = np.linalg.solve(curve, a.T @ (y - n * p))
            beta += step * min(1.0, 5 / np.abs(step).max().clip(1e-300))
            if np.abs(step).max() < 1e-10:
                fits[r] = beta / scale
                break
    return fits


def formal_contract_adjusted_gap(spark: SparkSession, root: str) -> DataFrame:
    """Log-odds of a signed work card by benefit, sex, age and schooling, with bootstrap standard errors.

    Spark sums all weights per combination of terms, a few hundred cells whatever
    the number of rows, and the regressions are fitted to these.
    """
    answered = F.lit(True)
    for name in ("V4029", "VI5002A", "V2007"):
        answered = answered & F.col(name).isin("1", "2")
    rows = distinct_rows(read_respondents(spark, root).where(answered & F.col("V2009").isNotNull() & F.col("V3009A").isNotNull()), [
        (F.col("VI5002A") == "1").cast("int").alias("benefit"), (F.col("V2007") == "2").cast("int").alias("woman"),
        F.col("V2009").alias("age"), F.col("V3009A").isin(HIGHER_EDUCATION).cast("int").alias("higher_education"),
        "V4029", "V1028", "V1028_reps",
    ])
    signed = {"_y": F.col("V4029") == "1", "_t": None}
    cells = replicate_long(rows, TERMS[1:], F.col("V1028"), F.col("V1028_reps"), REPLICATE_COUNT, signed).toPandas()
    fits = np.full((REPLICATE_COUNT + 1, len(TERMS)), np.nan)
    if len(cells):
        wide = cells.pivot(index=TERMS[1:], columns="_r", values=["_y", "_t"]).fillna(0.0)
        x = np.column_stack([np.ones(len(wide)), *(wide.index.get_level_values(t) for t in TERMS[1:])]).astype(float)
        fits = weighted_logistic(x, wide["_y"].to_numpy(), wide["_t"].to_numpy())
    errors = np.sqrt(((fits[1:] - fits[0]) ** 2).sum(axis=0) / (REPLICATE_COUNT - 1))
    number = lambda v: None if np.isnan(v) else float(v)
    result = [(t, number(b), number(e)) for t, b, e in zip(TERMS, fits[0], errors)]
    return spark.createDataFrame(result, "term string, coefficient double, coefficient_se double")
