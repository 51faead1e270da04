"""Queries without reference SQL, checked against exact counts, a brute force and known folding."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from surveytab.plans.design_checks import approx_units_per_stratum, quarter_change_se
from surveytab.sources.shapes import load_state_shapes
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    """The sf0.01 tables, and the small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir(), request.param)


def test_approx_units_within_five_percent(spark, tables):
    root = tables
    got = {r["estrato"]: (r["rows"], r["units"]) for r in approx_units_per_stratum(spark, root).collect()}
    df = spark.read.parquet(os.path.join(root, "respondents.parquet"))
    exact = {
        r["Estrato"]: (r["rows"], r["units"])
        for r in df.groupBy("Estrato").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("UPA").alias("units")).collect()
    }
    assert got.keys() == exact.keys()
    within = [abs(got[k][1] - exact[k][1]) <= 0.05 * exact[k][1] for k in exact]
    assert all(got[k][0] == exact[k][0] for k in exact)
    assert sum(within) >= 0.95 * len(within)


def _brute_change(root: str, year: int, quarter: int, py: int, pq_: int) -> dict:
    df = pq.read_table(os.path.join(root, "respondents.parquet")).to_pandas()
    df["V1028_reps"] = df["V1028_reps"].map(tuple)
    df = df.drop_duplicates()
    df = df[((df.Ano == year) & (df.Trimestre == quarter)) | ((df.Ano == py) & (df.Trimestre == pq_))].copy()
    df["after"] = (df.Ano == year) & (df.Trimestre == quarter)
    out = {}
    for uf in df.UF.unique():
        y = pd.Series(np.where(df.V4010.notna() & (df.UF == uf), df.V1028, 0.0), index=df.index)
        deviations, totals = [], []
        for side in (df.after, ~df.after):
            z = y[side].groupby([df.Estrato[side], df.UPA[side]]).sum()
            m = z.groupby(level=0).transform("size")
            mean = z.groupby(level=0).transform("mean").where(m > 1, 0.0)
            deviations.append((z - mean) * np.sqrt((m / (m - 1).clip(lower=1)).where(m > 1, 1.0)))
            totals.append(z.sum())
        if (df.V4010.notna() & (df.UF == uf)).any():
            out[uf] = (totals[0] - totals[1], math.sqrt((deviations[0].sub(deviations[1], fill_value=0.0) ** 2).sum()))
    return out


def test_quarter_change_matches_brute_force(spark, tables):
    root = tables
    got = {r["uf"]: (r["change"], r["change_se"]) for r in quarter_change_se(spark, root).collect()}
    want = _brute_change(root, 2022, 4, 2022, 3)
    assert got.keys() == want.keys()
    for uf, (change, se) in want.items():
        assert math.isclose(got[uf][0], change, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(got[uf][1], se, rel_tol=1e-7, abs_tol=1e-6)


def test_state_shapes_fold_case_and_accents(spark, tables):
    root = tables
    shapes = load_state_shapes(spark, root, 2020)
    raw = spark.read.parquet(os.path.join(root, "state_shapes.parquet")).where("year = 2020")
    assert shapes.count() == raw.count()
    names = {r["name"] for r in shapes.collect()}
    assert all(n.isascii() for n in names)
    assert all(w[:1].isupper() and w[1:] == w[1:].lower() for n in names for w in n.split(" ") if w)
    assert sorted(bytes(r["geom"]) for r in shapes.collect()) == sorted(bytes(r["geom"]) for r in raw.collect())
