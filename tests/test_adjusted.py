"""The adjusted gap is the maximum of the weighted likelihood."""

from __future__ import annotations

import math

import numpy as np

from surveytab.plans.adjusted import TERMS, formal_contract_adjusted_gap, weighted_logistic


def test_the_gradient_vanishes_on_the_rows_themselves(spark, root):
    fits = {r["term"]: r for r in formal_contract_adjusted_gap(spark, root).collect()}
    assert list(fits) == TERMS and all(r["coefficient_se"] > 0 for r in fits.values())
    df = spark.read.parquet(f"{root}/respondents.parquet").distinct().where(
        "V4029 in ('1', '2') and VI5002A in ('1', '2') and V2007 in ('1', '2') and V2009 is not null and V3009A is not null"
    ).select("V4029", "VI5002A", "V2007", "V2009", "V3009A", "V1028", "V1028_reps").toPandas()
    x = np.column_stack([
        np.ones(len(df)), df.VI5002A == "1", df.V2007 == "2", df.V2009, df.V3009A.between("12", "15"),
    ]).astype(float)
    y, w, beta = (df.V4029 == "1").to_numpy(float), df.V1028.to_numpy(), np.array([fits[t]["coefficient"] for t in TERMS])
    gradient = x.T @ (w * (y - 1 / (1 + np.exp(-x @ beta))))
    assert np.abs(gradient / (w @ np.abs(x))).max() < 1e-9


def test_no_finite_or_unique_maximum(spark, small_root):
    x = np.array([[1.0, 0], [1, 1], [1, 2], [1, 3]])
    ones = np.ones((4, 1))
    assert np.isnan(weighted_logistic(x, np.array([[0.0], [0], [1], [1]]), ones)).all()  # separated
    assert np.isnan(weighted_logistic(x[:, [0, 0]], ones / 2, ones)).all()  # the same term twice
    fit = weighted_logistic(x[:2], np.array([[1.0], [3]]), np.array([[4.0], [4]]))[0]
    assert math.isclose(fit[0], math.log(1 / 3)) and math.isclose(fit[1], 2 * math.log(3))
