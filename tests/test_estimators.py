"""Estimators on a seven-row survey whose totals and variances are computed by hand.

Unit ids repeat across strata on purpose; post-stratum populations are p = 160, q = 120.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from surveytab.operators.design import Design
from surveytab.operators.estimate import (
    post_stratification,
    tally,
    tally_linearized_se,
    tally_post_stratified_se,
    tally_replicate_se,
)

ROWS = [
    # id, stratum, psu, post, weight, grp, answer, replicates
    (1, "A", 1, "p", 10.0, "x", "1", [20.0, 0.0, 20.0]),
    (2, "A", 1, "q", 20.0, "y", "2", [40.0, 0.0, 40.0]),
    (3, "A", 2, "p", 30.0, "x", "1", [0.0, 60.0, 0.0]),
    (4, "A", 2, "q", 10.0, "x", "2", [0.0, 20.0, 0.0]),
    (5, "B", 1, "p", 40.0, "x", None, [80.0, 80.0, 0.0]),
    (6, "B", 2, "q", 20.0, "y", "1", [0.0, 0.0, 40.0]),
    (7, "B", 2, "q", 30.0, None, "9", [0.0, 0.0, 60.0]),
]
POPULATION = {"p": 160, "q": 120}


@pytest.fixture(scope="module")
def design(spark):
    df = spark.createDataFrame(
        [(i, s, u, p, w, w, POPULATION[p], g, a, r) for i, s, u, p, w, g, a, r in ROWS],
        "id int, stratum string, psu bigint, post string, base double, weight double, pop bigint, "
        "grp string, answer string, reps array<double>",
    )
    return Design(
        df, weight="weight", replicates="reps", replicate_count=3, stratum="stratum", psu="psu",
        base_weight="base", post="post", population="pop",
    )


def _by_grp(df, col):
    return {r["grp"]: r[col] for r in df.collect()}


def test_tally_counts_null_key_as_group(design):
    assert _by_grp(tally(design, ["grp"]), "n") == {"x": 90.0, "y": 40.0, None: 30.0}


def test_replicate_variance(design):
    se = _by_grp(tally_replicate_se(design, ["grp"]), "n_se")
    for grp, var in {"x": 4950.0, "y": 1600.0, None: 1350.0}.items():
        assert math.isclose(se[grp] ** 2, var, rel_tol=1e-12)


def test_linearized_variance_counts_units_without_rows(design):
    out = tally_linearized_se(design, ["grp"])
    n, se = _by_grp(out, "n"), _by_grp(out, "n_se")
    assert n == {"x": 90.0, "y": 40.0, None: 30.0}
    for grp, var in {"x": 2500.0, "y": 800.0, None: 900.0}.items():
        assert math.isclose(se[grp] ** 2, var, rel_tol=1e-12)


def test_domain_keeps_all_units_of_the_full_sample(design):
    out = tally_linearized_se(design.subset(F.col("answer") == "1"), []).collect()
    assert len(out) == 1
    assert out[0]["n"] == 60.0
    assert math.isclose(out[0]["n_se"] ** 2, 800.0, rel_tol=1e-12)


def test_post_stratification_factors(design):
    rows = {r["post"]: r for r in post_stratification(design).collect()}
    assert rows["p"]["factor"] == 2.0 and rows["q"]["factor"] == 1.5
    assert rows["p"]["base_sum"] == 80.0 and rows["q"]["population"] == 120


def test_post_stratified_total_and_variance(design):
    out = tally_post_stratified_se(design, ["grp"])
    n, se = _by_grp(out, "n"), _by_grp(out, "n_se")
    assert n == {"x": 175.0, "y": 60.0, None: 45.0}
    for grp, var in {"x": 372.65625, "y": 562.5, None: 316.40625}.items():
        assert math.isclose(se[grp] ** 2, var, rel_tol=1e-9)


def test_one_unit_stratum_options(spark):
    df = spark.createDataFrame(
        [("A", 1, 5.0), ("A", 2, 7.0), ("B", 1, 3.0)], "stratum string, psu bigint, weight double"
    )
    d = Design(df, weight="weight", replicates=None, stratum="stratum", psu="psu")
    adjust = tally_linearized_se(d, []).collect()[0]["n_se"] ** 2
    remove = tally_linearized_se(d, [], lonely="remove").collect()[0]["n_se"] ** 2
    assert math.isclose(adjust, 4.0 + 9.0) and math.isclose(remove, 4.0)
    with pytest.raises(Exception):
        tally_linearized_se(d, [], lonely="fail").collect()


def test_unit_weights_give_counts_and_scaling_keeps_shares(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "a", 1.0), (3, "b", 1.0)], "id int, k string, weight double")
    counts = {r["k"]: r["n"] for r in tally(Design(df, weight="weight"), ["k"]).collect()}
    assert counts == {"a": 2.0, "b": 1.0}
    scaled = df.withColumn("weight", F.col("weight") * 7.5)
    big = {r["k"]: r["n"] for r in tally(Design(scaled, weight="weight"), ["k"]).collect()}
    assert big["a"] / (big["a"] + big["b"]) == counts["a"] / 3.0


def test_exact_copies_count_once_but_rows_differing_in_null_position_do_not(spark):
    df = spark.createDataFrame(
        [("a", "1", None, 1.0), ("a", "1", None, 1.0), ("a", None, "1", 1.0)],
        "k string, u string, v string, weight double",
    )
    assert tally(Design(df, weight="weight"), ["k"]).collect()[0]["n"] == 2.0


def _brute_force_post_stratified(rows):
    """Calibrated totals and linearised variances computed directly from unit residuals per cell."""
    base_sum, pop = {}, {}
    for _, h, j, p, base, g in rows:
        base_sum[p] = base_sum.get(p, 0.0) + base
        pop[p] = POPULATIONS_BY_POST[p]
    wc = [(h, j, p, base * pop[p] / base_sum[p], g) for _, h, j, p, base, g in rows]
    cells = {g for *_, g in wc}
    post_total = {}
    for _, _, p, w, _ in wc:
        post_total[p] = post_total.get(p, 0.0) + w
    units = {}
    for h, j, *_ in wc:
        units.setdefault(h, set()).add(j)
    out = {}
    for c in cells:
        in_cell = {}
        for _, _, p, w, g in wc:
            if g == c:
                in_cell[p] = in_cell.get(p, 0.0) + w
        ybar = {p: in_cell.get(p, 0.0) / post_total[p] for p in post_total}
        z = {}
        for h, j, p, w, g in wc:
            z[(h, j)] = z.get((h, j), 0.0) + (w if g == c else 0.0) - ybar[p] * w
        var = 0.0
        for h, js in units.items():
            zs = [z[(h, j)] for j in js]
            m = len(zs)
            if m == 1:
                var += zs[0] ** 2
            else:
                mean = sum(zs) / m
                var += m / (m - 1) * sum((x - mean) ** 2 for x in zs)
        out[c] = (sum(in_cell.values()), var)
    return out


POPULATIONS_BY_POST = {"p1": 900, "p2": 1500, "p3": 400}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_post_stratified_se_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(80):
        h = rng.choice(["A", "B", "C", "D"])
        j = 1 if h == "D" else rng.randint(1, 4)
        rows.append((i, h, j, rng.choice(list(POPULATIONS_BY_POST)), round(rng.uniform(1, 50), 3),
                     rng.choice(["x", "y", "z", None])))
    df = spark.createDataFrame(
        [(i, h, j, p, w, w, POPULATIONS_BY_POST[p], g) for i, h, j, p, w, g in rows],
        "id int, stratum string, psu bigint, post string, base double, weight double, pop bigint, grp string",
    )
    d = Design(df, weight="weight", replicates=None, stratum="stratum", psu="psu",
               base_weight="base", post="post", population="pop")
    got = {r["grp"]: (r["n"], r["n_se"]) for r in tally_post_stratified_se(d, ["grp"]).collect()}
    want = _brute_force_post_stratified(rows)
    assert got.keys() == want.keys()
    for g, (n, var) in want.items():
        assert math.isclose(got[g][0], n, rel_tol=1e-9)
        assert math.isclose(got[g][1] ** 2, var, rel_tol=1e-7, abs_tol=1e-6)


@pytest.mark.parametrize("seed", [4, 5])
def test_replicate_ratio_errors_match_brute_force(spark, seed):
    from surveytab.operators.estimate import replicate_estimate, replicate_long

    rng = random.Random(seed)
    reps = 4
    rows = []
    for i in range(60):
        weights = None if i == 0 else [rng.choice([0.0, rng.uniform(1, 40)]) for _ in range(reps)]
        rows.append((rng.choice(["a", "b", None]), rng.random() < 0.4, round(rng.uniform(1, 30), 3), weights))
    df = spark.createDataFrame(rows, "g string, y boolean, w double, r array<double>")
    long = replicate_long(df, ["g"], F.col("w"), F.col("r"), reps, {"_y": F.col("y"), "_t": None})
    est = replicate_estimate(long, ["g"], F.try_divide(F.col("_y"), F.col("_t")), reps, "rate")
    got = {r["g"]: (r["rate"], r["rate_se"]) for r in est.collect()}
    for g in {row[0] for row in rows}:
        mine = [row for row in rows if row[0] == g]
        full = sum(w for _, y, w, _ in mine if y) / sum(w for *_, w, _ in mine)
        ratios = []
        for k in range(reps):
            t = sum(r[k] for *_, r in mine if r is not None)
            ratios.append(None if t == 0 else sum(r[k] for _, y, _, r in mine if y and r is not None) / t)
        assert math.isclose(got[g][0], full, rel_tol=1e-12)
        if any(x is None for x in ratios):
            assert got[g][1] is None
        else:
            want = math.sqrt(sum((x - full) ** 2 for x in ratios) / (reps - 1))
            assert math.isclose(got[g][1], want, rel_tol=1e-9)
