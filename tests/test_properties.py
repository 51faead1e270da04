"""Properties of the estimates: shares sum to one, weight scale and partitioning do not matter."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from surveytab.functions.recode import OCCUPATION_LEVELS, SECTOR_LEVELS
from surveytab.plans.discouraged import discouraged_profile
from surveytab.plans.employment import occupation_mix, sector_mix


def _respondents(spark, root):
    return spark.read.parquet(os.path.join(root, "respondents.parquet"))


def test_wide_shares_sum_to_one(spark, root):
    for build, levels in ((occupation_mix, OCCUPATION_LEVELS), (sector_mix, SECTOR_LEVELS)):
        for row in build(spark, root).collect():
            values = [row[g] for g in levels if row[g] is not None]
            assert values and math.isclose(sum(values), 1.0, rel_tol=1e-9)


def test_profile_shares_sum_to_one_per_dimension(spark, root):
    sums = discouraged_profile(spark, root).groupBy("dimension").agg(F.sum("prop").alias("s")).collect()
    assert len(sums) == 6
    assert all(math.isclose(r["s"], 1.0, rel_tol=1e-9) for r in sums)


def test_scaling_weights_keeps_shares(spark, root):
    raw = _respondents(spark, root)
    scaled = raw.withColumn("V1028", F.col("V1028") * F.lit(3.0))
    a = {r["uf"]: r for r in occupation_mix(spark, root).collect()}
    b = {r["uf"]: r for r in occupation_mix(spark, root, respondents=scaled).collect()}
    assert a.keys() == b.keys()
    for uf in a:
        for g in OCCUPATION_LEVELS:
            x, y = a[uf][g], b[uf][g]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9)


def test_repartitioning_changes_nothing(spark, root):
    raw = _respondents(spark, root)
    a = sorted(occupation_mix(spark, root, respondents=raw).collect())
    b = sorted(occupation_mix(spark, root, respondents=raw.repartition(13)).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            assert p == q or (isinstance(p, float) and math.isclose(p, q, rel_tol=1e-12))


def test_shares_with_errors_equal_the_tables_without(spark, root):
    from surveytab.functions.recode import OCCUPATION_LEVELS
    from surveytab.plans.design_checks import occupation_mix_se, sector_mix_se
    from surveytab.plans.digital import DIGITAL_ITEMS, digital_inclusion, digital_inclusion_se
    from surveytab.plans.discouraged import discouraged_rate_by_state, discouraged_rate_by_state_se

    pairs = [
        (occupation_mix(spark, root), OCCUPATION_LEVELS, occupation_mix_se(spark, root), ["uf"], "grp"),
        (sector_mix(spark, root), SECTOR_LEVELS, sector_mix_se(spark, root), ["uf"], "sector"),
        (digital_inclusion(spark, root), DIGITAL_ITEMS, digital_inclusion_se(spark, root), ["uf", "benefit"], "item"),
    ]
    for wide, levels, long, ids, name in pairs:
        expected = {
            (*[r[i] for i in ids], lvl): r[lvl] for r in wide.collect() for lvl in levels if r[lvl] is not None
        }
        got = {(*[r[i] for i in ids], r[name]): r["share"] for r in long.collect() if r["share"] is not None}
        assert expected.keys() == got.keys(), name
        assert all(math.isclose(expected[k], got[k], rel_tol=1e-9) for k in expected), name
    rates = {r["uf"]: r["rate"] for r in discouraged_rate_by_state(spark, root).collect()}
    with_se = {r["uf"]: r["rate"] for r in discouraged_rate_by_state_se(spark, root).collect()}
    assert all(math.isclose(rates[uf], with_se[uf], rel_tol=1e-9, abs_tol=1e-12) for uf in with_se)


def test_search_method_shares_with_errors_round_to_the_published_table(spark, root):
    from surveytab.plans.job_search import job_search_methods, job_search_methods_se

    published = {(r["uf"], r["method"]): r for r in job_search_methods(spark, root).collect()}
    for r in job_search_methods_se(spark, root).collect():
        if r["share"] is not None:
            # The published table rounds half-even to three places; allow one step for ties.
            assert abs(round(r["share"], 3) - published[(r["uf"], r["method"])][r["benefit"]]) <= 0.0011


def test_internet_shares_with_errors_equal_the_wide_table(spark, root):
    from surveytab.functions.recode import BENEFIT_LEVELS
    from surveytab.plans.digital import internet_frequency, internet_frequency_se

    wide = {(r["uf"], b): r[b] for r in internet_frequency(spark, root).collect() for b in BENEFIT_LEVELS if r[b] is not None}
    long = {(r["uf"], r["benefit"]): r["share"] for r in internet_frequency_se(spark, root).collect() if r["share"] is not None}
    assert wide.keys() == long.keys()
    assert all(math.isclose(wide[k], long[k], rel_tol=1e-9, abs_tol=1e-12) for k in wide)
