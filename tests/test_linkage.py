"""Linking people between interviews: exact pairs stay linked, and so do most with a wrong answer."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from surveytab.plans.interviews import HOUSEHOLD, link_interviews
from surveytab.plans.panel import PERSON, people_by_quarter

KEYS = ["ano", "trimestre", "upa", "v1008", "v1014", "v2003_from", "v2003_to"]


def exact_pairs(spark, root):
    """Pairs that agree on household, sex and the whole birth date, with the later row's order number."""
    panel = spark.read.parquet(f"{root}/panel_respondents.parquet").withColumn("time", F.expr("Ano * 4 + Trimestre"))
    named = people_by_quarter(spark, root).join(panel.select(*PERSON, "time", "V2003").distinct(), [*PERSON, "time"])
    before = named.select(*PERSON, (F.col("time") + 1).alias("time"), F.col("V2003").alias("v2003_from"))
    return named.join(before, [*PERSON, "time"]).select(*PERSON, "time", "v2003_from", F.col("V2003").alias("v2003_to"))


def linked(spark, root):
    rows = link_interviews(spark, root).toPandas()
    assert rows["probability"].between(0, 1).all()
    rows["time"] = rows["ano"] * 4 + rows["trimestre"]
    for side in ("from", "to"):
        assert not rows.duplicated(["time", "upa", "v1008", "v1014", f"v2003_{side}"]).any()
    return {tuple(r) for r in rows[["time", "upa", "v1008", "v1014", "v2003_from", "v2003_to"]].itertuples(index=False)}


def as_set(pairs):
    return {tuple(r) for r in pairs.select("time", *HOUSEHOLD, "v2003_from", "v2003_to").collect()}


def test_every_exact_pair_is_linked(spark, root):
    assert as_set(exact_pairs(spark, root)) <= linked(spark, root)


@pytest.mark.parametrize("field,wrong", [("V2007", "if(V2007 = '1', '2', '1')"), ("V2008", "V2008 % 28 + 1"), ("V20081", "V20081 % 12 + 1"), ("V20082", "V20082 + 1")])
def test_pairs_with_one_wrong_answer_stay_linked(spark, root, field, wrong):
    """The answer of the later row of every tenth pair is altered for this test."""
    changed = exact_pairs(spark, root).where(F.pmod(F.xxhash64("UPA", "V1008", "time", "v2003_to"), F.lit(10)) == 0)
    expected = as_set(changed)
    panel = spark.read.parquet(f"{root}/panel_respondents.parquet")
    marks = changed.select(*HOUSEHOLD, "time", F.col("v2003_to").alias("V2003"), F.lit(True).alias("_wrong")).distinct()
    altered = panel.withColumn("time", F.expr("Ano * 4 + Trimestre")).join(marks, [*HOUSEHOLD, "time", "V2003"], "left")
    work = tempfile.mkdtemp(prefix="wrong-answers-")
    altered.withColumn(field, F.when(F.col("_wrong"), F.expr(wrong)).otherwise(F.col(field))).select(panel.columns).write.parquet(f"{work}/panel_respondents.parquet")
    links = linked(spark, work)
    to_someone = {(*r[:4], r[5]): r[4] for r in links}
    assert len(expected & links) >= 0.9 * len(expected) > 50
    assert sum(to_someone.get((*r[:4], r[5]), r[4]) != r[4] for r in expected) <= 0.05 * len(expected)
