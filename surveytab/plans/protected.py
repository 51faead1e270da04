"""Tables for publication that keep figures resting on very few people unknown."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions.recode import occupation_group
from surveytab.operators.disclosure import covering_figures
from surveytab.plans.common import period_design

#: Figures that rest on fewer people are never published.
LEAST_PEOPLE = 3
TOTAL = "all"


def _with_reasons(least_people: int):
    def protect(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["uf", "grp"], ignore_index=True)
        small = set(table.index[table["people"] < least_people])
        cover = covering_figures(list(zip(table["uf"], table["grp"])), table["people"].tolist(), small)
        table["reason"] = ["small" if i in small else "cover" if i in cover else None for i in table.index]
        return table

    return protect


def protected_occupation_tables(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
    least_people: int = LEAST_PEOPLE,
) -> DataFrame:
    """Workers by state and occupation group with all totals, one table for every quarter.

    Figures of fewer than ``least_people`` people are withheld (``reason`` is ``small``), and with
    them those others (``cover``) without which they would follow from the published sums.  People
    are summed by Spark first, so that a quarter's choice looks at states times groups only.
    """
    workers = period_design(spark, root, None, None, respondents, distinct).subset(F.col("V4010").isNotNull())
    rows = workers.with_columns({"grp": occupation_group(F.col("V4010"))}).rows(["Ano", "Trimestre", "UF", "grp", "V1028"])
    cells = rows.groupBy(F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), F.col("UF").alias("uf"), "grp").agg(
        F.count("*").alias("people"), F.sum("V1028").alias("n")
    )
    for column in ("uf", "grp"):
        cells = cells.withColumn(column, F.explode(F.array(column, F.lit(TOTAL))))
    figures = cells.groupBy("ano", "trimestre", "uf", "grp").agg(F.sum("people").alias("people"), F.sum("n").alias("n"))
    shape = "ano int, trimestre int, uf string, grp string, people long, n double, reason string"
    marked = figures.groupBy("ano", "trimestre").applyInPandas(_with_reasons(least_people), shape)
    return marked.select("ano", "trimestre", "uf", "grp", F.when(F.col("reason").isNull(), F.col("n")).alias("n"), "reason")
