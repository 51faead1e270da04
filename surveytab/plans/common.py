"""Pieces shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions.recode import DISCOURAGEMENT_REASONS, in_set
from surveytab.operators.design import Design


def discouraged() -> Column:
    """Discouraged workers: did not search (V4071 = 2), wanted work (V4073 = 1), were
    available (V4077 = 1) and gave a discouragement reason (V4074A 03 to 06).
    A null answer fails the test."""
    return F.coalesce(
        (F.col("V4071") == "2")
        & (F.col("V4073") == "1")
        & (F.col("V4077") == "1")
        & in_set(F.col("V4074A"), list(DISCOURAGEMENT_REASONS)),
        F.lit(False),
    )


def with_benefit(design: Design) -> Design:
    """Keep rows whose household benefit answer is yes or no, labelled in ``benefit``."""
    return design.subset(F.col("VI5002A").isin("1", "2")).with_columns(
        {"benefit": F.when(F.col("VI5002A") == "1", "recebe").otherwise("nao_recebe")}
    )


def period_design(
    spark: SparkSession,
    root: str,
    year: int | None,
    quarter: int | None,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> Design:
    return Design.of_period(spark, root, year, quarter, respondents, distinct)
