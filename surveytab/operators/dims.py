"""Dimensions: state names by code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.sources.tables import read_table


def state_names(spark: SparkSession, root: str) -> DataFrame:
    """One row per state code: ``(uf, state)``.

    Municipalities repeat their state's name; one name per code is kept.  The
    result has at most one row per two-digit state code, so Spark broadcasts it in joins.
    """
    mun = read_table(spark, root, "municipalities")
    return mun.groupBy(F.col("UF").alias("uf")).agg(F.min("Nome_UF").alias("state"))


def with_state_name(df: DataFrame, names: DataFrame, uf: str = "uf") -> DataFrame:
    """Left join of the state name on the state code (a state without a name gets null)."""
    return df.join(names.withColumnRenamed("uf", uf), uf, "left")
