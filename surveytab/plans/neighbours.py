"""States next to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions.text import fold_name
from surveytab.operators.dims import state_names
from surveytab.operators.shapes import touching_areas
from surveytab.plans.panel import unemployment_rate_by_state
from surveytab.session import new_run_dir
from surveytab.sources.tables import read_table


def unemployment_against_neighbours(spark: SparkSession, root: str, year: int = 2020, out: str | None = None) -> DataFrame:
    """Each state's unemployment rate next to that of all its neighbours together.

    Neighbours are taken from the boundaries of ``year``; ``out`` gets the pairs of every boundary year.
    """
    out = out or new_run_dir(spark, "neighbours")
    names = state_names(spark, root).select(F.col("uf").alias("area"), fold_name(F.col("state")).alias("name"))
    shapes = read_table(spark, root, "state_shapes").select("year", fold_name(F.col("name_state")).alias("name"), "geom")
    pairs = touching_areas(shapes.join(names, "name").select("year", "area", "geom"), ["year"])
    pairs.write.mode("overwrite").partitionBy("year").parquet(out)
    pairs = spark.read.schema(pairs.schema).parquet(out).where(F.col("year") == year).select(F.col("area").alias("uf"), "other")

    keys = ["ano", "trimestre", "uf"]
    rates = unemployment_rate_by_state(spark, root).select(*keys, "employed", "unemployed", "rate")
    around = rates.drop("rate").withColumnRenamed("uf", "other").join(pairs, "other").groupBy(*keys).agg(
        (F.sum("unemployed") / F.nullif(F.sum(F.col("employed") + F.col("unemployed")), F.lit(0.0))).alias("neighbour_rate")
    )
    counts = pairs.groupBy("uf").agg(F.count("*").alias("neighbours"))
    return rates.join(counts, "uf", "left").join(around, keys, "left").select(
        *keys, "rate", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_rate", (F.col("rate") - F.col("neighbour_rate")).alias("difference")
    )
