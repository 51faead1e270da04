"""Steadier figures: series without their seasonal swing, and rates of small states."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.operators.estimate import replicate_estimate, replicate_long
from surveytab.operators.series import area_level_fit, trend_and_season
from surveytab.plans.labour import series_date
from surveytab.sources.report import parse_report_series, series_figure
from surveytab.sources.respondents import REPLICATE_COUNT, distinct_rows, read_respondents

PUBLISHED = ["populacao", "ocupadas", "ocupadas_informais", "desocupadas", "fora_forca"]
#: How much bends of the trend cost against distances from it; usual for quarterly figures.
STIFFNESS = 1600.0
#: Estimates with a smaller error than this say nothing about how states differ.
LEAST_ERROR = 0.001
#: Schooling of complete secondary education or more.
SCHOOLED = ["12", "13", "14", "15"]


def _adjust(series: pd.DataFrame) -> pd.DataFrame:
    known = series[series["date"].notna()]
    series[["trend", "seasonal"]] = np.nan
    if len(known):
        month = pd.to_datetime(known["date"])
        number = (month.dt.year * 4 + month.dt.quarter - 1).to_numpy()
        at, quarter = number - number.min(), number % 4
        if fit := trend_and_season(at, quarter, known["value"].to_numpy(dtype=float), STIFFNESS):
            series.loc[known.index, "trend"], series.loc[known.index, "seasonal"] = fit[0][at], fit[1][quarter]
    return series


def seasonally_adjusted_series(spark: SparkSession, root: str) -> DataFrame:
    """Published labour-force series split into trend, seasonal swing and rest, per region and measure.

    A quarter that is missing or has no figure still gets its place in the trend.
    """
    lines = parse_report_series(spark, root).select("source", series_date().alias("date"), *[series_figure(F.col(m)).alias(m) for m in PUBLISHED])
    long = lines.unpivot(["source", "date"], PUBLISHED, "measure", "value")
    shape = "source string, date date, measure string, value double, trend double, seasonal double"
    split = long.groupBy("source", "measure").applyInPandas(_adjust, shape)  # a series has four rows a year
    numbers = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("value", "trend", "seasonal")]
    return split.select("source", "date", "measure", *numbers).withColumn("adjusted", F.col("value") - F.col("seasonal"))


def _steady(states: pd.DataFrame) -> pd.DataFrame:
    telling = states[(states["direct_se"] >= LEAST_ERROR) & states["x"].notna()]
    variance = telling["direct_se"].to_numpy() ** 2
    states[["fitted", "estimate"]] = np.nan
    if fit := area_level_fit(telling["direct"].to_numpy(), variance, telling["x"].to_numpy()):
        a, b, spread = fit
        states["fitted"] = states["estimate"] = a + b * states["x"]
        share = spread / (spread + variance)
        fitted = states.loc[telling.index, "fitted"]
        states.loc[telling.index, "estimate"] = fitted + share * (telling["direct"] - fitted)
    return states


def small_area_card_rates(spark: SparkSession, root: str) -> DataFrame:
    """Yearly signed work-card rates by state, drawn towards what states of similar schooling have.

    The fewer answers a state has, the more its estimate relies on the other states.
    """
    asked = read_respondents(spark, root).where(F.col("V4029").isin("1", "2"))
    schooled = F.coalesce(F.col("V3009A").isin(SCHOOLED), F.lit(False)).alias("schooled")
    rows = distinct_rows(asked, [F.col("Ano").alias("ano"), F.col("UF").alias("uf"), "V4029", schooled, "V1028", "V1028_reps"])
    keys = ["ano", "uf"]
    long = replicate_long(rows, keys, F.col("V1028"), F.col("V1028_reps"), REPLICATE_COUNT, {"_y": F.col("V4029") == "1", "_t": None})
    direct = replicate_estimate(long, keys, F.try_divide("_y", "_t"), REPLICATE_COUNT, "direct")
    x = rows.groupBy(*keys).agg(F.try_divide(F.sum(F.when(F.col("schooled"), F.col("V1028")).otherwise(0.0)), F.sum("V1028")).alias("x"))
    shape = "ano int, uf string, direct double, direct_se double, x double, fitted double, estimate double"
    fitted = direct.join(x, keys).groupBy("ano").applyInPandas(_steady, shape)  # one row per state
    return fitted.select(*keys, *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("direct", "direct_se", "fitted", "estimate")])
