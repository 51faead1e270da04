"""The published labour-force series: formal, informal, unemployed and inactive people per quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions.dates import quarter_start_date
from surveytab.functions.numeric import subtract_if_present
from surveytab.functions.recode import label_codes
from surveytab.functions.text import substring_range
from surveytab.operators.tables import stacked_offsets, unpivot_long
from surveytab.sources.report import parse_report_series, series_figure

# Series measures in stacking order, with their display labels.
SERIES_LABELS = {
    "desocupadas": "unemployed",
    "fora_forca": "outside the labour force",
    "ocupadas_formais": "employed",
    "ocupadas_informais": "employed informally",
}
MEASURES = ["ocupadas_formais", "ocupadas_informais", "desocupadas", "fora_forca"]


def series_date() -> Column:
    """First day of the quarter that a data line of a published series is about."""
    return quarter_start_date(
        substring_range(F.col("period"), 14, 19).try_cast("int"), substring_range(F.col("period"), 1, 1).try_cast("int")
    )


def _series_values(spark: SparkSession, root: str) -> DataFrame:
    """One row per data line and measure, in thousands."""
    lines = parse_report_series(spark, root)
    employed = series_figure(F.col("ocupadas"))
    informal = series_figure(F.col("ocupadas_informais"))
    numeric = lines.select(
        "source",
        "region",
        series_date().alias("date"),
        series_figure(F.col("populacao")).alias("population"),
        subtract_if_present(employed, informal).alias("ocupadas_formais"),
        informal.alias("ocupadas_informais"),
        series_figure(F.col("desocupadas")).alias("desocupadas"),
        series_figure(F.col("fora_forca")).alias("fora_forca"),
    )
    return unpivot_long(numeric, ["source", "region", "date", "population"], MEASURES, "name", "value")


def labour_force_series(spark: SparkSession, root: str) -> DataFrame:
    """Dated long rows of the four labour-force measures, population repeated on each."""
    long = _series_values(spark, root)
    return long.select(
        "source", "date", "population", "name", label_codes(F.col("name"), SERIES_LABELS).alias("label"), "value"
    )


def labour_force_chart_data(spark: SparkSession, root: str) -> DataFrame:
    """Stacked-column segments per quarter, measures stacked in label order."""
    long = _series_values(spark, root)
    order = F.array_position(F.array(*[F.lit(m) for m in SERIES_LABELS]), F.col("name"))
    stacked = stacked_offsets(long, ["source", "date"], [order], "value")
    return stacked.select("source", "date", "name", "value", "start", "end", "population")


def regional_labour_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each region's share of the national value per quarter and measure.

    The national source is the one whose region field is 'Total'.
    """
    long = _series_values(spark, root)
    national_sources = long.where(F.col("region") == "Total").select("source").distinct()
    national = long.join(national_sources, "source", "left_semi").select(
        "date", "name", F.col("value").alias("total")
    )
    regional = long.join(national_sources, "source", "left_anti")
    out = regional.join(national, ["date", "name"], "left")
    return out.select(
        "source", "date", "name", "value", "total", F.try_divide(F.col("value"), F.col("total")).alias("share")
    )
