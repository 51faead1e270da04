"""Published quarterly series: semicolon-separated text files below a preamble.

Files are read as ``(source, line_no, text)`` lines, one record per line and
in parallel over files.  Lines are cut by position, so a preamble of any
content is skipped without being parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions.numeric import lenient_number
from surveytab.sources.tables import read_table

SERIES_FIELDS = ["region", "period", "populacao", "ocupadas", "ocupadas_informais", "desocupadas", "fora_forca"]
PREAMBLE_LINES = 4
DATA_LINES = 47


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as ``(source, line_no, text)``; ``source`` is the file name."""
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("source"), "value"
    )
    lines = files.select("source", F.posexplode(F.split(F.col("value"), r"\r?\n", -1)).alias("pos", "text"))
    return lines.select("source", (F.col("pos") + 1).cast("int").alias("line_no"), "text")


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_lines").select("source", "line_no", "text")


def parse_series_lines(lines: DataFrame, preamble: int = PREAMBLE_LINES, data_lines: int | None = DATA_LINES) -> DataFrame:
    """Data lines of each source split into their fields, text kept as written.

    ``data_lines`` lines follow the preamble; with None the data go on until
    the first blank line, so a series may grow by a quarter.
    """
    data = lines.where(F.col("line_no") > preamble)
    if data_lines is None:
        blank = F.when(F.trim("text") == "", F.col("line_no"))
        ends = data.groupBy("source").agg(F.min(blank).alias("_end"))
        data = data.join(ends, "source").where(F.col("_end").isNull() | (F.col("line_no") < F.col("_end")))
    else:
        data = data.where(F.col("line_no") <= preamble + data_lines)
    parts = F.split(F.col("text"), ";", -1)
    return data.select(
        "source",
        F.col("line_no").cast("int").alias("line_no"),
        *[F.try_element_at(parts, F.lit(i + 1)).alias(name) for i, name in enumerate(SERIES_FIELDS)],
    )


def series_figure(field: Column) -> Column:
    """A field's number: '-' stands for zero, and '...' or any other text is null."""
    return F.when(F.trim(field) == "-", 0.0).otherwise(lenient_number(field))


def parse_report_series(spark: SparkSession, root: str) -> DataFrame:
    """The 47 data lines after the 4 preamble lines of every published series file."""
    return parse_series_lines(report_lines(spark, root))
