"""Fixed-width person records cut into typed columns by the layout of their release.

Layouts are data: ``layout_fields`` has one row per field per release.  They
are reshaped to one row per release (a struct of start, width and type per
field) and broadcast to the records, so every field is a single
``substr`` + ``decode`` + ``trim`` expression in one projection, with no
per-field pass and no driver-side loop over layouts.  Records are Latin-1
bytes and are cut by byte position before decoding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveytab.operators.tables import one_row_per
from surveytab.session import new_run_dir
from surveytab.sources.tables import read_table

# Parsed columns and their types; fields absent from a release's layout are null.
PARSED_FIELDS = [
    ("UF", "string"),
    ("UPA", "string"),
    ("V1008", "int"),
    ("V1014", "int"),
    ("V2003", "int"),
    ("V1028", "double"),
    ("V2007", "string"),
    ("V2009", "int"),
    ("V2010", "string"),
    ("V3009A", "string"),
    ("V4010", "string"),
    ("V4013", "string"),
    ("V4071", "string"),
    ("V4074A", "string"),
    ("MUN_NOME", "string"),
]
CARRIAGE_RETURN = "0D"

# Conditions on the columns of ``with_layouts``.
HAS_NO_LAYOUT = "_w IS NULL"
IS_SHORT = "length(_rec) < _w"

RECORDS = "line_no long, release string, " + ", ".join(f"{name} {kind}" for name, kind in PARSED_FIELDS)
QUARANTINE = "line_no long, release string, length int"


def layouts_by_release(layout_fields: DataFrame, fields=PARSED_FIELDS) -> DataFrame:
    """One row per release: ``_w`` (the layout's total width) and a ``(start, width)`` struct per field."""
    layout = one_row_per(layout_fields, ["release", "name"])
    spec = F.struct(F.col("start").alias("start"), F.col("width").alias("width"))
    aggs = [F.max(F.when(F.col("name") == F.lit(name), spec)).alias(f"_f_{name}") for name, _ in fields]
    return layout.groupBy("release").agg(F.max(F.col("start") + F.col("width") - 1).alias("_w"), *aggs)


def _without_trailing_cr(record: Column) -> Column:
    last = F.substring(record, -1, 1)
    return F.when(F.hex(last) == F.lit(CARRIAGE_RETURN), record.substr(F.lit(1), F.length(record) - 1)).otherwise(record)


def _field(record: Column, spec: Column, kind: str) -> Column:
    raw = record.substr(spec.getField("start"), spec.getField("width"))
    text = F.nullif(F.trim(F.decode(raw, "ISO-8859-1")), F.lit(""))
    return text if kind == "string" else text.try_cast(kind)


def with_layouts(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Records with their release's layout and ``_rec``, the record without a trailing carriage return."""
    joined = records.join(layouts, "release", "left")
    return joined.withColumn("_rec", _without_trailing_cr(F.col("record")))


def cut_records(records: DataFrame, layouts: DataFrame, fields=PARSED_FIELDS, also: Sequence[Column] = ()) -> DataFrame:
    """Every record cut into the parsed columns; empty fields and fields past the end are null.

    ``also`` adds columns made from those of :func:`with_layouts`.
    """
    laid = with_layouts(records, layouts)
    return laid.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        "release",
        *[_field(F.col("_rec"), F.col(f"_f_{name}"), kind).alias(name) for name, kind in fields],
        *also,
    )


def short_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Records shorter than their layout's total width: ``(line_no, release, length)``."""
    laid = with_layouts(records, layouts)
    length = F.length(F.col("_rec"))
    return laid.where(IS_SHORT).select(
        F.col("line_no").cast("bigint").alias("line_no"), "release", length.cast("int").alias("length")
    )


def write_parsed(parsed: DataFrame, quarantine: DataFrame, out: str) -> None:
    """Parsed records under ``out/records`` and short records under ``out/quarantine``, by release.

    A rerun replaces the releases it parses and leaves no duplicates.  Spark
    replaces only partitions that get rows, so a release without short records
    is written as an empty partition over whatever an earlier run left there.
    """
    for df, name in ((parsed, "records"), (quarantine, "quarantine")):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("release")
            .parquet(f"{out}/{name}")
        )
    spark = parsed.sparkSession
    complete = parsed.select("release").distinct().join(quarantine.select("release").distinct(), "release", "left_anti")
    for (release,) in complete.collect():  # a few names
        none = spark.createDataFrame([], QUARANTINE).drop("release")
        none.write.mode("overwrite").parquet(f"{out}/quarantine/release={release}")


def read_parsed(spark: SparkSession, out: str, name: str = "records") -> DataFrame:
    """Records or quarantine as written, also when there are none."""
    schema = StructType.fromDDL(RECORDS if name == "records" else QUARANTINE)
    return spark.read.schema(schema).parquet(f"{out}/{name}").select(*schema.names)


def parse_microdata_release(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cut every raw record with its release's layout, write records and quarantine, return the records."""
    records = read_table(spark, root, "microdata_lines")
    layouts = layouts_by_release(read_table(spark, root, "layout_fields"))
    out = out or new_run_dir(spark, "microdata")
    write_parsed(cut_records(records, layouts), short_records(records, layouts), out)
    return read_parsed(spark, out)
