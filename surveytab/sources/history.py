"""The history store: every version of a person's row, with the time at which a later one replaced it.

A version holds from its delivery (``published_at``) until the next delivery of the same person key
(``_until``, null for the latest).  So the store can be read as it is now or as it stood on any date,
and the order in which deliveries arrive makes no difference: a file with older times fills its
place in the history.

Rows lie in buckets of their person key within a survey quarter.  A delivery writes new files for the
buckets it touches, and only then a small record in ``manifest`` that makes readers switch to them.  A
stop at any moment leaves the store as it was.  Files of earlier states stay until the owner of the
store removes them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from surveytab.operators.tables import join_null_safe
from surveytab.session import new_run_dir
from surveytab.sources.respondents import PERIOD, PERSON_KEY, read_respondents
from surveytab.sources.store import skewed_joins_split, split_repeated, write_folders
from surveytab.sources.tables import has_table

BUCKETS = 8
BUCKET, UNTIL = "_bucket", "_until"
PLACE = [*PERIOD, BUCKET]
_MANIFEST = "delivery long, Ano int, Trimestre int, _bucket int, first timestamp"
_FILES = "file_path string, file_modification_time timestamp, file_size long"


def _manifest(spark: SparkSession, store: str) -> dict[tuple[int, int, int], Row]:
    """For each bucket of each quarter, the delivery that wrote its files last and the time of its first row."""
    if not has_table(spark, f"{store}/manifest"):
        return {}
    rows = spark.read.schema(_MANIFEST).parquet(f"{store}/manifest").orderBy("delivery").collect()
    return {tuple(r[c] for c in PLACE): r for r in rows}


def _read_places(spark: SparkSession, store: str, places: list[Row], schema: StructType) -> DataFrame:
    schema = StructType([*schema.fields, StructField(BUCKET, IntegerType()), StructField(UNTIL, TimestampType())])
    if not places:
        return spark.createDataFrame([], schema)
    folders = [f"{store}/rows/delivery={r['delivery']}/" + "/".join(f"{c}={r[c]}" for c in PLACE) for r in places]
    return spark.read.schema(schema).option("basePath", f"{store}/rows").parquet(*folders).select(*schema.names)


def with_until(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_until``: when the next later delivery of the same person key came."""
    times = rows.select(*PERSON_KEY, "published_at").distinct()
    until = F.lead("published_at").over(Window.partitionBy(*PERSON_KEY).orderBy("published_at")).alias(UNTIL)
    return join_null_safe(rows, times.select("*", until), [*PERSON_KEY, "published_at"], "inner")


def apply_delivery(spark: SparkSession, delivery: DataFrame, store: str) -> None:
    """Add the rows of one delivery to the history; exact copies of rows held already change nothing.

    Only buckets that the delivery has rows for are read and written.  Rows without a
    ``published_at`` have no place in the history and are left out.
    """
    bucket = F.pmod(F.xxhash64(*PERSON_KEY), F.lit(BUCKETS)).cast("int")
    rows = delivery.where(F.col("published_at").isNotNull()).withColumn(BUCKET, bucket)
    touched = rows.groupBy(*PLACE).agg(F.min("published_at").alias("first")).collect()
    if not touched:
        return
    manifest = _manifest(spark, store)
    number = 1 + max((r["delivery"] for r in manifest.values()), default=0)
    known = {tuple(r[c] for c in PLACE): manifest.get(tuple(r[c] for c in PLACE)) for r in touched}
    held = _read_places(spark, store, [r for r in known.values() if r], delivery.schema).drop(UNTIL)
    # People with a single row have no copies and no later version: only the other rows are shuffled.
    single, repeated = split_repeated(held.unionByName(rows), PERSON_KEY)
    with skewed_joins_split(spark):
        merged = single.withColumn(UNTIL, F.lit(None).cast("timestamp")).unionByName(with_until(repeated.distinct()))
        _write(merged.select(*delivery.columns, BUCKET, UNTIL), f"{store}/rows/delivery={number}")
    firsts = [(*place, min(r["first"], old["first"]) if old else r["first"]) for r, (place, old) in zip(touched, known.items())]
    record = spark.createDataFrame(firsts, "Ano int, Trimestre int, _bucket int, first timestamp")
    record.coalesce(1).write.mode("overwrite").parquet(f"{store}/manifest/delivery={number}")


def _write(merged: DataFrame, path: str) -> None:
    write_folders(merged, path, "overwrite", PLACE)


def read_versions(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """All versions ever delivered, each with ``_until``."""
    return _read_places(spark, store, list(_manifest(spark, store).values()), schema).drop(BUCKET)


def read_as_of(spark: SparkSession, store: str, schema: StructType, moment: datetime) -> DataFrame:
    """The latest row of each person among those delivered before ``moment``.

    Files whose first row came later are not opened.
    """
    places = [r for r in _manifest(spark, store).values() if r["first"] < moment]
    rows = _read_places(spark, store, places, schema)
    there = (F.col("published_at") < F.lit(moment)) & (F.col(UNTIL).isNull() | (F.col(UNTIL) >= F.lit(moment)))
    return rows.where(there).select(*schema.names)


def read_latest(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The latest row of each person; rows delivered at the same latest time are all kept."""
    return read_versions(spark, store, schema).where(F.col(UNTIL).isNull()).select(*schema.names)


def take_up_files(spark: SparkSession, table: DataFrame, store: str, files_at_once: int = 1000) -> None:
    """Apply the files of ``table`` that the store has not taken up yet, whatever times their rows have.

    A run that was stopped goes on with the files it had not finished.  A file that was
    replaced under its old name counts as new.
    """
    files = table.select(*[f"_metadata.{c.split()[0]}" for c in _FILES.split(", ")]).distinct()
    if has_table(spark, f"{store}/files"):
        files = files.join(spark.read.schema(_FILES).parquet(f"{store}/files"), files.columns, "left_anti")
    new = files.orderBy("file_path").collect()
    for at in range(0, len(new), files_at_once):
        part = new[at : at + files_at_once]
        apply_delivery(spark, table.where(F.col("_metadata.file_path").isin([f["file_path"] for f in part])), store)
        spark.createDataFrame(part, _FILES).coalesce(1).write.mode("append").parquet(f"{store}/files")


def merge_late_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep, for each person, only the rows of the latest delivery; exact copies once.

    A run with the same ``out`` reads only files that were added since.  Replaced versions stay in
    the store, so :func:`read_as_of` gives the table as it stood on any date.
    """
    df = read_respondents(spark, root)
    out = out or new_run_dir(spark, "history-store")
    take_up_files(spark, df, out)
    return read_latest(spark, out, df.schema)
