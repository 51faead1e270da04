"""Person rows as delivered, and the ways analyses read them.

Deliveries repeat some rows exactly.  An analysis must count such a row once,
so every reader here removes exact copies.  Comparing whole rows means
shuffling every column, including the 200 replicate weights, although most
analyses need three or four columns.  ``distinct_rows`` therefore shuffles only
the columns an analysis keeps plus a 128-bit fingerprint of the whole row: two
rows are merged only when they agree on every kept column and on both 64-bit
hashes of all columns.  The hashes mark null positions, so rows that differ
only in where a value is null do not collide.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveytab import DEFAULT_QUARTER, DEFAULT_YEAR
from surveytab.sources.tables import read_table

PERSON_KEY = ["Ano", "Trimestre", "UPA", "V1008", "V1014", "V2003"]
PERIOD = ["Ano", "Trimestre"]
REPLICATES = "V1028_reps"
REPLICATE_COUNT = 200

_FP_SEEDS = (0x5EED_0001, 0x5EED_0002)
_FP = ["_fp_a", "_fp_b"]


def read_respondents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "respondents")


def in_period(df: DataFrame, year: int | None, quarter: int | None) -> DataFrame:
    """Rows of one survey quarter; the predicate reaches the Parquet scan."""
    if year is not None:
        df = df.where(F.col("Ano") == F.lit(year))
    if quarter is not None:
        df = df.where(F.col("Trimestre") == F.lit(quarter))
    return df


def _hash_inputs(schema: T.StructType, with_nulls: bool) -> list[Column]:
    parts: list[Column] = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        parts.append(c)
        if not with_nulls:
            continue
        parts.append(c.isNull())
        if isinstance(field.dataType, T.ArrayType):
            has_null = F.exists(c, lambda x: x.isNull())
            parts.append(F.when(has_null, F.transform(c, lambda x: x.isNull())))
    return parts


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of every column of ``df``.

    Spark's hash skips nulls, so the first hash also takes where the nulls
    are: a marker per column and, for an array holding a null, the null
    position of each element.  Rows count as equal only when both hashes
    agree, so the second hash needs no markers.
    """
    return [
        F.xxhash64(F.lit(_FP_SEEDS[0]), *_hash_inputs(df.schema, True)).alias(_FP[0]),
        F.xxhash64(F.lit(_FP_SEEDS[1]), *_hash_inputs(df.schema, False)).alias(_FP[1]),
    ]


def distinct_rows(df: DataFrame, keep: Iterable[str | Column]) -> DataFrame:
    """Columns ``keep`` of the rows of ``df``, with exact copies of a row counted once.

    The fingerprint is random, so the shuffle spreads evenly even when one
    state or stratum holds a large part of the rows.
    """
    keep = list(keep)
    fingerprinted = df.select(*keep, *row_fingerprint(df))
    return fingerprinted.distinct().drop(*_FP)


def load_period(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, quarter: int = DEFAULT_QUARTER
) -> DataFrame:
    """Every column of the distinct person rows of one quarter; empty when the quarter is absent."""
    return in_period(read_respondents(spark, root), year, quarter).distinct()
