"""Joining names that may be misspelt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveytab.functions.text import fold_accents


def plain_name(name: Column) -> Column:
    """Lower case without accents, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(fold_accents(name)), r"\s+", " "))


def _signs(name: Column, edits: int) -> Column:
    """Texts of which two names within ``edits`` edits share at least one.

    An edit changes at most two pairs of neighbouring letters.  So of two names' pairs, put in one
    fixed order, a common one stands among the first ``2 * edits + 1``.  Names with few pairs may
    have none in common and all share one more sign.
    """
    least = 2 * edits
    places = F.sequence(F.lit(1), F.greatest(F.char_length(name) - 1, F.lit(1)))
    pairs = F.array_distinct(F.transform(places, lambda i: F.substr(name, i, F.lit(2))))
    ordered = F.transform(F.array_sort(F.transform(pairs, lambda p: F.struct(F.xxhash64(p).alias("h"), p.alias("p")))), lambda s: s["p"])
    return F.concat(F.slice(ordered, 1, least + 1), F.when(F.size(pairs) <= 2 * least, F.array(F.lit(""))).otherwise(F.array()))


def closest_names(left: DataFrame, right: DataFrame, keys: Sequence[str], edits: int) -> DataFrame:
    """``left`` (``keys, name``) with the rows of ``right`` whose ``other`` is nearest, within ``edits`` edits.

    An edit inserts, deletes or replaces a letter.  All rows at the least ``distance`` are returned,
    and a name without any has nulls.  Only names that share a sign are compared.
    """
    names = left.select(*keys, "name").distinct()
    signed = names.withColumn("_sign", F.explode(_signs(F.col("name"), edits)))
    others = right.select(*keys, "other").distinct().withColumn("_sign", F.explode(_signs(F.col("other"), edits)))
    near = signed.join(others, [*keys, "_sign"]).select(*keys, "name", "other").distinct()
    near = near.withColumn("distance", F.levenshtein("name", "other", edits)).where("distance >= 0")
    least = near.groupBy(*keys, "name").agg(F.min("distance").alias("distance"))
    matched = near.join(least, [*keys, "name", "distance"]).join(right, [*keys, "other"])
    return left.join(matched, [*keys, "name"], "left")
