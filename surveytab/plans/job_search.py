"""How people look for work: search methods merged into broader methods, by benefit status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveytab import DEFAULT_QUARTER, DEFAULT_YEAR
from surveytab.functions.recode import BENEFIT_LEVELS, SEARCH_METHOD_MERGES
from surveytab.operators.dims import state_names, with_state_name
from surveytab.operators.estimate import replicate_estimate, replicate_long
from surveytab.operators.tables import reader_order, share_within, stacked_offsets, widen
from surveytab.plans.common import period_design, with_benefit
from surveytab.sources.tables import read_table


def search_codebook(spark: SparkSession, root: str) -> DataFrame:
    """``(code, label)`` of the search-method codes; a small fixed table, broadcast in joins."""
    return read_table(spark, root, "search_codebook").select("code", "label")


def search_method(code, label):
    """Merged method of a code: a merge rule first, else the codebook label, else the code itself."""
    merged = F.when(F.lit(False), F.lit(None).cast("string"))
    for c, m in SEARCH_METHOD_MERGES.items():
        merged = merged.when(code == F.lit(c), F.lit(m))
    return F.coalesce(merged, label, code)


def _method_cells(spark: SparkSession, root: str, design, keys: dict) -> DataFrame:
    """Estimates per ``keys`` (output name to column) and merged method.

    Codes are tallied first; the codebook is joined to the tallies, not to person rows.
    """
    rows = design.subset(F.col("V4072A").isNotNull()).rows(
        [c.alias(name) for name, c in keys.items()] + ["V4072A", "V1028"]
    )
    keys = list(keys)
    by_code = rows.groupBy(*keys, "V4072A").agg(F.sum("V1028").alias("n"))
    labelled = by_code.join(
        search_codebook(spark, root), by_code["V4072A"] == F.col("code"), "left"
    ).withColumn("method", search_method(F.col("V4072A"), F.col("label")))
    return labelled.groupBy(*keys, "method").agg(F.sum("n").alias("n"))


def _state_benefit_shares(spark, root, year, quarter, respondents=None, distinct=False, by=()) -> DataFrame:
    d = with_benefit(period_design(spark, root, year, quarter, respondents, distinct))
    cells = _method_cells(spark, root, d, {name: F.col(name) for name in by} | {"uf": F.col("UF"), "benefit": F.col("benefit")})
    return share_within(cells, "n", [*by, "uf", "benefit"])


def job_search_methods(
    spark: SparkSession,
    root: str,
    year: int | None = DEFAULT_YEAR,
    quarter: int | None = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Share of each merged search method within ``by``, state and benefit status, rounded to 3 places, zero-filled."""
    shares = _state_benefit_shares(spark, root, year, quarter, respondents, distinct, by).withColumn("share", F.bround("share", 3))
    wide = widen(shares, [*by, "uf", "method"], "benefit", "share", BENEFIT_LEVELS, fill=0.0)
    return with_state_name(wide, state_names(spark, root)).select(*by, "uf", "state", "method", *BENEFIT_LEVELS)


def job_search_methods_se(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Share of each merged search method within state and benefit status, with its bootstrap standard error.

    Long form and unrounded.  Codes are tallied per replicate first; the
    codebook is joined to those tallies (cells times replicates), not to
    person rows, and the merged methods are summed from them.
    """
    d = with_benefit(period_design(spark, root, year, quarter, respondents, distinct))
    d = d.subset(F.col("V4072A").isNotNull())
    r = d.replicate_count
    rows = d.rows([F.col("UF").alias("uf"), "benefit", "V4072A", d.weight, d.replicates])
    by_code = replicate_long(rows, ["uf", "benefit", "V4072A"], F.col(d.weight), F.col(d.replicates), r, {"_t": None})
    book = search_codebook(spark, root)
    labelled = by_code.join(book, by_code["V4072A"] == F.col("code"), "left")
    cells = labelled.groupBy(
        "uf", "benefit", search_method(F.col("V4072A"), F.col("label")).alias("method"), "_r"
    ).agg(F.sum("_t").alias("_t"))
    totals = cells.groupBy("uf", "benefit", "_r").agg(F.sum("_t").alias("_s"))
    joined = cells.join(totals, ["uf", "benefit", "_r"], "inner")
    est = replicate_estimate(joined, ["uf", "benefit", "method"], F.try_divide(F.col("_t"), F.col("_s")), r, "share")
    return est.select("uf", "benefit", "method", "share", "share_se")


def job_search_chart_data(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
) -> DataFrame:
    """Stacked-bar segments of method shares per benefit panel and state, states in reader order."""
    shares = with_state_name(_state_benefit_shares(spark, root, year, quarter), state_names(spark, root))
    shares = shares.where(F.col("state").isNotNull())
    stacked = stacked_offsets(shares, ["benefit", "uf"], [F.col("method").desc()], "share")
    # States numbered in reader order over the segment rows (states x panels x
    # methods), so the shares are computed once rather than joined to themselves.
    position = F.dense_rank().over(Window.orderBy(reader_order(F.col("state")), F.col("state")))
    return stacked.select(
        "benefit", "uf", "state", "method", "share", "start", "end", position.cast("int").alias("state_position")
    )


def job_search_methods_by_quarter(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """National share of each merged search method per benefit status, for every quarter."""
    d = with_benefit(period_design(spark, root, None, None, respondents, distinct))
    keys = {"ano": F.col("Ano"), "trimestre": F.col("Trimestre"), "benefit": F.col("benefit")}
    cells = _method_cells(spark, root, d, keys)
    return share_within(cells, "n", ["ano", "trimestre", "benefit"]).select(
        "ano", "trimestre", "benefit", "method", "n", "share"
    )


def search_codebook_coverage(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Search-method codes seen in the data or listed in the codebook, with label, method, rows and estimate."""
    design = period_design(spark, root, None, None, respondents, distinct)
    rows = design.subset(F.col("V4072A").isNotNull()).rows(["V4072A", "V1028"])
    seen = rows.groupBy(F.col("V4072A").alias("code")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("V1028").alias("n")
    )
    book = search_codebook(spark, root)
    both = seen.join(book, "code", "full")
    return both.select(
        "code",
        "label",
        search_method(F.col("code"), F.col("label")).alias("method"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("n"), F.lit(0.0)).alias("n"),
    )
