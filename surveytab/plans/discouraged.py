"""Discouraged workers: people who wanted work and were available but did not search,
for one of the four discouragement reasons.

Every split of one quarter is computed from one set of distinct domain rows;
``discouraged_profile`` sums all splits in one aggregation over those rows, so
the quarter is scanned and de-duplicated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveytab import DEFAULT_QUARTER, DEFAULT_YEAR
from surveytab.functions.recode import (
    DISCOURAGEMENT_REASONS,
    RACE_LABELS,
    SCHOOLING_LABELS,
    SEX_LABELS,
    age_band,
    label_codes,
)
from surveytab.operators.dims import state_names, with_state_name
from surveytab.operators.estimate import replicate_estimate, replicate_long, tally_linearized_se, tally_replicate_se
from surveytab.operators.tables import share_of_total, share_within
from surveytab.plans.common import discouraged, period_design

_SPLIT_COLUMNS = ["UF", "V4074A", "V2007", "V2010", "V3009A", "V2009", "V1028"]


def discouraged_rows(
    spark: SparkSession,
    root: str,
    year: int,
    quarter: int,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Distinct rows of discouraged people of one quarter, with the columns every split needs."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    return design.subset(discouraged()).rows(_SPLIT_COLUMNS)


def _split(rows: DataFrame, key, name: str, drop_null: bool = False) -> DataFrame:
    cells = rows.groupBy(key.alias(name)).agg(F.sum("V1028").alias("n"))
    if drop_null:
        cells = cells.where(F.col(name).isNotNull())
    return share_of_total(cells, "n", "prop")


def _by_reason(rows):
    cells = _split(rows, F.col("V4074A"), "code")
    return cells.select("code", label_codes(F.col("code"), DISCOURAGEMENT_REASONS).alias("reason"), "n", "prop")


def _by_state(spark, root, rows):
    cells = with_state_name(_split(rows, F.col("UF"), "uf"), state_names(spark, root))
    # One row per state code here, so the single ordered window numbers a few rows.
    order = Window.orderBy(F.col("prop").asc_nulls_first(), F.col("state").asc_nulls_first(), F.col("uf"))
    return cells.select("uf", "state", "n", "prop", F.row_number().over(order).cast("int").alias("position"))


def _by_sex(rows):
    return _split(rows, label_codes(F.col("V2007"), SEX_LABELS), "sex")


def _by_race(rows):
    return _split(rows, label_codes(F.col("V2010"), RACE_LABELS), "race")


def _by_education(rows):
    return _split(rows, label_codes(F.col("V3009A"), SCHOOLING_LABELS), "education", drop_null=True)


def _by_age(rows):
    return _split(rows, age_band(F.col("V2009")), "age_band", drop_null=True)


def discouraged_by_reason(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Split of discouraged people across the four reasons; shares sum to one."""
    return _by_reason(discouraged_rows(spark, root, year, quarter, respondents, distinct))


def discouraged_by_state(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Each state's share of all discouraged people, with states numbered by that share."""
    return _by_state(spark, root, discouraged_rows(spark, root, year, quarter, respondents, distinct))


def discouraged_by_sex(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Split of discouraged people by sex; shares sum to one."""
    return _by_sex(discouraged_rows(spark, root, year, quarter, respondents, distinct))


def discouraged_by_race(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Split of discouraged people by colour or race; shares sum to one."""
    return _by_race(discouraged_rows(spark, root, year, quarter, respondents, distinct))


def discouraged_by_education(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Split by schooling; people without a schooling answer leave the denominator."""
    return _by_education(discouraged_rows(spark, root, year, quarter, respondents, distinct))


def discouraged_by_age(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Split by age band; ages in no band leave the denominator."""
    return _by_age(discouraged_rows(spark, root, year, quarter, respondents, distinct))


def _profile_pairs(rows: DataFrame, *carry: str) -> DataFrame:
    """Each row once per split as ``(dimension, key, carry...)``.

    Rows without a schooling answer or an age band leave those two splits.
    """
    keys = [
        ("reason", F.col("V4074A")),
        ("state", F.col("UF")),
        ("sex", label_codes(F.col("V2007"), SEX_LABELS)),
        ("race", label_codes(F.col("V2010"), RACE_LABELS)),
        ("education", label_codes(F.col("V3009A"), SCHOOLING_LABELS)),
        ("age", age_band(F.col("V2009"))),
    ]
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), k.cast("string").alias("key")) for d, k in keys]))
    return (
        rows.select(pairs.alias("_pair"), *carry)
        .select("_pair.dimension", "_pair.key", *carry)
        .where(~(F.col("dimension").isin("education", "age") & F.col("key").isNull()))
    )


def _with_profile_category(spark: SparkSession, root: str, cells: DataFrame) -> DataFrame:
    """``category``: reason codes and state codes labelled after aggregation, other keys as they are."""
    names = state_names(spark, root)
    named = cells.join(names, (F.col("dimension") == F.lit("state")) & (F.col("key") == F.col("uf")), "left")
    category = (
        F.when(F.col("dimension") == "reason", label_codes(F.col("key"), DISCOURAGEMENT_REASONS))
        .when(F.col("dimension") == "state", F.coalesce(F.col("state"), F.col("key")))
        .otherwise(F.col("key"))
    )
    return named.withColumn("category", category)


def discouraged_profile(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """All discouraged-worker splits of one quarter in one long table.

    Each distinct row is expanded into one (dimension, key) pair per split and
    every split is summed in the same aggregation, so the quarter is scanned
    and de-duplicated once and only partial sums per key are shuffled.  Reason
    codes and state codes are labelled after the sums; people without a
    schooling answer or an age band leave those two splits' denominators.
    """
    rows = discouraged_rows(spark, root, year, quarter, respondents, distinct)
    cells = (
        _profile_pairs(rows, "V1028")
        .groupBy("dimension", "key")
        .agg(F.sum("V1028").alias("n"))
    )
    named = _with_profile_category(spark, root, cells)
    out = share_within(named.select("dimension", "category", "n"), "n", ["dimension"], "prop")
    return out.select("dimension", "category", "n", "prop")


def discouraged_profile_se(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Every discouraged-worker split's shares with bootstrap standard errors, in one long table.

    Each distinct discouraged row is expanded into its (dimension, key) pairs
    and each pair into its full-sample and replicate weights; all splits and
    replicates are summed in one aggregation.  The domain is a small part of
    the quarter, so the expansion stays proportionate.
    """
    d = period_design(spark, root, year, quarter, respondents, distinct).subset(discouraged())
    r = d.replicate_count
    rows = d.rows([*_SPLIT_COLUMNS, d.replicates])
    paired = _profile_pairs(rows, d.weight, d.replicates)
    long = replicate_long(paired, ["dimension", "key"], F.col(d.weight), F.col(d.replicates), r, {"_t": None})
    totals = long.groupBy("dimension", "_r").agg(F.sum("_t").alias("_s"))
    joined = long.join(totals, ["dimension", "_r"], "inner")
    est = replicate_estimate(joined, ["dimension", "key"], F.try_divide(F.col("_t"), F.col("_s")), r, "prop")
    return _with_profile_category(spark, root, est).select("dimension", "category", "prop", "prop_se")


def _rate_aggs():
    w = F.col("V1028")
    return (
        F.coalesce(F.sum(F.when(F.col("_disc"), w)), F.lit(0.0)).alias("discouraged"),
        F.coalesce(F.sum(F.when(F.col("V2009") >= 14, w)), F.lit(0.0)).alias("base"),
    )


def discouraged_rate_by_state(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Discouraged people over each state's population aged 14 or more."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    d = design.with_columns({"_disc": discouraged()})
    rows = d.rows(["UF", "_disc", "V2009", "V1028"])
    cells = rows.groupBy(F.col("UF").alias("uf")).agg(*_rate_aggs())
    cells = cells.withColumn("rate", F.try_divide(F.col("discouraged"), F.col("base")))
    return with_state_name(cells, state_names(spark, root)).select("uf", "state", "discouraged", "base", "rate")


def discouraged_rate_by_state_se(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Discouraged people over each state's population aged 14 or more, with its bootstrap standard error.

    Only rows that enter the numerator or the denominator are expanded into
    their full-sample and replicate weights; both sums are taken per (state,
    replicate) in one aggregation, and the rate of every replicate is set
    against the full-sample rate.
    """
    design = period_design(spark, root, year, quarter, respondents, distinct)
    d = design.with_columns({"_disc": discouraged()})
    d = d.subset(F.col("_disc") | (F.col("V2009") >= 14))
    r = d.replicate_count
    rows = d.rows(["UF", "_disc", "V2009", d.weight, d.replicates])
    long = replicate_long(
        rows, ["UF"], F.col(d.weight), F.col(d.replicates), r,
        {"_d": F.col("_disc"), "_b": F.coalesce(F.col("V2009") >= 14, F.lit(False))},
    )
    est = replicate_estimate(long, ["UF"], F.try_divide(F.col("_d"), F.col("_b")), r, "rate")
    named = with_state_name(est.withColumnRenamed("UF", "uf"), state_names(spark, root))
    return named.select("uf", "state", "rate", "rate_se")


def discouraged_by_quarter(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Estimated discouraged people and their rate in the population aged 14 or more, every quarter."""
    d = period_design(spark, root, None, None, respondents, distinct).with_columns({"_disc": discouraged()})
    rows = d.rows([F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), "_disc", "V2009", "V1028"])
    cells = rows.groupBy("ano", "trimestre").agg(*_rate_aggs())
    return cells.withColumn("rate", F.try_divide(F.col("discouraged"), F.col("base")))


def domain_tally_se(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Discouraged people by sex with linearised standard errors that keep the full sample's units."""
    d = period_design(spark, root, year, quarter, respondents, distinct).subset(discouraged())
    return tally_linearized_se(d, ["V2007"])


def discouraged_by_state_se(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Discouraged people per state with bootstrap standard error and coefficient of variation."""
    d = period_design(spark, root, year, quarter, respondents, distinct).subset(discouraged())
    est = tally_replicate_se(d, ["UF"])
    return est.select(
        F.col("UF").alias("uf"), "n", "n_se", F.try_divide(F.col("n_se"), F.col("n")).alias("cv")
    )

