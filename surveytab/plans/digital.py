"""Digital inclusion: internet use and the digital-inclusion items (asked in fourth quarters)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab import DEFAULT_QUARTER, DEFAULT_YEAR
from surveytab.functions.recode import BENEFIT_LEVELS, age_band
from surveytab.operators.dims import state_names, with_state_name
from surveytab.operators.estimate import replicate_estimate, replicate_long
from surveytab.plans.common import period_design, with_benefit

# Digital-inclusion items, each answered 1 yes, 2 no, 9 unknown.
DIGITAL_ITEMS = ["S070021", "S070041", "S07004A1", "S07006", "S07007"]


def _item_aggs(items):
    """Per item: weight answering '1' and weight answering anything (its own denominator)."""
    w = F.col("V1028")
    aggs = []
    for item in items:
        aggs += [
            F.sum(F.when(F.col(item) == "1", w)).alias(f"_yes_{item}"),
            F.sum(F.when(F.col(item).isNotNull(), w)).alias(f"_ans_{item}"),
        ]
    return aggs


def _item_share(item: str):
    """Yes over answered; 0 when nobody said yes, null when nobody answered or the weight is 0."""
    return F.try_divide(F.coalesce(F.col(f"_yes_{item}"), F.lit(0.0)), F.col(f"_ans_{item}"))


def digital_inclusion(
    spark: SparkSession,
    root: str,
    year: int | None = DEFAULT_YEAR,
    quarter: int | None = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Share answering yes to each digital-inclusion item, by ``by``, state and benefit status."""
    d = with_benefit(period_design(spark, root, year, quarter, respondents, distinct))
    rows = d.rows([*by, "UF", "benefit", *DIGITAL_ITEMS, "V1028"])
    cells = rows.groupBy(*by, F.col("UF").alias("uf"), "benefit").agg(*_item_aggs(DIGITAL_ITEMS))
    shares = cells.select(*by, "uf", "benefit", *[_item_share(i).alias(i) for i in DIGITAL_ITEMS])
    named = with_state_name(shares, state_names(spark, root)).where(F.col("state").isNotNull())
    return named.select(*by, "uf", "state", "benefit", *DIGITAL_ITEMS)


def digital_inclusion_se(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Share answering yes to each digital-inclusion item with its bootstrap standard error, long form.

    One row per state, benefit status and item, for every state and status
    with someone answering an item; the share is over the item's own
    respondents (null when nobody answered it).  Each person row is exploded
    into its full-sample and replicate weights once, and the yes and answered
    weights of all items are summed per (state, status, replicate) in that
    one aggregation, so only cells times replicates are shuffled.
    """
    d = with_benefit(period_design(spark, root, year, quarter, respondents, distinct))
    d = d.subset(F.coalesce(*[F.col(i) for i in DIGITAL_ITEMS]).isNotNull())
    r = d.replicate_count
    rows = d.rows([F.col("UF").alias("uf"), "benefit", *DIGITAL_ITEMS, d.weight, d.replicates])
    measures = {}
    for item in DIGITAL_ITEMS:
        measures[f"_yes_{item}"] = F.col(item) == "1"
        measures[f"_ans_{item}"] = F.col(item).isNotNull()
    long = replicate_long(rows, ["uf", "benefit"], F.col(d.weight), F.col(d.replicates), r, measures)
    per_item = long.select(
        "uf", "benefit", "_r",
        *[F.try_divide(F.col(f"_yes_{i}"), F.col(f"_ans_{i}")).alias(i) for i in DIGITAL_ITEMS],
    ).unpivot(["uf", "benefit", "_r"], DIGITAL_ITEMS, "item", "_share")
    est = replicate_estimate(per_item, ["uf", "benefit", "item"], F.col("_share"), r, "share")
    named = with_state_name(est, state_names(spark, root)).where(F.col("state").isNotNull())
    return named.select("uf", "state", "benefit", "item", "share", "share_se")


def internet_frequency(
    spark: SparkSession,
    root: str,
    year: int | None = DEFAULT_YEAR,
    quarter: int | None = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Share answering 1 (every day) on the internet-use item, per ``by`` and state, one column per benefit status."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    d = with_benefit(design).subset(F.col("S07001A").isNotNull())
    rows = d.rows([*by, "UF", "benefit", "S07001A", "V1028"])
    w = F.col("V1028")
    aggs = []
    for b in BENEFIT_LEVELS:
        inb = F.col("benefit") == b
        aggs += [
            F.sum(F.when(inb & (F.col("S07001A") == "1"), w)).alias(f"_yes_{b}"),
            F.sum(F.when(inb, w)).alias(f"_ans_{b}"),
        ]
    wide = rows.groupBy(*by, F.col("UF").alias("uf")).agg(*aggs)
    shares = wide.select(*by, "uf", *[_item_share(b).alias(b) for b in BENEFIT_LEVELS])
    return with_state_name(shares, state_names(spark, root)).select(*by, "uf", "state", *BENEFIT_LEVELS)


def internet_frequency_se(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Share answering 1 (every day) on the internet-use item per state and benefit status, with its bootstrap error.

    Long form: one row per state and benefit status with an answer.  Both
    sums of every replicate come from one aggregation of the answering rows.
    """
    d = with_benefit(period_design(spark, root, year, quarter, respondents, distinct))
    d = d.subset(F.col("S07001A").isNotNull())
    r = d.replicate_count
    rows = d.rows([F.col("UF").alias("uf"), "benefit", "S07001A", d.weight, d.replicates])
    long = replicate_long(
        rows, ["uf", "benefit"], F.col(d.weight), F.col(d.replicates), r, {"_y": F.col("S07001A") == "1", "_t": None}
    )
    est = replicate_estimate(long, ["uf", "benefit"], F.try_divide(F.col("_y"), F.col("_t")), r, "share")
    return with_state_name(est, state_names(spark, root)).select("uf", "state", "benefit", "share", "share_se")


def digital_inclusion_by_age(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Share answering yes to each digital-inclusion item by age band, long form."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    d = design.with_columns({"age_band": age_band(F.col("V2009"))})
    d = d.subset(F.col("age_band").isNotNull())
    rows = d.rows(["age_band", *DIGITAL_ITEMS, "V1028"])
    cells = rows.groupBy("age_band").agg(*_item_aggs(DIGITAL_ITEMS))
    stacked = ", ".join(f"'{i}', _yes_{i}, _ans_{i}" for i in DIGITAL_ITEMS)
    long = cells.selectExpr("age_band", f"stack({len(DIGITAL_ITEMS)}, {stacked}) AS (item, _yes, _ans)")
    return long.where(F.col("_ans").isNotNull()).select(
        "age_band", "item", F.try_divide(F.coalesce(F.col("_yes"), F.lit(0.0)), F.col("_ans")).alias("share")
    )


def digital_inclusion_by_year(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """National share answering yes to each digital-inclusion item, by benefit status, for every fourth quarter."""
    d = with_benefit(period_design(spark, root, None, 4, respondents, distinct))
    rows = d.rows([F.col("Ano").alias("ano"), "benefit", *DIGITAL_ITEMS, "V1028"])
    cells = rows.groupBy("ano", "benefit").agg(*_item_aggs(DIGITAL_ITEMS))
    stacked = ", ".join(f"'{i}', _yes_{i}, _ans_{i}" for i in DIGITAL_ITEMS)
    long = cells.selectExpr("ano", "benefit", f"stack({len(DIGITAL_ITEMS)}, {stacked}) AS (item, _yes, _ans)")
    return long.where(F.col("_ans").isNotNull()).select(
        "ano", "benefit", "item", F.try_divide(F.coalesce(F.col("_yes"), F.lit(0.0)), F.col("_ans")).alias("share")
    )
