"""Population structure: age and sex, benefit receipt, schooling by colour or race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveytab import DEFAULT_QUARTER, DEFAULT_YEAR
from surveytab.functions.recode import occupation_group, whole_age_band
from surveytab.operators.dims import state_names, with_state_name
from surveytab.operators.estimate import replicate_long, tally
from surveytab.operators.tables import share_of_total, share_within
from surveytab.plans.common import period_design


def age_sex_structure(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Population by age band and sex as shares of the total, for a population pyramid."""
    d = period_design(spark, root, year, quarter, respondents, distinct).with_columns(
        {"age_band": whole_age_band(F.col("V2009")), "sex": F.col("V2007")}
    )
    cells = tally(d, ["age_band", "sex"])
    return share_of_total(cells, "n", "share").select("age_band", "sex", "n", "share")


def benefit_receipt_by_state(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Share of people in households that get the cash-transfer benefit, per state."""
    rows = period_design(spark, root, year, quarter, respondents, distinct).rows(["UF", "VI5002A", "V1028"])
    w = F.col("V1028")
    cells = rows.groupBy(F.col("UF").alias("uf")).agg(
        F.coalesce(F.sum(F.when(F.col("VI5002A") == "1", w)), F.lit(0.0)).alias("yes"),
        F.coalesce(F.sum(F.when(F.col("VI5002A") == "2", w)), F.lit(0.0)).alias("no"),
    )
    cells = cells.withColumn("share", F.try_divide(F.col("yes"), F.col("yes") + F.col("no")))
    return with_state_name(cells, state_names(spark, root)).select("uf", "state", "yes", "no", "share")


def education_by_race(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Distribution of schooling levels within each colour or race group (codes as written)."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    d = design.subset(F.col("V3009A").isNotNull()).with_columns(
        {"race": F.col("V2010"), "education": F.col("V3009A")}
    )
    cells = tally(d, ["race", "education"])
    return share_within(cells, "n", ["race"]).select("race", "education", "n", "share")



def benefit_receipt_by_quarter(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Share of people in households that get the cash-transfer benefit, per state and quarter."""
    d = period_design(spark, root, None, None, respondents, distinct)
    rows = d.rows([F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), F.col("UF").alias("uf"), "VI5002A", "V1028"])
    w = F.col("V1028")
    cells = rows.groupBy("ano", "trimestre", "uf").agg(
        F.coalesce(F.sum(F.when(F.col("VI5002A") == "1", w)), F.lit(0.0)).alias("yes"),
        F.coalesce(F.sum(F.when(F.col("VI5002A") == "2", w)), F.lit(0.0)).alias("no"),
    )
    return cells.withColumn("share", F.try_divide(F.col("yes"), F.col("yes") + F.col("no")))


def workforce_age_quartiles(
    spark: SparkSession, root: str, respondents: DataFrame | None = None, distinct: bool = False
) -> DataFrame:
    """Age quartiles of each occupation group per quarter, with limits that hold in 95 of 100 replicates.

    Weights are first summed by age, so a group has no more than a hundred rows for each replicate
    before its ages are put in order.
    """
    design = period_design(spark, root, None, None, respondents, distinct).subset(F.col("V4010").isNotNull() & F.col("V2009").isNotNull())
    group = ["ano", "trimestre", "grp"]
    rows = design.rows([
        F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), occupation_group(F.col("V4010")).alias("grp"),
        F.col("V2009").alias("age"), design.weight, design.replicates,
    ])
    sums = replicate_long(rows, [*group, "age"], F.col(design.weight), F.col(design.replicates), design.replicate_count, {"w": None})
    replicate = Window.partitionBy(*group, "_r")
    ranked = sums.select(*group, "_r", "age", F.sum("w").over(replicate.orderBy("age")).alias("below"), F.sum("w").over(replicate).alias("total"))
    reached = (F.col("total") > 0) & (F.col("below") >= (F.col("quantile") - 1e-9) * F.col("total"))
    ages = ranked.withColumn("quantile", F.explode(F.array(*map(F.lit, (0.25, 0.5, 0.75))))).groupBy(*group, "quantile", "_r").agg(
        F.min(F.when(reached, F.col("age"))).alias("age")
    )
    found = ages.groupBy(*group, "quantile").agg(
        F.max(F.when(F.col("_r") == 0, F.col("age"))).alias("age"),
        F.sort_array(F.collect_list(F.when(F.col("_r") > 0, F.col("age")))).alias("all"),
    )
    complete = F.size("all") == design.replicate_count
    outside = round(0.03 * design.replicate_count)  # the sixth of 200 from either end
    limits = [F.when(complete, F.element_at("all", at)).alias(name) for name, at in (("lower", outside), ("upper", -outside))]
    return found.select(*group, "quantile", "age", *limits)
