"""Sampling-design checks and estimates with standard errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab import DEFAULT_QUARTER, DEFAULT_YEAR
from surveytab.functions.recode import occupation_group, sector_of
from surveytab.operators.design import Design
from surveytab.operators.estimate import (
    post_stratification,
    replicate_estimate,
    replicate_long,
    tally,
    tally_linearized_se,
    tally_post_stratified_se,
    tally_replicate_se,
)
from surveytab.operators.tables import join_null_safe
from surveytab.plans.common import period_design, with_benefit
from surveytab.sources.respondents import read_respondents


def survey_design_summary(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Per stratum of one quarter: rows, distinct sampling units, final and base weight totals."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    rows = design.rows(["Estrato", "UPA", "V1028", "V1027"])
    return rows.groupBy(F.col("Estrato").alias("estrato")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("UPA").alias("units"),
        F.sum("V1028").alias("weight"),
        F.sum("V1027").alias("base_weight"),
    )


def approx_units_per_stratum(spark: SparkSession, root: str, relative_sd: float = 0.01) -> DataFrame:
    """Rows (exact) and sampling units (HyperLogLog estimate) per stratum over all quarters.

    Each task keeps a fixed-size sketch per stratum, so the shuffle does not
    grow with the number of units.
    """
    df = read_respondents(spark, root)
    return df.groupBy(F.col("Estrato").alias("estrato")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("UPA", rsd=relative_sd).alias("units"),
    )


def weighted_tally(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Estimated population per observed (state, colour or race)."""
    return tally(period_design(spark, root, year, quarter, respondents, distinct), ["UF", "V2010"])


def tally_se_replicate(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Estimated population per state and sex with bootstrap standard errors."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    return tally_replicate_se(design, ["UF", "V2007"])


def tally_se_linearized(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Estimated population per state and sex with design-based (linearised) standard errors."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    return tally_linearized_se(design, ["UF", "V2007"])


def post_stratify(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Calibration factor of base weights to the known population of each post-stratum."""
    return post_stratification(period_design(spark, root, year, quarter, respondents, distinct))


def post_stratified_tally_se(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Calibrated population per state and sex with linearised standard errors."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    return tally_post_stratified_se(design, ["UF", "V2007"])


def _group_shares_se(design: Design, name: str) -> DataFrame:
    """Shares of the levels of ``name`` within each state, with bootstrap standard errors.

    Cell totals are taken per replicate in long form; state totals are sums of
    the cells, so person rows are aggregated once.
    """
    r = design.replicate_count
    rows = design.rows(["UF", name, design.weight, design.replicates])
    cells = replicate_long(rows, ["UF", name], F.col(design.weight), F.col(design.replicates), r, {"_t": None})
    states = cells.groupBy("UF", "_r").agg(F.sum("_t").alias("_s"))
    joined = cells.join(states, ["UF", "_r"], "inner")
    est = replicate_estimate(joined, ["UF", name], F.try_divide(F.col("_t"), F.col("_s")), r, "share")
    return est.select(F.col("UF").alias("uf"), name, "share", "share_se")


def occupation_mix_se(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Occupation-group shares per state with bootstrap standard errors of the shares."""
    d = period_design(spark, root, year, quarter, respondents, distinct).subset(F.col("V4010").isNotNull())
    return _group_shares_se(d.with_columns({"grp": occupation_group(F.col("V4010"))}), "grp")


def sector_mix_se(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Economic-sector shares per state with bootstrap standard errors, over classifiable activity codes."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    d = design.with_columns({"sector": sector_of(F.col("V4013"))})
    return _group_shares_se(d.subset(F.col("sector").isNotNull()), "sector")


def formal_contract_rate_se(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Signed work-card rate per state and benefit status with its bootstrap standard error.

    The rate is taken over rows answering yes or no, so it is 0 or 1 when one answer is absent.
    """
    design = period_design(spark, root, year, quarter, respondents, distinct)
    d = with_benefit(design).subset(F.col("V4029").isin("1", "2"))
    r = d.replicate_count
    rows = d.rows([F.col("UF").alias("uf"), "benefit", "V4029", d.weight, d.replicates])
    long = replicate_long(
        rows, ["uf", "benefit"], F.col(d.weight), F.col(d.replicates), r,
        {"_y": F.col("V4029") == "1", "_t": None},
    )
    est = replicate_estimate(long, ["uf", "benefit"], F.try_divide(F.col("_y"), F.col("_t")), r, "rate")
    return est.select("uf", "benefit", "rate", "rate_se")


def _change_variance(rows: DataFrame, counted: Column) -> DataFrame:
    """``UF, _var``: variance of each state's difference between the quarters' totals of ``counted`` rows.

    Per stratum and quarter it is m / (m - 1) times the squared deviations of the
    m unit totals from their mean, where units without counted rows have total
    0; a single unit deviates from 0.  The products of a unit's two deviations
    are subtracted twice for units in both quarters.  Everything is written in
    sums over units with counted rows and in unit counts per stratum.
    """
    after, stratum = F.col("_after"), ["Estrato"]
    units = rows.groupBy("Estrato", "UPA").agg(F.max(after.cast("int")).alias("_a"), F.max((~after).cast("int")).alias("_b"))
    sizes = units.groupBy(stratum).agg(
        F.sum("_a").alias("_ma"), F.sum("_b").alias("_mb"), F.sum(F.col("_a") * F.col("_b")).alias("_mab")
    )
    totals = rows.groupBy("UF", "Estrato", "UPA").agg(
        *[F.coalesce(F.sum(F.when(counted & side, F.col("V1028"))), F.lit(0.0)).alias(name) for name, side in (("_za", after), ("_zb", ~after))],
        F.count_if(after).alias("_ra"), F.count_if(~after).alias("_rb"), F.count_if(counted).alias("_e"),
    ).where(F.col("_e") > 0)
    both = (F.col("_ra") > 0) & (F.col("_rb") > 0)
    sums = totals.groupBy("UF", "Estrato").agg(
        F.sum("_za").alias("_sa"), F.sum("_zb").alias("_sb"),
        F.sum(F.col("_za") ** 2).alias("_qa"), F.sum(F.col("_zb") ** 2).alias("_qb"),
        F.sum(F.when(both, F.col("_za") * F.col("_zb")).otherwise(0.0)).alias("_qab"),
        F.sum(F.when(both, F.col("_za")).otherwise(0.0)).alias("_ca"),
        F.sum(F.when(both, F.col("_zb")).otherwise(0.0)).alias("_cb"),
    )

    def mean(side: str) -> Column:
        return F.when(F.col(f"_m{side}") > 1, F.col(f"_s{side}") / F.col(f"_m{side}")).otherwise(F.lit(0.0))

    def scale(side: str) -> Column:
        m = F.col(f"_m{side}")
        return F.when(m > 1, m / (m - 1)).otherwise(F.lit(1.0))

    def own(side: str) -> Column:
        return scale(side) * (F.col(f"_q{side}") - F.col(f"_m{side}") * mean(side) ** 2)

    shared = F.col("_qab") - mean("a") * F.col("_cb") - mean("b") * F.col("_ca") + F.col("_mab") * mean("a") * mean("b")
    variance = own("a") + own("b") - 2 * F.sqrt(scale("a") * scale("b")) * shared
    return join_null_safe(sums, sizes, stratum).groupBy("UF").agg(F.sum(variance).alias("_var"))


def quarter_change_se(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    previous_year: int | None = None,
    previous_quarter: int | None = None,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Change in the employed population of each state between two quarters, with its standard error.

    The linearised variance of each quarter is taken around that quarter's own
    mean unit total in the stratum, over the units interviewed in it.  Units in
    both quarters add the covariance that makes the change more precise than
    either level.  ``shared_households`` counts the households of the state
    interviewed in both quarters (same sampling unit, household number and
    rotation panel).
    """
    if previous_year is None or previous_quarter is None:
        idx = year * 4 + quarter - 2
        previous_year, previous_quarter = idx // 4, idx % 4 + 1
    df = read_respondents(spark, root) if respondents is None else respondents
    after = (F.col("Ano") == year) & (F.col("Trimestre") == quarter)
    before = (F.col("Ano") == previous_year) & (F.col("Trimestre") == previous_quarter)
    both = df.where(after | before).withColumn("_after", after)
    d = Design(both, distinct=distinct)
    rows = d.rows(["UF", "Estrato", "UPA", "V1008", "V1014", "_after", "V4010", "V1028"])
    # Employment is a condition inside the sums, not a filter, so every branch
    # below reads the same distinct rows and the quarters are scanned once.
    employed = F.col("V4010").isNotNull()
    var = _change_variance(rows, employed)
    levels = (
        rows.groupBy("UF")
        .agg(
            F.sum(F.when(employed & ~F.col("_after"), F.col("V1028"))).alias("n_before"),
            F.sum(F.when(employed & F.col("_after"), F.col("V1028"))).alias("n_after"),
            F.count_if(employed).alias("_e"),
        )
        .where(F.col("_e") > 0)
        .drop("_e")
    )
    shared = (
        rows.groupBy("UF", "UPA", "V1008", "V1014")
        .agg(F.countDistinct("_after").alias("_q"))
        .groupBy("UF")
        .agg(F.count_if(F.col("_q") == 2).alias("shared_households"))
    )
    out = join_null_safe(join_null_safe(levels, var, ["UF"]), shared, ["UF"])
    return out.select(
        F.col("UF").alias("uf"),
        F.lit(previous_year * 10 + previous_quarter).alias("before"),
        F.lit(year * 10 + quarter).alias("after"),
        F.coalesce(F.col("n_before"), F.lit(0.0)).alias("n_before"),
        F.coalesce(F.col("n_after"), F.lit(0.0)).alias("n_after"),
        (F.coalesce(F.col("n_after"), F.lit(0.0)) - F.coalesce(F.col("n_before"), F.lit(0.0))).alias("change"),
        F.sqrt(F.greatest(F.col("_var"), F.lit(0.0))).alias("change_se"),
        F.coalesce(F.col("shared_households"), F.lit(0)).cast("bigint").alias("shared_households"),
    )
