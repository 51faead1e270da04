"""Employment tabulations: occupation groups, economic sectors and signed work cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab import DEFAULT_QUARTER, DEFAULT_YEAR
from surveytab.functions.recode import (
    BENEFIT_LEVELS,
    OCCUPATION_LEVELS,
    SECTOR_LEVELS,
    age_band,
    benefit_status,
    label_codes,
    occupation_group,
    RACE_LABELS,
    sector_of,
    SEX_LABELS,
)
from surveytab.functions.text import fold_name, percent_label
from surveytab.operators.dims import state_names, with_state_name
from surveytab.operators.estimate import tally, tally_wide
from surveytab.operators.tables import share_within
from surveytab.plans.common import period_design, with_benefit
from surveytab.sources.respondents import distinct_rows, read_respondents
from surveytab.sources.shapes import load_state_shapes

def _occ():
    return {"grp": occupation_group(F.col("V4010"))}


def _sector():
    return {"sector": sector_of(F.col("V4013"))}


def _mix(spark: SparkSession, root: str, design, column: str, levels, by: Sequence[str]) -> DataFrame:
    wide = tally_wide(design, [*by, "UF"], column, levels, total="_total")
    shares = wide.select(
        *by, F.col("UF").alias("uf"), *[F.try_divide(F.col(g), F.col("_total")).alias(g) for g in levels]
    )
    return with_state_name(shares, state_names(spark, root)).select(*by, "uf", "state", *levels)


def occupation_mix(
    spark: SparkSession,
    root: str,
    year: int | None = DEFAULT_YEAR,
    quarter: int | None = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Share of each occupation major group among people with an occupation code, per ``by`` and state (wide)."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    d = design.subset(F.col("V4010").isNotNull()).with_columns(_occ())
    return _mix(spark, root, d, "grp", OCCUPATION_LEVELS, by)


def sector_mix(
    spark: SparkSession,
    root: str,
    year: int | None = DEFAULT_YEAR,
    quarter: int | None = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Share of each economic sector among people with a classifiable activity code, per ``by`` and state (wide)."""
    d = period_design(spark, root, year, quarter, respondents, distinct).with_columns(_sector())
    d = d.subset(F.col("sector").isNotNull())
    return _mix(spark, root, d, "sector", SECTOR_LEVELS, by)


def _yes_no(value: str, yes: str = "1", no: str = "2"):
    w = F.col("V1028")
    return F.sum(F.when(F.col(value) == yes, w)), F.sum(F.when(F.col(value) == no, w))


def formal_contract_rate(
    spark: SparkSession,
    root: str,
    year: int | None = DEFAULT_YEAR,
    quarter: int | None = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Signed work-card rate yes / (yes + no) per ``by`` and state, one column per benefit status.

    A rate is null when either answer has no rows in the group.
    """
    d = with_benefit(period_design(spark, root, year, quarter, respondents, distinct))
    rows = d.rows([*by, "UF", "benefit", "V4029", "V1028"])
    w = F.col("V1028")
    aggs = []
    for b in BENEFIT_LEVELS:
        inb = F.col("benefit") == b
        aggs += [
            F.sum(F.when(inb & (F.col("V4029") == "1"), w)).alias(f"_y_{b}"),
            F.sum(F.when(inb & (F.col("V4029") == "2"), w)).alias(f"_n_{b}"),
        ]
    wide = rows.groupBy(*by, F.col("UF").alias("uf")).agg(*aggs)
    rates = wide.select(
        *by, "uf",
        *[F.try_divide(F.col(f"_y_{b}"), F.col(f"_y_{b}") + F.col(f"_n_{b}")).alias(b) for b in BENEFIT_LEVELS],
    )
    return with_state_name(rates, state_names(spark, root)).select(*by, "uf", "state", *BENEFIT_LEVELS)


def formal_contract_rate_long(
    spark: SparkSession,
    root: str,
    year: int,
    quarter: int,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """``(uf, benefit, rate)`` for every state and benefit status present."""
    d = with_benefit(period_design(spark, root, year, quarter, respondents, distinct))
    rows = d.rows(["UF", "benefit", "V4029", "V1028"])
    yes, no = _yes_no("V4029")
    cells = rows.groupBy(F.col("UF").alias("uf"), "benefit").agg(yes.alias("_y"), no.alias("_n"))
    return cells.select("uf", "benefit", F.try_divide(F.col("_y"), F.col("_y") + F.col("_n")).alias("rate"))


def formal_contract_map(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, quarter: int = DEFAULT_QUARTER, shapes_year: int = 2020
) -> DataFrame:
    """Formal-contract rate per state and benefit status with the state's shape and a percent label."""
    rates = with_state_name(formal_contract_rate_long(spark, root, year, quarter), state_names(spark, root))
    shapes = load_state_shapes(spark, root, shapes_year).groupBy("name").agg(F.min("geom").alias("geom"))
    mapped = rates.withColumn("_name", fold_name(F.col("state"))).join(
        shapes.withColumnRenamed("name", "_name"), "_name", "left"
    )
    return mapped.select(
        "uf", "state", "benefit", "rate", percent_label(F.bround(F.col("rate"), 3)).alias("label"), "geom"
    )


def occupation_by_sector(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Occupation group by economic sector (a null sector is its own group), with sector shares within each group."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    d = design.subset(F.col("V4010").isNotNull()).with_columns({**_occ(), **_sector()})
    cells = tally(d, ["grp", "sector"])
    return share_within(cells, "n", ["grp"]).select("grp", "sector", "n", "share")


def _rate_cells(rows: DataFrame, keys) -> DataFrame:
    """Per group with a yes or no answer on V4029: yes, no (0 when absent) and their rate."""
    w = F.col("V1028")
    cells = rows.groupBy(*keys).agg(
        F.sum(F.when(F.col("V4029") == "1", w)).alias("_y"),
        F.sum(F.when(F.col("V4029") == "2", w)).alias("_n"),
        F.count_if(F.col("V4029").isin("1", "2")).alias("_answered"),
    )
    yes, no = F.coalesce(F.col("_y"), F.lit(0.0)), F.coalesce(F.col("_n"), F.lit(0.0))
    return cells.where(F.col("_answered") > 0).select(
        *keys, yes.alias("yes"), no.alias("no"), F.try_divide(yes, yes + no).alias("rate")
    )


def formal_rate_by_sector(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    quarter: int = DEFAULT_QUARTER,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Signed work-card rate per economic sector."""
    design = period_design(spark, root, year, quarter, respondents, distinct)
    d = design.with_columns(_sector()).subset(F.col("sector").isNotNull())
    return _rate_cells(d.rows(["sector", "V4029", "V1028"]), ["sector"])


def formal_contract_rate_by_quarter(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Signed work-card rate per state for every survey quarter."""
    d = period_design(spark, root, None, None, respondents, distinct)
    rows = d.rows([F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), F.col("UF").alias("uf"), "V4029", "V1028"])
    return _rate_cells(rows, ["ano", "trimestre", "uf"])


def _mix_by_quarter(design, column: str) -> DataFrame:
    rows = design.rows([F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), F.col("UF").alias("uf"), column, "V1028"])
    cells = rows.groupBy("ano", "trimestre", "uf", column).agg(F.sum("V1028").alias("n"))
    return share_within(cells, "n", ["ano", "trimestre", "uf"])


def occupation_mix_by_quarter(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Occupation-group shares within each state for every quarter, long form."""
    design = period_design(spark, root, None, None, respondents, distinct)
    d = design.subset(F.col("V4010").isNotNull()).with_columns(_occ())
    return _mix_by_quarter(d, "grp")


def sector_mix_by_quarter(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Economic-sector shares within each state for every quarter, long form."""
    design = period_design(spark, root, None, None, respondents, distinct)
    d = design.with_columns(_sector()).subset(F.col("sector").isNotNull())
    return _mix_by_quarter(d, "sector")


def _code_audit(spark: SparkSession, root: str, code: str, respondents, distinct: bool, klass) -> DataFrame:
    design = period_design(spark, root, None, None, respondents, distinct)
    rows = design.subset(F.col(code).isNotNull()).rows([code, "V1028"])
    counts = rows.groupBy(F.col(code).alias("code")).agg(F.count(F.lit(1)).alias("rows"), F.sum("V1028").alias("n"))
    return counts.select("code", klass(F.col("code")), "rows", "n")


def occupation_code_audit(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Every occupation code seen, with its major group, row count and estimated population."""
    return _code_audit(spark, root, "V4010", respondents, distinct, lambda c: occupation_group(c).alias("grp"))


def sector_code_audit(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Every activity code seen, with its sector (null when no rule covers it), row count and estimate."""
    return _code_audit(spark, root, "V4013", respondents, distinct, lambda c: sector_of(c).alias("sector"))


def label_person_records(
    spark: SparkSession,
    root: str,
    respondents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Every distinct person row with readable classes: occupation group, sector, age band, sex, race, benefit."""
    df = read_respondents(spark, root) if respondents is None else respondents
    keep = [
        "Ano", "Trimestre", "UPA", "V1008", "V1014", "V2003",
        F.col("V1028").alias("weight"),
        occupation_group(F.col("V4010")).alias("grp"),
        sector_of(F.col("V4013")).alias("sector"),
        age_band(F.col("V2009")).alias("age_band"),
        label_codes(F.col("V2007"), SEX_LABELS).alias("sex"),
        label_codes(F.col("V2010"), RACE_LABELS).alias("race"),
        benefit_status(F.col("VI5002A")).alias("benefit"),
    ]
    return df.select(*keep) if distinct else distinct_rows(df, keep)
