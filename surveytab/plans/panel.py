"""Analyses of the panel, in which households are interviewed in up to five consecutive quarters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveytab.functions.recode import whole_age_band
from surveytab.operators.estimate import replicate_estimate, replicate_long
from surveytab.sources.report import parse_report_series, series_figure
from surveytab.sources.respondents import REPLICATE_COUNT, distinct_rows
from surveytab.sources.tables import read_table

#: What stays the same about a person from one interview to the next.
PERSON = ["UPA", "V1008", "V1014", "V2007", "V2008", "V20081", "V20082"]
#: Codes of an unknown day, month and year of birth.
UNKNOWN_BIRTH = {"V2008": 99, "V20081": 99, "V20082": 9999}
NATIONAL = "Total"


def unemployment_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Unemployed people over the labour force per state and quarter, with bootstrap standard errors."""
    panel = read_table(spark, root, "panel_respondents").where(F.col("VD4002").isin("1", "2"))
    rows = distinct_rows(panel, [
        F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), F.col("UF").alias("uf"), "VD4002", "V1028", "V1028_reps",
    ])
    keys, unemployed = ["ano", "trimestre", "uf"], F.col("VD4002") == "2"
    long = replicate_long(rows, keys, F.col("V1028"), F.col("V1028_reps"), REPLICATE_COUNT, {"_y": unemployed, "_t": None})
    rates = replicate_estimate(long, keys, F.try_divide(F.col("_y"), F.col("_t")), REPLICATE_COUNT, "rate")
    levels = rows.groupBy(*keys).agg(
        F.sum(F.when(unemployed, 0.0).otherwise(F.col("V1028"))).alias("employed"),
        F.sum(F.when(unemployed, F.col("V1028")).otherwise(0.0)).alias("unemployed"),
    )
    return levels.join(rates, keys).select(*keys, "employed", "unemployed", "rate", "rate_se")


def _status() -> Column:
    return (
        F.when(F.col("VD4002") == "1", "employed")
        .when(F.col("VD4002") == "2", "unemployed")
        .when(F.col("VD4001") == "2", "outside")
    )


def survey_quarter() -> Column:
    """Number of the survey quarter; consecutive quarters have consecutive numbers."""
    return F.col("Ano") * 4 + F.col("Trimestre")


def people_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Labour status and weight of every recognisable person in each quarter (``time``).

    A person is recognised by household, sex and full birth date.  People whom
    another member of the household equals in all of these are left out,
    because they cannot be told apart.
    """
    known = F.lit(True)
    for name, unknown in UNKNOWN_BIRTH.items():
        known = known & F.col(name).isNotNull() & (F.col(name) != unknown)
    panel = read_table(spark, root, "panel_respondents").where(known)
    rows = distinct_rows(panel, [*PERSON, survey_quarter().alias("time"), _status().alias("status"), "V1028"])
    return rows.groupBy(*PERSON, "time").agg(
        F.count("*").alias("alike"), F.first("status").alias("status"), F.first("V1028").alias("V1028")
    ).where("alike = 1")


def labour_status_flows(spark: SparkSession, root: str) -> DataFrame:
    """People by labour status in one quarter and in the next, as counts, weights and shares."""
    people = people_by_quarter(spark, root)
    visits = Window.partitionBy(*PERSON).orderBy("time")  # a person has at most a few interviews
    pairs = people.withColumns({"before": F.lag("time").over(visits), "from_status": F.lag("status").over(visits)})
    flows = (
        pairs.where((F.col("before") == F.col("time") - 1) & F.col("from_status").isNotNull() & F.col("status").isNotNull())
        .groupBy("time", "from_status", F.col("status").alias("to_status"))
        .agg(F.count("*").alias("persons"), F.sum("V1028").alias("n"))
    )
    origin = F.sum("n").over(Window.partitionBy("time", "from_status"))
    year = F.floor((F.col("time") - 1) / 4).cast("int")
    return flows.select(
        year.alias("ano"), (F.col("time") - year * 4).cast("int").alias("trimestre"), "from_status", "to_status", "persons", "n",
        F.try_divide("n", origin).alias("share"),
    )


def labour_indicator_cube(spark: SparkSession, root: str) -> DataFrame:
    """Labour-force counts and unemployment rates per quarter for every combination of state, sex, race and age band.

    The rows are summed once into the finest cells, and only those are expanded into the 16 combinations.
    """
    dims = {"uf": F.col("UF"), "sex": F.col("V2007"), "race": F.col("V2010"), "age_band": whole_age_band(F.col("V2009"))}
    period = [F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre")]
    rows = distinct_rows(read_table(spark, root, "panel_respondents"), [*period, *[c.alias(n) for n, c in dims.items()], "VD4001", "VD4002", "V1028"])
    statuses = {"employed": F.col("VD4002") == "1", "unemployed": F.col("VD4002") == "2", "outside": F.col("VD4001") == "2"}
    cells = rows.groupBy("ano", "trimestre", *dims).agg(
        F.count("*").alias("people"), *[F.sum(F.when(who, F.col("V1028")).otherwise(0.0)).alias(s) for s, who in statuses.items()]
    )
    sets = [["ano", "trimestre", *[d for i, d in enumerate(dims) if chosen >> i & 1]] for chosen in range(1 << len(dims))]
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dims])
    cube = cells.groupingSets(sets, "ano", "trimestre", *dims).agg(named.alias("dims"), *[F.sum(c).alias(c) for c in ("people", *statuses)])
    rate = F.try_divide(F.col("unemployed"), F.col("employed") + F.col("unemployed"))
    return cube.select("ano", "trimestre", "dims", *dims, "people", *statuses, rate.alias("rate"))


def reconcile_published_series(spark: SparkSession, root: str) -> DataFrame:
    """National estimates from person records next to the published series, per quarter and measure."""
    panel = read_table(spark, root, "panel_respondents")
    rows = distinct_rows(panel, ["Ano", "Trimestre", "V2009", "VD4001", "VD4002", "V1028"])
    measures = {  # published field, people who count
        "population": ("populacao", F.col("V2009") >= 14),
        "employed": ("ocupadas", F.col("VD4002") == "1"),
        "unemployed": ("desocupadas", F.col("VD4002") == "2"),
        "outside": ("fora_forca", F.col("VD4001") == "2"),
    }
    estimates = rows.groupBy(F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre")).agg(
        *[(F.sum(F.when(who, F.col("V1028")).otherwise(0.0)) / 1000).alias(name) for name, (_, who) in measures.items()]
    ).unpivot(["ano", "trimestre"], list(measures), "measure", "estimate")

    series = parse_report_series(spark, root).where(F.col("region") == NATIONAL).select(
        F.regexp_extract("period", r"(\d{4})\s*$", 1).try_cast("int").alias("ano"),
        F.regexp_extract("period", r"^\s*(\d)", 1).try_cast("int").alias("trimestre"),
        *[series_figure(F.col(field)).alias(name) for name, (field, _) in measures.items()],
    )
    published = series.unpivot(["ano", "trimestre"], list(measures), "measure", "published")
    return published.join(estimates, ["ano", "trimestre", "measure"]).select(
        "ano", "trimestre", "measure", "published", "estimate",
        (F.col("estimate") - F.col("published")).alias("difference"),
        F.try_divide("estimate", "published").alias("ratio"),
    )
