"""Following people of the panel from one interview to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveytab.operators.linkage import agreement, all_of, match_odds, one_to_one
from surveytab.plans.panel import UNKNOWN_BIRTH, people_by_quarter, survey_quarter
from surveytab.session import new_run_dir
from surveytab.sources.respondents import distinct_rows
from surveytab.sources.tables import read_table

HOUSEHOLD = ["UPA", "V1008", "V1014"]
#: Values that mean "unknown", by field that tells people apart.
UNKNOWN = {"V2007": None, **UNKNOWN_BIRTH, "V2010": "9"}
#: Fields that leave no doubt when all of them agree.
IDENTITY = ["V2007", *UNKNOWN_BIRTH]


def link_interviews(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of rows from consecutive quarters that are probably one person, with the probability.

    Only members of one household are compared.  Pairs are accepted from the likeliest down, each row once
    in either direction; pairs that agree on sex and the whole birth date come first.
    """
    known = [F.when(~F.col(f).eqNullSafe(F.lit(unknown)), F.col(f)).alias(f) for f, unknown in UNKNOWN.items()]
    rows = distinct_rows(read_table(spark, root, "panel_respondents"), [*HOUSEHOLD, survey_quarter().alias("time"), "V2003", *known])
    path = new_run_dir(spark, "panel-people")
    rows.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    people = spark.read.parquet(path)

    fields = list(UNKNOWN)
    a, b = (people.select(*HOUSEHOLD, "time", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "V2003", *fields)]) for side in "ab")
    gammas = [agreement(f) for f in fields]
    strangers = a.join(b, [*HOUSEHOLD, "time"]).where("a_id < b_id").select(*gammas)
    pairs = a.withColumn("time", F.col("time") + 1).join(b, [*HOUSEHOLD, "time"]).select("*", *gammas)
    pairs = pairs.withColumn("odds", match_odds(pairs, strangers, fields))

    certain = all_of([F.coalesce(F.col(f"_g_{f}") == 1, F.lit(False)) for f in IDENTITY])
    ranked = pairs.where(certain | (F.col("odds") >= 1)).select(
        *HOUSEHOLD, "time", F.col("a_id").alias("a"), F.col("b_id").alias("b"), "odds",
        (~certain).alias("doubt"), (-F.col("odds")).alias("less"), F.abs(F.col("a_V2003") - F.col("b_V2003")).alias("moved"),
        F.col("a_V2003").alias("v2003_from"), F.col("b_V2003").alias("v2003_to"),
    )
    links = one_to_one(ranked, [*HOUSEHOLD, "time"], ["doubt", "less", "moved"], ["odds", "v2003_from", "v2003_to"])
    # A row that could as well be someone else's makes a link less sure.
    rivals = [pairs.groupBy(F.col(f"{side}_id").alias(side)).agg(F.sum("odds").alias(f"all_{side}")) for side in "ab"]
    probability = F.col("odds") / (1 + F.greatest("all_a", "all_b"))
    year = F.floor((F.col("time") - 1) / 4).cast("int")
    return links.join(rivals[0], "a").join(rivals[1], "b").select(
        year.alias("ano"), (F.col("time") - year * 4).cast("int").alias("trimestre"),
        *[F.col(c).alias(c.lower()) for c in HOUSEHOLD], "v2003_from", "v2003_to", probability.alias("probability"),
    )


def _follow(visits: Column) -> Column:
    """For each quarter that a person is followed after losing work: the spell's start and whether work was found."""
    start = "struct<open:boolean,k:int,ano:int,w:double,time:int,status:string,seen:array<struct<ano:int,k:int,w:double,found:boolean>>>"
    empty = F.from_json(F.lit('{"open": false, "seen": []}'), start)

    def step(s: Column, v: Column) -> Column:
        linked = F.coalesce(v["time"] == s["time"] + 1, F.lit(False)) & v["status"].isNotNull()
        follows, found = s["open"] & linked, v["status"] == "employed"
        starts = ~s["open"] & linked & (v["status"] == "unemployed") & F.coalesce(s["status"].isin("employed", "outside"), F.lit(False))
        k = F.when(follows, s["k"] + 1).otherwise(0)
        ano = F.when(follows, s["ano"]).otherwise(F.floor((v["time"] - 1) / 4).cast("int"))
        w = F.when(follows, s["w"]).otherwise(v["V1028"])
        record = F.array(F.struct(ano.alias("ano"), k.alias("k"), w.alias("w"), found.alias("found")))
        return F.struct(
            ((follows & ~found) | starts).alias("open"), k.alias("k"), ano.alias("ano"), w.alias("w"), v["time"].alias("time"),
            v["status"].alias("status"), F.when(follows, F.concat(s["seen"], record)).otherwise(s["seen"]).alias("seen"),
        ).cast(start)

    return F.aggregate(visits, empty, step, lambda s: s["seen"])


def time_to_find_work(spark: SparkSession, root: str) -> DataFrame:
    """Share of newly unemployed people who are still without work one, two, ... quarters later.

    People are recognised as in ``labour_status_flows``.  Those who are no longer interviewed count as
    long as they were followed (a product-limit estimate).
    """
    people = people_by_quarter(spark, root)
    person = [c for c in people.columns if c not in ("time", "status", "V1028", "alike")]
    visits = F.sort_array(F.collect_list(F.struct("time", "status", "V1028")))  # a person has at most a few interviews
    seen = people.groupBy(*person).agg(visits.alias("visits")).select(F.col("V2007").alias("sex"), F.explode(_follow(F.col("visits"))).alias("s"))
    cells = seen.groupBy("s.ano", "sex", F.col("s.k").alias("quarters")).agg(
        F.count("*").alias("spells"), F.sum("s.w").alias("at_risk"), F.sum(F.when(F.col("s.found"), F.col("s.w")).otherwise(0.0)).alias("found")
    ).withColumn("find_rate", F.try_divide("found", "at_risk"))
    until = F.collect_list(F.struct("quarters", "find_rate")).over(Window.partitionBy("ano", "sex").orderBy("quarters"))
    product = F.aggregate(until, F.lit(1.0), lambda p, q: p * (1 - q["find_rate"]))
    return cells.withColumn("without_work", product)

