"""How later deliveries revise what was published from earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveytab.plans.common import discouraged
from surveytab.session import new_run_dir
from surveytab.sources.history import UNTIL, read_versions, take_up_files
from surveytab.sources.respondents import read_respondents


def _quarter_start(time: Column) -> Column:
    """First day of the calendar quarter that ``time`` lies in, in UTC whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return F.trunc(day, "quarter")


def revision_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each survey quarter's discouraged-worker rate as the store stood on the first day of every calendar quarter.

    The versions of the history store are summed once per span of days on which they held, so
    rebuilding all past states takes one pass over the rows.  ``revision`` is the change since
    the calendar quarter before.
    """
    df = read_respondents(spark, root)
    out = out or new_run_dir(spark, "history-store")
    take_up_files(spark, df, out)
    end = df.agg(F.add_months(_quarter_start(F.max("published_at")), 3)).first()[0]
    weight = F.col("V1028")
    spans = read_versions(spark, out, df.schema).groupBy(
        F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"),
        F.add_months(_quarter_start(F.col("published_at")), 3).alias("since"),
        F.coalesce(_quarter_start(F.col(UNTIL)), F.lit(end)).alias("to"),
    ).agg(
        F.count("*").alias("rows"),
        F.sum(F.when(discouraged(), weight).otherwise(0.0)).alias("discouraged"),
        F.sum(F.when(F.col("V2009") >= 14, weight).otherwise(0.0)).alias("base"),
    )
    days = F.explode(F.sequence("since", "to", F.expr("interval 3 months"))).alias("as_of")
    states = spans.where(F.col("since") <= F.col("to")).select("ano", "trimestre", days, "rows", "discouraged", "base").groupBy(
        "ano", "trimestre", "as_of"
    ).agg(*[F.sum(c).alias(c) for c in ("rows", "discouraged", "base")])
    rated = states.withColumn("rate", F.try_divide("discouraged", "base"))
    past = Window.partitionBy("ano", "trimestre").orderBy("as_of")
    before = F.when(F.lag("as_of").over(past) == F.add_months("as_of", -3), F.lag("rate").over(past))
    return rated.withColumn("revision", F.col("rate") - before)
