"""From raw fixed-width releases to a report table in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveytab.functions.recode import occupation_group
from surveytab.operators.dims import state_names
from surveytab.session import new_run_dir
from surveytab.sources.fixed_width import HAS_NO_LAYOUT, IS_SHORT, cut_records, layouts_by_release
from surveytab.sources.tables import read_table

TABLE = "release string, uf string, state string, grp string, n double, share double"


def report_from_raw_releases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Occupation groups per state in every raw release, with unusable records set aside.

    Under ``out``: ``table`` (the result), ``rejected`` (line, release and reason
    of each record without a layout, shorter than its layout, or without a
    weight) and ``counts`` (records read, used and rejected per release).  A
    rerun replaces all three.
    """
    out = out or new_run_dir(spark, "release-report")
    records = read_table(spark, root, "microdata_lines")
    layouts = layouts_by_release(read_table(spark, root, "layout_fields"))
    unusable = F.when(F.expr(HAS_NO_LAYOUT), "no layout").when(F.expr(IS_SHORT), "short record").alias("unusable")
    cut = cut_records(records, layouts, also=[unusable])
    reason = F.coalesce("unusable", F.when(F.col("V1028").isNull(), "no weight")).alias("reason")
    cut.select("line_no", "release", "UF", "V4010", "V1028", reason).write.mode("overwrite").parquet(f"{out}/_checked")
    checked = spark.read.parquet(f"{out}/_checked")

    rejected = checked.where("reason is not null").select("line_no", "release", "reason")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    counts = checked.groupBy("release").agg(
        F.count("*").alias("read"), F.count_if(F.col("reason").isNull()).alias("used"), F.count("reason").alias("rejected")
    )
    counts.write.mode("overwrite").parquet(f"{out}/counts")

    groups = (
        checked.where("reason is null and V4010 is not null")
        .groupBy("release", F.col("UF").alias("uf"), occupation_group(F.col("V4010")).alias("grp")).agg(F.sum("V1028").alias("n"))
        .join(state_names(spark, root), "uf", "left")
    )
    share = F.try_divide("n", F.sum("n").over(Window.partitionBy("release", "uf")))
    groups.select("release", "uf", "state", "grp", "n", share.alias("share")).write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.schema(TABLE).parquet(f"{out}/table")
