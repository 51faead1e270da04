"""Publishing: the six tabulations of one quarter, or of all, written as result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab import DEFAULT_QUARTER, DEFAULT_YEAR
from surveytab.operators.tables import columns_matching
from surveytab.plans.digital import digital_inclusion, internet_frequency
from surveytab.plans.employment import formal_contract_rate, occupation_mix, sector_mix
from surveytab.plans.job_search import job_search_methods
from surveytab.session import new_run_dir
from surveytab.sources.respondents import PERIOD, distinct_rows, in_period, read_respondents
from surveytab.sources.sinks import write_result, write_results
from surveytab.sources.store import touched_quarters

REPORT_TABLES = {
    "digital_inclusion": digital_inclusion,
    "internet_frequency": internet_frequency,
    "occupation_mix": occupation_mix,
    "sector_mix": sector_mix,
    "job_search_methods": job_search_methods,
    "formal_contract_rate": formal_contract_rate,
}
TABULATED_COLUMNS = [*PERIOD, "UF", "V1028", "VI5002A", "V4010", "V4013", "V4029", "V4072A"]
INTERNET_ITEMS = ["S07"]  # prefix of the internet and digital-inclusion items


def _staged_rows(delivered: DataFrame, path: str) -> DataFrame:
    """Distinct person rows, written to ``path`` with only the columns that the tabulations read."""
    read = columns_matching(delivered.columns, prefixes=INTERNET_ITEMS, names=TABULATED_COLUMNS)
    rows = distinct_rows(delivered, read)
    rows.write.mode("overwrite").parquet(path)
    return delivered.sparkSession.read.schema(rows.schema).parquet(path)


def publish_report_tables(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, quarter: int = DEFAULT_QUARTER, out: str | None = None
) -> DataFrame:
    """Write each tabulation of the quarter as Parquet and as CSV with a header.

    The quarter's distinct person rows are written once under ``out``, with only
    the columns that the six tabulations read, so the raw table is scanned and
    de-duplicated once.  Output lives under
    ``out/<table>/{parquet,csv}/Ano=<year>/Trimestre=<quarter>``; a rerun replaces
    that quarter's folders and leaves other quarters alone.  Returns one row per
    table with the number of rows written, read back from the written Parquet;
    it is 0 for a table whose questions were not asked in the quarter.
    """
    out = out or new_run_dir(spark, "reports")
    rows = _staged_rows(in_period(read_respondents(spark, root), year, quarter), f"{out}/_quarter_rows")
    counts = None
    for name, build in REPORT_TABLES.items():
        written = write_result(build(spark, root, year, quarter, rows, distinct=True), f"{out}/{name}", year, quarter)
        n = written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = n if counts is None else counts.unionByName(n)
    return counts


def publish_report_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each tabulation for every quarter delivered.

    Each table is computed for all quarters in one aggregation.  The folders are those of
    :func:`publish_report_tables`, and a rerun replaces every quarter delivered.  Returns one row
    per quarter and table with the number of rows written, 0 where its questions were not asked.
    """
    out = out or new_run_dir(spark, "report-archive")
    rows = _staged_rows(read_respondents(spark, root), f"{out}/_person_rows")
    quarters = touched_quarters(rows)
    counts = None
    for name, build in REPORT_TABLES.items():
        written = write_results(build(spark, root, None, None, rows, distinct=True, by=PERIOD), f"{out}/{name}", quarters)
        n = written.groupBy(*PERIOD).agg(F.count("*").alias("rows")).withColumn("table", F.lit(name))
        counts = n if counts is None else counts.unionByName(n)
    tables = F.explode(F.array(*map(F.lit, REPORT_TABLES))).alias("table")
    expected = spark.createDataFrame(quarters, "Ano int, Trimestre int").select(*PERIOD, tables)
    return expected.join(counts, [*PERIOD, "table"], "left").select(
        F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), "table", F.coalesce("rows", F.lit(0)).alias("rows")
    )
