"""Result-table writers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveytab.sources.respondents import PERIOD

#: Tables without rows that are written at the same time.
WRITES_AT_ONCE = 16


def write_result(df: DataFrame, path: str, year: int, quarter: int) -> DataFrame:
    """Write a result table of one quarter as Parquet and as CSV with a header.

    The files go to ``path/{parquet,csv}/Ano=<year>/Trimestre=<quarter>`` and replace
    what is there, also when the result has no rows; other quarters are left
    alone.  Binary columns are written to CSV as hex text.  Returns the rows
    read back from the Parquet files.
    """
    folder = f"Ano={year}/Trimestre={quarter}"
    df.write.mode("overwrite").parquet(f"{path}/parquet/{folder}")
    written = df.sparkSession.read.schema(df.schema).parquet(f"{path}/parquet/{folder}")
    text = written.select(*[F.hex(c).alias(c) if t == "binary" else F.col(c) for c, t in written.dtypes])
    text.write.mode("overwrite").option("header", True).csv(f"{path}/csv/{folder}")
    return written


def write_results(df: DataFrame, path: str, quarters: list[tuple[int, int]]) -> DataFrame:
    """Write a result table that covers many ``quarters``, laid out as :func:`write_result` does.

    The columns ``Ano`` and ``Trimestre`` of ``df`` become folders.  Quarters with rows are
    written at once; each of the others gets a table without rows, which replaces what was there.
    Returns the rows read back from the Parquet files, other quarters included.
    """
    df.write.mode("overwrite").parquet(f"{path}/_all")
    results = df.sparkSession.read.schema(df.schema).parquet(f"{path}/_all")
    options = {"partitionOverwriteMode": "dynamic", "header": True}
    for kind in ("parquet", "csv"):
        writer = results.repartition(*PERIOD).write.mode("overwrite").options(**options)
        writer.partitionBy(*PERIOD).format(kind).save(f"{path}/{kind}")
    filled = {tuple(row) for row in results.select(*PERIOD).distinct().collect()}
    none = results.drop(*PERIOD).where(F.lit(False))
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:  # each takes no work but some waiting
        list(pool.map(lambda quarter: write_result(none, path, *quarter), set(quarters) - filled))
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/parquet")
