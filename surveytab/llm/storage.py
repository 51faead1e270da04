"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from surveytab.session import new_run_dir


def stored(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared folder and read it back.

    Filters on the columns ``by`` then read only the folders of matching rows.

    This cuts the lineage, survives lost executors, and tells Spark the table's size, so later
    joins are broadcast only when Spark's own size check allows it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
