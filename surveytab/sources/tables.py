"""Plain Parquet tables under a root folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_file(name: str) -> str:
    """File name of a table inside the root folder."""
    return f"{name}.parquet"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{table_file(name)}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy Parquet scan; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(root, name))


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds Parquet data yet (reading it finds its files)."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """New files of a table as a stream: its folder of part files, or the one file it consists of."""
    table = read_table(spark, root, name)
    reader = spark.readStream.schema(table.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if any(file.endswith(f"/{table_file(name)}") for file in table.inputFiles()):  # one file: watch the folder around it
        return reader.option("pathGlobFilter", table_file(name)).parquet(root.rstrip("/"))
    return reader.parquet(table_path(root, name))
