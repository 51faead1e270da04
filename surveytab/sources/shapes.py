"""State boundary shapes, held as opaque WKB bytes and joined by folded name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions.text import fold_name
from surveytab.sources.tables import read_table


def load_state_shapes(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Shapes of one boundary year: ``(name, geom)`` with names title-cased and accent-free."""
    shapes = read_table(spark, root, "state_shapes").where(F.col("year") == F.lit(year))
    return shapes.select(fold_name(F.col("name_state")).alias("name"), "geom")
