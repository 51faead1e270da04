"""Places named in raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.operators.names import closest_names, plain_name
from surveytab.sources.fixed_width import cut_records, layouts_by_release
from surveytab.sources.tables import read_table

#: Characters of a municipality's name that a raw record has room for.
NAME_WIDTH = 30


def match_municipality_names(spark: SparkSession, root: str, edits: int = 2) -> DataFrame:
    """Municipality codes behind the names written in raw records, with up to two wrong letters."""
    layouts = layouts_by_release(read_table(spark, root, "layout_fields"))
    records = cut_records(read_table(spark, root, "microdata_lines"), layouts).where("UF is not null and MUN_NOME is not null")
    names = records.groupBy(F.col("UF").alias("uf"), plain_name(F.col("MUN_NOME")).alias("name")).agg(F.count("*").alias("records"))
    written = F.rtrim(F.left(plain_name(F.col("Nome_Municipio")), F.lit(NAME_WIDTH)))
    places = read_table(spark, root, "municipalities").select(F.col("UF").alias("uf"), written.alias("other"), F.col("Cod_Municipio").alias("cod_municipio"))
    return closest_names(names, places, ["uf"], edits).select("uf", "name", "cod_municipio", "distance", "records")
