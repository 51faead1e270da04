"""Each query that has reference SQL beside its code gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

import surveytab.plans as plans_pkg
from surveytab.plans import design_checks, digital, discouraged, employment, interviews, job_search, labour, panel, places, population, publish, revisions
from surveytab.sources import fixed_width, history, report, respondents, shapes
from surveytab.streaming import ingest, parse
from tests.compare import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

PACKAGE = Path(plans_pkg.__file__).parent.parent
SQL_DIRS = [PACKAGE / "plans" / "sql", PACKAGE / "sources" / "sql", PACKAGE / "streaming" / "sql"]
MODULES = [
    design_checks, digital, discouraged, employment, interviews, job_search, labour, panel, places, population, publish, revisions,
    fixed_width, history, report, respondents, shapes, ingest, parse,
]
SQL_FILES = sorted((p for d in SQL_DIRS for p in d.glob("*.sql")), key=lambda p: p.stem)


def _function(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def con(root):
    return duckdb_over(root)


@pytest.fixture(scope="module")
def odd_con(odd_root):
    return duckdb_over(odd_root)


def test_copies_of_one_row_making_a_third_of_the_table_count_once(spark, root, tmp_path):
    """One employed person's row repeated until its copies are a third of all rows (an alteration made
    up for this test) counts once, as in the SQL."""
    import duckdb
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{root}/respondents.parquet")
    one = raw.where((F.col("Ano") == 2022) & (F.col("Trimestre") == 4) & F.col("V4010").isNotNull()).limit(1)
    n = raw.count() // 2
    copies = one.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_copy")).drop("_copy")
    path = str(tmp_path / "respondents.parquet")
    raw.unionByName(copies).write.parquet(path)
    df = employment.occupation_mix(spark, root, respondents=spark.read.parquet(path))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW respondents AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE VIEW municipalities AS SELECT * FROM read_parquet('{root}/municipalities.parquet')")
    columns, expected = rows_of_duckdb(con, (SQL_DIRS[0] / "occupation_mix.sql").read_text())
    assert df.columns == columns
    assert_same_rows(rows_of_spark(df), expected)
