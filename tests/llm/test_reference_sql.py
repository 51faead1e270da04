"""Queries whose result SQL can state give the same rows as DuckDB, on clean and on odd tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

from surveytab.llm import queries

SQL_FILES = sorted((Path(queries.__file__).parent / "sql").glob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_matches_reference_sql(spark, root, odd_root, sql_file):
    for folder in (root, odd_root):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        expected = con.sql(sql_file.read_text())
        got = getattr(queries, sql_file.stem)(spark, folder)
        assert got.columns == expected.columns
        assert Counter(tuple(r) for r in got.collect()) == Counter(expected.fetchall())
