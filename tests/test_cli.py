"""The command-line runner writes what the analysis returns."""

from __future__ import annotations

import tempfile

import pytest

from surveytab.__main__ import main, run
from surveytab.plans.employment import occupation_mix
from tests.compare import assert_same_rows, rows_of_spark


def test_one_quarter_analysis_is_written_for_its_quarter(spark, small_root):
    out = tempfile.mkdtemp(prefix="cli-quarter-")
    path = run(spark, "occupation_mix", small_root, out, year=2022, quarter=4)
    written = spark.read.parquet(path)
    assert {(r["Ano"], r["Trimestre"]) for r in written.select("Ano", "Trimestre").distinct().collect()} == {(2022, 4)}
    expected = occupation_mix(spark, small_root, 2022, 4)
    assert_same_rows(rows_of_spark(written.select(*expected.columns)), rows_of_spark(expected))


def test_unknown_name_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_analysis", "in", "out"])
