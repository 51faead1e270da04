"""Column helpers on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from surveytab.functions.dates import quarter_start_after, quarter_start_date
from surveytab.functions.numeric import if_else, lenient_number, round_half_even, safe_ratio, subtract_if_present
from surveytab.functions.recode import (
    AGE_BREAKS,
    SECTOR_RANGES,
    age_band,
    bins,
    classify_by_range,
    collapse_categories,
    in_set,
    label_codes,
    occupation_group,
    sector_of,
)
from surveytab.operators.tables import order_levels, share_of_total, stacked_offsets, widen


def _values(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sector_defaults_and_written_behaviour(spark):
    codes = ["00000", "01101", "01102", "04000", "12000", "35010", "41000", "42000", "97000", "99000", "ABCDE", None]
    assert _values(spark, codes, sector_of) == [
        "ill_defined", "agriculture", "agriculture", None, "industry", "industry",
        "construction", "construction", "domestic", "other_services", None, None,
    ]
    strict = _values(spark, codes, lambda c: sector_of(c, closed="neither"))
    assert strict[:8] == ["ill_defined", None, "agriculture", None, "industry", "industry", None, "construction"]
    as_text = _values(spark, codes, lambda c: sector_of(c, closed="neither", compare="text"))
    assert as_text[:10] == [
        "ill_defined", None, None, None, "agriculture", None, None, "construction", "domestic", "other_services",
    ]


def test_range_rules_are_ordered(spark):
    assert SECTOR_RANGES[0] == (1101, 3002, "agriculture")
    assert _values(spark, ["5"], lambda c: classify_by_range(c, [(1, 9, "a"), (5, 5, "b")])) == ["a"]


def test_occupation_groups(spark):
    codes = ["0000", "0110", "9111", "X", None]
    assert _values(spark, codes, occupation_group) == ["ill_defined", "armed_forces", "elementary", "number", None]


def test_age_bands_are_right_closed(spark):
    ages = [14, 15, 23, 24, 63, 64, None, 0]
    assert _values(spark, ages, age_band, "v int") == [
        None, "(14,23]", "(14,23]", "(23,33]", "(53,63]", "(63,Inf]", None, None,
    ]
    lowest = _values(spark, [0, 14, 15], lambda c: bins(c, [0, *AGE_BREAKS], include_lowest=True), "v int")
    assert lowest == ["[0,14]", "[0,14]", "(14,23]"]


def test_labels_keep_unknown_codes(spark):
    assert _values(spark, ["1", "2", "9", None], lambda c: label_codes(c, {"1": "man", "2": "woman"})) == [
        "man", "woman", "9", None,
    ]
    merged = _values(spark, ["a", "b", "c", None], lambda c: collapse_categories(c, {"ab": ["a", "b"]}))
    assert merged == ["ab", "ab", "c", None]
    assert _values(spark, ["03", None, "07"], lambda c: in_set(c, ["03"])) == [True, False, False]


def test_numbers_and_ratios(spark):
    assert _values(spark, ["...", "abc", "12", "-", " 7 "], lenient_number) == [None, None, 12.0, None, 7.0]
    df = spark.createDataFrame([(100.0, 40.0), (100.0, None)], "a double, b double")
    assert [r[0] for r in df.select(subtract_if_present(F.col("a"), F.col("b"))).collect()] == [60.0, 100.0]
    df = spark.createDataFrame([(30.0, 10.0), (30.0, None), (0.0, 0.0)], "y double, n double")
    got = [r[0] for r in df.select(safe_ratio(F.col("y"), F.col("y") + F.col("n"))).collect()]
    assert got == [0.75, None, None]
    assert _values(spark, [0.0625], lambda c: round_half_even(c, 3), "v double") == [0.062]
    assert _values(spark, [True, False, None], lambda c: if_else(c, F.lit(1), F.lit(0)), "v boolean") == [1, 0, None]


def test_quarter_dates(spark):
    df = spark.createDataFrame([(2012, 1), (2023, 3), (2024, 4)], "y int, q int")
    got = [r[0] for r in df.select(quarter_start_date(F.col("y"), F.col("q"))).collect()]
    assert got == [dt.date(2012, 1, 1), dt.date(2023, 7, 1), dt.date(2024, 10, 1)]
    after = [r[0] for r in df.select(F.date_format(quarter_start_after(F.col("y"), F.col("q"), 2), "yyyy-MM-dd")).collect()]
    assert after == ["2012-07-01", "2024-01-01", "2025-04-01"]


def test_reader_order_of_names(spark):
    df = spark.createDataFrame([("Paraná",), ("Pará",), ("Paraíba",), ("Pará",), (None,)], "state string")
    got = sorted((r["position"], r["state"]) for r in order_levels(df, "state").collect())
    assert got == [(1, "Pará"), (2, "Paraíba"), (3, "Paraná")]


def test_shares_and_widen_and_stacking(spark):
    cells = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "k string, n double")
    props = {r["k"]: r["prop"] for r in share_of_total(cells, "n").collect()}
    assert props == {"a": 0.25, "b": 0.75}
    long = spark.createDataFrame([("s", "x", 1.0), ("s", "y", 2.0), ("t", "x", 3.0)], "id string, k string, v double")
    wide = {r["id"]: (r["x"], r["y"]) for r in widen(long, ["id"], "k", "v", ["x", "y"], fill=0.0).collect()}
    assert wide == {"s": (1.0, 2.0), "t": (3.0, 0.0)}
    seg = spark.createDataFrame([("p", 1, 1.0), ("p", 2, None), ("p", 3, 2.0)], "p string, o int, v double")
    got = sorted((r["o"], r["start"], r["end"]) for r in stacked_offsets(seg, ["p"], [F.col("o")], "v").collect())
    assert got == [(1, 0.0, 1.0), (2, 1.0, None), (3, 1.0, 3.0)]
    assert not math.isnan(got[2][2])


def test_column_picking_and_mapping(spark):
    from surveytab.operators.tables import columns_matching, map_columns, summarize_columns

    cols = ["UF", "S070021", "S070041", "S07004A1", "S07006", "S07007", "V4010"]
    assert columns_matching(cols, prefixes=["S07002", "S07004", "S07004A"], names=["S07006", "S07007"]) == cols[1:6]
    assert columns_matching(cols, between=("S070041", "S07006"), exclude=["S07004A1"]) == ["S070041", "S07006"]
    df = spark.createDataFrame([("a", " 1", "x"), ("a", "2 ", None)], "k string, u string, v string")
    mapped = map_columns(df, ["u", "v"], F.trim).collect()
    assert [(r["u"], r["v"]) for r in mapped] == [("1", "x"), ("2", None)]
    nums = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, None)], "k string, x double, y double")
    assert summarize_columns(nums, ["k"], ["x", "y"]).collect()[0].asDict() == {"k": "a", "x": 4.0, "y": 2.0}


def test_one_row_per_key_is_the_smallest_whatever_the_order(spark):
    from surveytab.operators.tables import one_row_per

    rows = [("r1", "UF", 5, 2), ("r1", "UF", 1, 2), ("r1", "V2009", 9, 3), ("r2", "UF", 1, 2)]
    for ordered in (rows, list(reversed(rows))):
        df = spark.createDataFrame(ordered, "release string, name string, start int, width int").repartition(3)
        got = sorted(tuple(r) for r in one_row_per(df, ["release", "name"]).collect())
        assert got == [("r1", "UF", 1, 2), ("r1", "V2009", 9, 3), ("r2", "UF", 1, 2)]
