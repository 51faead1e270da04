"""Readers and writers: fixed-width records, published series, the person store, result tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from surveytab.plans.publish import REPORT_TABLES, publish_report_archive, publish_report_tables
from surveytab.sources.fixed_width import (
    PARSED_FIELDS,
    cut_records,
    layouts_by_release,
    parse_microdata_release,
    read_parsed,
    short_records,
)
from surveytab.sources.report import parse_series_lines, read_report_files, series_figure
from surveytab.sources.sinks import write_result
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

NUMERIC = {name: kind for name, kind in PARSED_FIELDS if kind != "string"}


def cut_by_hand(record: bytes, layout: dict) -> dict:
    """Plain-Python cut of one record, used as the expected value."""
    if record.endswith(b"\r"):
        record = record[:-1]
    out = {}
    for name, kind in PARSED_FIELDS:
        if name not in layout:
            out[name] = None
            continue
        start, width = layout[name]
        text = record[start - 1 : start - 1 + width].decode("latin-1").strip(" ")
        if text == "":
            out[name] = None
        elif kind == "string":
            out[name] = text
        else:
            try:
                out[name] = float(text) if kind == "double" else int(text)
            except ValueError:
                out[name] = None
    return out


def _layout_rows(spark, df):
    layouts = {}
    for r in df.dropDuplicates(["release", "name"]).collect():
        layouts.setdefault(r["release"], {})[r["name"]] = (r["start"], r["width"])
    return layouts


def test_cut_matches_plain_python_on_odd_records(spark):
    layout = spark.createDataFrame(
        [("R1", "UF", 1, 2, True), ("R1", "MUN_NOME", 3, 4, True), ("R1", "V2009", 7, 4, False),
         ("R1", "V1028", 11, 4, False)],
        "release string, name string, start int, width int, is_text boolean",
    )
    # Made-up records: accents in Latin-1, a trailing carriage return, a starred weight,
    # a blank field, a record cut short and an empty one.
    records = [
        (1, "R1", "35São 0042 1.5".encode("latin-1")),
        (2, "R1", "11Pará   7****\r".encode("latin-1")),
        (3, "R1", b"12     "),
        (4, "R1", b"13ab"),
        (5, "R1", b""),
        (6, "R9", b"99xyz"),
    ]
    df = spark.createDataFrame(records, "line_no long, release string, record binary")
    layouts = layouts_by_release(layout)
    got = {r["line_no"]: r.asDict() for r in cut_records(df, layouts).collect()}
    spec = _layout_rows(spark, layout)
    for line_no, release, record in records:
        expected = cut_by_hand(record, spec.get(release, {}))
        assert {k: got[line_no][k] for k in expected} == expected, line_no
    assert got[1]["UF"] == "35" and got[1]["MUN_NOME"] == "São" and got[1]["V2009"] == 42
    assert got[2]["V1028"] is None and got[2]["MUN_NOME"] == "Pará"
    short = {r["line_no"]: r["length"] for r in short_records(df, layouts).collect()}
    assert short == {3: 7, 4: 4, 5: 0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_release_matches_plain_python_on_whole_table(spark, folder):
    root = os.path.join(data_dir(), folder)
    out = tempfile.mkdtemp(prefix="parse-")
    parsed = {r["line_no"]: r.asDict() for r in parse_microdata_release(spark, root, out).collect()}
    lines = pq.read_table(os.path.join(root, "microdata_lines.parquet")).to_pylist()
    layout = pq.read_table(os.path.join(root, "layout_fields.parquet")).to_pylist()
    spec = {}
    for f in layout:
        spec.setdefault(f["release"], {})[f["name"]] = (f["start"], f["width"])
    assert len(parsed) == len(lines)
    for line in lines:
        expected = cut_by_hand(line["record"], spec[line["release"]])
        row = parsed[line["line_no"]]
        assert {k: row[k] for k in expected} == expected
    parse_microdata_release(spark, root, out)
    assert read_parsed(spark, out).count() == len(lines)
    quarantine = read_parsed(spark, out, "quarantine").collect()
    widths = {rel: max(s + w - 1 for s, w in fields.values()) for rel, fields in spec.items()}
    expected_short = {
        l["line_no"] for l in lines if len(l["record"].removesuffix(b"\r")) < widths[l["release"]]
    }
    assert {r["line_no"] for r in quarantine} == expected_short


def test_report_files_round_trip(spark, root):
    folder = tempfile.mkdtemp(prefix="series-")
    lines = spark.read.parquet(os.path.join(root, "report_lines.parquet")).collect()
    by_source = {}
    for r in lines:
        by_source.setdefault(r["source"], []).append((r["line_no"], r["text"]))
    for source, rows in by_source.items():
        with open(os.path.join(folder, source), "w", encoding="utf-8") as fh:
            fh.write("\n".join(text for _, text in sorted(rows)))
    from_files = parse_series_lines(read_report_files(spark, folder))
    from_table = parse_series_lines(spark.read.parquet(os.path.join(root, "report_lines.parquet")))
    assert sorted(from_files.collect()) == sorted(from_table.collect())
    assert from_table.count() == 47 * len(by_source)


def _same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_publish_replaces_the_quarter(spark, root):
    out = tempfile.mkdtemp(prefix="publish-")
    first = {r["table"]: r["rows"] for r in publish_report_tables(spark, root, out=out).collect()}
    second = {r["table"]: r["rows"] for r in publish_report_tables(spark, root, out=out).collect()}
    assert first == second and len(first) == 6
    csv = spark.read.option("header", True).csv(f"{out}/occupation_mix/csv")
    assert csv.count() == first["occupation_mix"]
    for name in ("digital_inclusion", "job_search_methods"):
        assert first[name] == REPORT_TABLES[name](spark, root).count()


def test_publish_a_quarter_whose_internet_items_were_not_asked(spark, root):
    out = tempfile.mkdtemp(prefix="publish-q3-")
    rows = {r["table"]: r["rows"] for r in publish_report_tables(spark, root, 2022, 3, out).collect()}
    assert rows["internet_frequency"] == 0 and rows["occupation_mix"] > 0
    for name, build in REPORT_TABLES.items():
        assert rows[name] == build(spark, root, 2022, 3).count()
    staged = spark.read.parquet(f"{out}/_quarter_rows")
    assert "V1028_reps" not in staged.columns


def test_the_archive_holds_what_each_quarter_gives_alone(spark, root):
    """A rerun after the internet answers of 2022 were taken out (an alteration made up for this test) empties them."""
    work, out = tempfile.mkdtemp(prefix="archive-"), tempfile.mkdtemp(prefix="archive-out-")
    for name in ("municipalities", "search_codebook"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{work}/{name}.parquet")
    raw = spark.read.parquet(f"{root}/respondents.parquet").where("Ano = 2022 and Trimestre > 2")
    raw.write.parquet(f"{work}/respondents.parquet")
    first = {(r["trimestre"], r["table"]): r["rows"] for r in publish_report_archive(spark, work, out).collect()}
    assert len(first) == 12 and first[3, "internet_frequency"] == 0 and first[4, "internet_frequency"] > 0
    for name, build in REPORT_TABLES.items():
        table = spark.read.parquet(f"{out}/{name}/parquet")
        for quarter in (3, 4):
            alone = build(spark, work, 2022, quarter)
            assert_same_rows(rows_of_spark(table.where(F.col("Trimestre") == quarter).select(*alone.columns)), rows_of_spark(alone))
        assert spark.read.option("header", True).csv(f"{out}/{name}/csv").count() == first[3, name] + first[4, name]
    no_answer = F.lit(None).cast("string")
    raw.withColumn("S07001A", no_answer).write.mode("overwrite").parquet(f"{work}/respondents.parquet")
    again = {(r["trimestre"], r["table"]): r["rows"] for r in publish_report_archive(spark, work, out).collect()}
    assert again == first | {(4, "internet_frequency"): 0}


def test_an_empty_result_replaces_the_rows_of_its_quarter_only(spark):
    out, df = tempfile.mkdtemp(prefix="empty-"), spark.createDataFrame([("a", 1.5, bytearray(b"x"))], "k string, v double, b binary")
    for quarter in (1, 2):
        assert write_result(df, out, 2022, quarter).count() == 1
    assert write_result(df.where("false"), out, 2022, 2).count() == 0
    assert {(r["k"], r["Trimestre"]) for r in spark.read.parquet(f"{out}/parquet").collect()} == {("a", 1)}
    csv = spark.read.option("header", True).csv(f"{out}/csv").collect()
    assert [(r["k"], r["b"], r["Trimestre"]) for r in csv] == [("a", "78", 1)]


def test_a_repaired_record_leaves_the_quarantine(spark):
    """Made-up releases: one record of R1 is short at first and complete in the second delivery."""
    work = tempfile.mkdtemp(prefix="repair-")
    layout = [(r, "UF", 1, 2, True) for r in ("R1", "R2")] + [(r, "V2009", 3, 3, False) for r in ("R1", "R2")]
    spark.createDataFrame(layout, "release string, name string, start int, width int, is_text boolean").write.parquet(f"{work}/layout_fields.parquet")
    for record, short in ((b"35", {1, 3}), (b"35042", {3})):
        lines = [(1, "R1", record), (2, "R1", b"11007"), (3, "R2", b"1")]
        df = spark.createDataFrame(lines, "line_no long, release string, record binary")
        df.write.mode("overwrite").parquet(f"{work}/microdata_lines.parquet")
        assert parse_microdata_release(spark, work, f"{work}/out").count() == 3
        assert {r["line_no"] for r in read_parsed(spark, f"{work}/out", "quarantine").collect()} == short


def test_a_dash_in_a_series_is_zero(spark):
    df = spark.createDataFrame([("-",), (" - ",), ("...",), ("12",), (None,)], "figure string")
    assert [r[0] for r in df.select(series_figure(F.col("figure"))).collect()] == [0.0, 0.0, None, 12.0, None]


def test_a_longer_series_keeps_its_last_quarter(spark):
    """48 made-up quarters end at the first blank line; a fixed number of lines cuts the last one."""
    data = [f"Brasil;{1 + i % 4}º trimestre {2012 + i // 4};{i};1;1;1;1" for i in range(48)]
    lines = ["title", "region", "variable", "header", *data, "", "Note;1", ""]
    df = spark.createDataFrame([("a.csv", i, t) for i, t in enumerate(lines, 1)], "source string, line_no int, text string")
    assert parse_series_lines(df).count() == 47
    whole = parse_series_lines(df, data_lines=None)
    assert [r["populacao"] for r in whole.orderBy("line_no").collect()] == [str(i) for i in range(48)]
    assert parse_series_lines(df.where("text <> ''"), data_lines=None).count() == 49
