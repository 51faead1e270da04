"""Streaming jobs equal their batch versions whatever the batching, and survive a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from surveytab.sources.fixed_width import (
    cut_records, layouts_by_release, parse_microdata_release, read_parsed, short_records,
)
from surveytab.sources.tables import stream_table
from surveytab.streaming import ingest
from surveytab.streaming.ingest import (
    ingest_batch, read_tallies, start_ingest, stream_release_ingest, stream_state_tallies,
)
from surveytab.streaming.parse import start_parse, stream_parse_records


def _deliveries(df, folder: str, key, cuts) -> list:
    """Split ``df`` into delivery files by ``key`` at ``cuts``; returns the parts in arrival order."""
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (key >= F.lit(lo))
        if hi is not None:
            cond = cond & (key < F.lit(hi))
        parts.append(df.where(cond))
    return parts


def _deliver(part, folder: str, table: str) -> None:
    """Add one part file to a table stored as a folder."""
    part.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _assert_same_tallies(got, want) -> None:
    g = {(r.ano, r.trimestre, r.uf): (r.rows, r.n) for r in got.collect()}
    w = {(r.ano, r.trimestre, r.uf): (r.rows, r.n) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][0] == w[k][0] and abs(g[k][1] - w[k][1]) <= 1e-6 * abs(w[k][1])


@pytest.fixture(scope="module")
def respondents(spark, root):
    return spark.read.parquet(os.path.join(root, "respondents.parquet"))


def test_stream_parse_equals_batch_parse_after_restart(spark, root):
    work = tempfile.mkdtemp(prefix="parse-stream-")
    lines = spark.read.parquet(os.path.join(root, "microdata_lines.parquet"))
    layouts = layouts_by_release(spark.read.parquet(os.path.join(root, "layout_fields.parquet")))
    parts = _deliveries(lines, work, F.col("line_no"), [100, 250, 400])
    out = f"{work}/out"
    for part in parts[:2]:
        _deliver(part, work, "microdata_lines")
    for q in start_parse(spark, stream_table(spark, work, "microdata_lines", max_files=1), layouts, out):
        q.awaitTermination()
    for part in parts[2:]:
        _deliver(part, work, "microdata_lines")
    for q in start_parse(spark, stream_table(spark, work, "microdata_lines", max_files=1), layouts, out):
        q.awaitTermination()
    streamed = read_parsed(spark, out)
    batch = cut_records(lines, layouts)
    short = short_records(lines, layouts)
    quarantine = read_parsed(spark, out, "quarantine").select(*short.columns)
    assert quarantine.count() == short.count() > 0 and quarantine.exceptAll(short).count() == 0
    assert streamed.count() == lines.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_jobs_stream_a_table_stored_as_a_folder_and_take_up_new_files(spark, root, respondents):
    work = tempfile.mkdtemp(prefix="folder-")
    lines = spark.read.parquet(os.path.join(root, "microdata_lines.parquet"))
    spark.read.parquet(os.path.join(root, "layout_fields.parquet")).write.parquet(f"{work}/layout_fields.parquet")
    early = F.col("published_at") < "2022-01-01"
    for rows, records in ((respondents.where(early), lines.where("line_no < 200")), (respondents.where(~early), lines.where("line_no >= 200"))):
        _deliver(rows, work, "respondents")
        _deliver(records, work, "microdata_lines")
        expected = spark.read.parquet(f"{work}/respondents.parquet").distinct()
        stored = stream_release_ingest(spark, work, f"{work}/ingest")
        assert stored.count() == expected.count() and stored.exceptAll(expected).count() == 0
        want = expected.groupBy(F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), F.col("UF").alias("uf"))
        _assert_same_tallies(stream_state_tallies(spark, work, f"{work}/tally"), want.agg(F.count("*").alias("rows"), F.sum("V1028").alias("n")))
        batch = parse_microdata_release(spark, work, f"{work}/batch")
        parsed = stream_parse_records(spark, work, f"{work}/parse")
        assert parsed.count() == batch.count() and parsed.exceptAll(batch).count() == 0


def test_tallies_are_one_row_per_key_after_many_batches_with_pauses_and_replays(spark, respondents):
    """Batches whose numbers leave gaps, each tried twice, in a table that holds no more than two states."""
    work = tempfile.mkdtemp(prefix="tally-")
    parts = [respondents.where(F.col("V2003") % 4 == i) for i in range(4)]
    for batch_id, part in zip((0, 2, 4, 5), parts):
        for _ in range(2):
            ingest_batch(spark, part, batch_id, f"{work}/rows", f"{work}/tallies")
    got = read_tallies(spark, f"{work}/tallies")
    assert got.count() == got.select("ano", "trimestre", "uf").distinct().count()
    assert sorted(name for name in os.listdir(f"{work}/tallies")) == ["side=0", "side=1"]
    want = respondents.distinct().groupBy(F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), F.col("UF").alias("uf"))
    _assert_same_tallies(got, want.agg(F.count("*").alias("rows"), F.sum("V1028").alias("n")))


def test_a_micro_batch_is_not_held_in_memory(spark, root, monkeypatch):
    work, cached = tempfile.mkdtemp(prefix="uncached-"), []
    monkeypatch.setattr(ingest, "ingest_batch", lambda spark, batch, *rest: cached.append(batch.is_cached))
    start_ingest(spark, stream_table(spark, root, "respondents"), f"{work}/rows", f"{work}/checkpoint").awaitTermination()
    assert cached == [False]
