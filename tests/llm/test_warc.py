"""Archives are read back as they were written. The pages are made up for the test."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from surveytab.llm import warc
from tests.llm.rows import prose

PAGES = "page_id long, url string, html string"


def read_back(archive, urls):
    return warc.read_records(archive, warc.find_captures(archive, urls)).collect()


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    pages = [(i, f"https://www.s{i % 9}.example.org/a?{i % 50}", prose(30, i % 60) + "\r\n\r\nWARC/1.1\r\n") for i in range(200)]
    pages += [(900, None, None), (901, "http://[bad", ""), (None, "x y\nz", "é\x00"), (None, "http://é.example/ü", "é\x00"), (902, "http://a.example", "é\x00")]
    pages += [(903, "http://long.example", "long " * 300_000), (904, "http://a.example/", None), (904, "http://a.example/", None)]
    df = spark.createDataFrame(pages, PAGES)
    archive = warc.write_archive(df.withColumn("digest", F.lit("clash")))
    assert archive.directory.count() > 10
    rows = read_back(archive, df)
    largest, expected = {}, []
    for page_id, _, html in pages:
        data = (html or "").encode()
        largest[data] = max(largest.get(data, -1), -1 if page_id is None else page_id)
    for page_id, _, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = page_id == largest[data]
        expected.append((page_id, len(data), digest, "response" if first else "revisit", None if first else largest[data], data if first else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) or (b"" if r.record_type == "response" else None)) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_lookup_of_some_urls(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    df = spark.createDataFrame([(i, f"http://h{i % 20}.example/{i % 40}", str(i)) for i in range(120)], PAGES)
    archive = warc.write_archive(df)
    wanted = spark.createDataFrame([("http://h3.example/3",), ("http://www.h3.example/3",), ("http://none.example",)], "url string")
    assert sorted(r.page_id for r in read_back(archive, wanted)) == [3, 43, 83]
    assert warc.find_captures(archive, wanted.where("false")).count() == 0


def test_damaged_payload_is_an_error():
    record = warc._record(1, "u", b"text", hashlib.sha1(b"other").digest(), None, False, "1970-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc._row(warc.parse_record(record))


def test_keys_sort_by_reversed_host():
    assert warc.url_key("https://www.b.example.org:8080/x?y=1#z") == "org,example,b)/x?y=1"
    assert warc.url_key("http://b.example.org") == "org,example,b)/"


def test_empty_table(spark):
    df = spark.createDataFrame([], PAGES)
    assert read_back(warc.write_archive(df), df) == []


def test_tasks_follow_the_bytes_of_the_archive(spark, monkeypatch):
    monkeypatch.setattr(warc, "SPAN", 1 << 12)
    monkeypatch.setattr(warc, "BLOCK_LINES", 10)
    monkeypatch.setattr(warc, "TASK_BLOCKS", 2)
    df = spark.createDataFrame([(i, f"http://a.example/{i}", prose(60, i)) for i in range(300)], PAGES)
    archive = warc.write_archive(df)
    captures = warc.find_captures(archive, df)
    assert captures.select(F.spark_partition_id()).distinct().count() > 5
    records = warc.read_records(archive, captures)
    assert records.select(F.spark_partition_id()).distinct().count() > 10
    assert records.count() == 300
