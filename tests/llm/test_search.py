import math
import re
from collections import Counter

from pyspark.sql import functions as F

from surveytab.llm import search as module
from surveytab.llm.search import search
from tests.llm.rows import ODD, documents, prose


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(items, docs, top=10):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counted)
    length = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * sum(c.values()) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            scores += [(-score, doc_id or 0)] if score > 0 else []
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def check(spark, items, docs):
    got = search(spark.createDataFrame(items, "item_id long, text string"), documents(spark, docs))
    assert sorted(tuple(r) for r in got.collect()) == plain_search(items, docs)


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARE_DOCUMENTS", 60)
    monkeypatch.setattr(module, "BUNDLE_ITEMS", 7)
    docs = [(i, prose(1 + i % 70, i % 300)) for i in range(400)] + ODD
    items = [(i, prose(12, i * 9)) for i in range(25)] + [(100, None), (101, ""), (102, "one ONE, one"), (103, "É\U0001f600 zz9")]
    check(spark, items, docs)


def test_one_text_in_a_third_of_the_rows(spark):
    check(spark, [(1, "the same word"), (2, prose(5, 3))], [(i, "The same, the same" if i % 3 == 0 else prose(6, i)) for i in range(300)])


def test_empty_tables_and_other_columns(spark):
    check(spark, [], [(1, "a")])
    check(spark, [(1, "a")], [])
    more = documents(spark, [(1, "a b"), (2, "c")]).withColumns({"row": F.lit("x"), "term": F.lit(1), "share": F.lit(None), "length": F.lit(2)})
    items = spark.createDataFrame([(1, "a")], "item_id long, text string").withColumns({"item": F.lit("x"), "key": F.lit(1)})
    assert [r.doc_id for r in search(items, more).collect()] == [1]
