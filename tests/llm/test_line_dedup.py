from collections import defaultdict

from pyspark.sql import functions as F

from surveytab.llm.line_dedup import drop_boilerplate
from tests.llm.rows import DOCUMENTS, ODD, documents, prose


def by_hand(rows, ratio, least):
    pages, seen = defaultdict(set), defaultdict(set)
    for _, text, _, host, _ in rows:
        if text is not None:
            pages[host].add(text)
            for line in text.split("\n"):
                seen[host, line.strip(" ")].add(text)
    drop = {k for k, texts in seen.items() if k[1] and len(texts) >= least and len(texts) > ratio * len(pages[k[0]])}
    return [(i, t if t is None else "\n".join(x for x in t.split("\n") if (h, x.strip(" ")) not in drop)) for i, t, _, h, _ in rows]


def test_equals_counting_in_python(spark):
    rows = []
    for i in range(600):
        host = [None, "small", "large", "large", "large"][i % 5]
        lines = [prose(6, i), prose(7, i % 50), "", prose(5, i + 9000)]
        lines += ["Share this page "] * (i % 4 == 0) + ["All rights reserved"] * (host == "large" and i % 3 == 0)
        rows.append((i, "\n".join(lines), "en", host, 0))
    rows += [(1000 + n, text, "en", "small", 0) for n, (_, text) in enumerate(ODD)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for ratio, least in ((0.1, 10), (0.01, 5), (0.3, 2)):
        got = drop_boilerplate(docs.withColumn("lines", F.lit(0)), F.col("source"), ratio, least)
        assert got.columns == [*docs.columns, "lines"]
        assert sorted((r.doc_id, r.text) for r in got.select("doc_id", "text").collect() if r.text is not None) == sorted(
            (i, t) for i, t in by_hand(rows, ratio, least) if t is not None
        )
        assert got.count() == len(rows)


def test_copies_of_a_page_do_not_make_its_lines_boilerplate(spark):
    texts = [(i, "One line\nanother line" if i % 3 == 0 else prose(9, i)) for i in range(90)]
    got = drop_boilerplate(documents(spark, texts), F.col("source"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == texts


def test_lines_of_a_few_hundredths_of_a_large_site_go(spark):
    pages = [[prose(9, i)] + ["Read our terms"] * (i % 50 == 0) + ["Send us a letter"] * (i % 20 == 1) for i in range(1000)]
    got = drop_boilerplate(documents(spark, [(i, "\n".join(lines)) for i, lines in enumerate(pages)]), F.col("source"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(i, lines[0]) for i, lines in enumerate(pages)]


def test_empty_table(spark):
    assert drop_boilerplate(documents(spark, []), F.col("source")).count() == 0
