import re

import pytest
from pyspark.sql import functions as F

from surveytab.llm import exact_dedup
from surveytab.llm.exact_dedup import exact_duplicates
from tests.llm.rows import ODD, documents, prose


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def check(spark, rows):
    got = exact_duplicates(documents(spark, rows)).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id is None, doc_id))
    assert len(got) == len(rows)
    best = {key: min(group, key=lambda g: (g[0], g[1], g[2] or 0)) for key, group in groups.items()}
    expected = sorted(((i, best[plain(t)][2], len(groups[plain(t)])) for i, t in rows), key=str)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in got), key=str) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) == len({bytes(r.digest) for r in got})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_equals_grouping_in_python(spark):
    texts = [(i, prose(5, i % 40)) for i in range(200)]
    check(spark, texts + ODD)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "CELLS_PER_TEXT", 0)
    check(spark, [(i, prose(5, i % 40)) for i in range(200)] + ODD)


def test_slices_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_CELLS", 1000)
    check(spark, [(i, prose(5, i % 40)) for i in range(200)] + ODD)


@pytest.mark.parametrize("texts", [1000, 300_000])
def test_few_texts_without_copies_are_shuffled_at_any_size(spark, texts):
    keys = spark.range(texts).select(F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("digest"))
    again = keys.limit(100)
    marked = exact_dedup.maybe_repeated(keys.union(again), texts * exact_dedup.CELLS_PER_TEXT)
    assert 200 <= marked.where("maybe").count() <= 200 + texts / 100


def test_one_text_in_a_third_of_the_rows(spark):
    check(spark, [(i, "the same" if i % 3 == 0 else prose(4, i)) for i in range(600)])


def test_empty_table_and_other_columns(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
    more = documents(spark, ODD).withColumns({"digest": F.lit(1), "row": F.lit("x"), "chars": F.lit(None)})
    assert exact_duplicates(more).count() == len(ODD)
