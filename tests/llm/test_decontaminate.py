"""Benchmark passages are found in documents, changed or not. All texts are made up."""

import random

from pyspark.sql import functions as F

from surveytab.llm import decontaminate
from tests.llm.rows import ODD, documents, prose, words

ITEMS = "item_id long, text string"


def reworded(text, share, seed):
    dice = random.Random(seed)
    return " ".join(w if dice.random() > share else "changed" for w in text.split())


def lcs(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_common_words_equals_the_table_method():
    dice = random.Random(0)
    for _ in range(200):
        a, b = ([dice.choice("abcd") for _ in range(dice.randint(0, 12))] for _ in range(2))
        assert decontaminate.common_words(a, b) == lcs(a, b)


def found(docs, items):
    leaks = decontaminate.leak_finder(items, docs)
    return sorted((r.doc_id, r.leak.item_id) for r in docs.select("doc_id", F.explode(leaks(F.col("text"))).alias("leak")).collect())


def test_planted_passages_and_nothing_else(spark, monkeypatch):
    items = [(i, prose(14 + i, 5000 + i)) for i in range(40)] + [(98, None), (99, "too short")]
    texts, planted = [(i, prose(150, i)) for i in range(300)], []
    for i, item in items[:40]:
        before, after = words(i * 5, 7000 + i), words(90, 8000 + i)
        for copy, share in enumerate((0, 0.12)):
            doc_id = 1000 + 100 * copy + i
            texts.append((doc_id, " ".join([*before, reworded(item.upper() if copy else item, share, i), *after])))
            planted.append((doc_id, i))
    texts += [(i and i + 5000, t) for i, t in ODD]
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, ITEMS)
    assert found(docs, benchmark) == sorted(planted)
    monkeypatch.setattr(decontaminate, "ITEMS_PER_BLOCK", 15)
    assert found(docs, benchmark) == sorted(planted)


def test_copies_are_found_in_a_large_benchmark(spark):
    items = [(i, prose(15 + i % 11, 20_000 + i)) for i in range(2000)]
    planted = [(i, " ".join([*words(i % 70, 40_000 + i), items[i][1], *words(90, 50_000 + i)])) for i in range(0, 2000, 5)]
    assert found(documents(spark, planted), spark.createDataFrame(items, ITEMS)) == [(i, i) for i, _ in planted]


def test_a_passage_without_its_answer_is_no_leak(spark):
    item, other = words(40, 1), [f"other{i}" for i in range(60)]
    docs = documents(spark, [(1, " ".join(item[:34] + other)), (2, " ".join(item + other))] + [(i, prose(80, i)) for i in range(3, 60)])
    assert found(docs, spark.createDataFrame([(7, " ".join(item))], ITEMS)) == [(2, 7)]


def test_short_items_are_found_word_for_word(spark):
    texts = ["So, who wrote the red book?", "Who wrote the  RED book", "who wrote the big red book", "the red", "book who wrote the red", "Mars", "marsh", ""]
    items = [(1, "Who wrote the red book?"), (2, "Mars!"), (3, "?"), (4, None), (5, "red")]
    got = found(documents(spark, list(enumerate(texts))), spark.createDataFrame(items, ITEMS))
    assert got == [(0, 1), (0, 5), (1, 1), (1, 5), (2, 5), (3, 5), (4, 5), (5, 2)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], ITEMS)
    assert found(documents(spark, ODD), none) == []
    assert found(documents(spark, []), none) == []
    assert found(documents(spark, []), spark.createDataFrame([(1, prose(20, 1))], ITEMS)) == []
