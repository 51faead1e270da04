"""The classifier learns a made-up rule from labelled documents and applies it to others."""

import numpy as np
from pyspark.sql import functions as F

from surveytab.llm.quality import fit_quality, held_out, quality_score
from surveytab.llm.trees import fit_trees
from tests.llm.rows import ODD, documents, prose, words

LABELS = "doc_id long, quality int, toxic int"


def test_held_out_accuracy(spark):
    texts = [(i, prose(80, i) if i % 3 else " ".join(w + "!!" for w in words(80, i))) for i in range(900)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(900)], LABELS)
    model = fit_quality(docs, labels)
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("unseen"), quality_score(F.col("text"), model).alias("score")).collect()
    unseen = [r for r in rows if r.unseen]
    assert 150 < len(unseen) < 300
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 > 0) for r in unseen]) > 0.98


def test_labels_of_held_out_rows_are_never_used(spark):
    docs = documents(spark, [(i, prose(30, i) + "#" * (i % 2 * 50)) for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(300)], LABELS)
    turned = labels.withColumn("quality", F.when(held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    first, second = fit_quality(docs, labels), fit_quality(docs, turned)
    assert (first.value == second.value).all() and (first.limit == second.limit).all()


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([], LABELS)
    odd = spark.createDataFrame([(None, 1, 0), (1, None, 0), (5, 1, 0), (5, 0, 0), (7, 1, 1)], LABELS)
    for labels in (none, odd):
        scores = [r[0] for r in docs.select(quality_score(F.col("text"), fit_quality(docs, labels))).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_trees_separate_a_corner():
    x = np.random.default_rng(1).random((3000, 4))
    y = ((x[:, 0] > 0.6) & (x[:, 2] < 0.5)).astype(float)
    model = fit_trees(x[:2000], y[:2000])
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
