"""The stages of the corpus pipeline on documents that the test makes up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from surveytab.llm.storage import stored
from tests.llm.rows import ODD, documents, prose, words


@pytest.fixture
def folder(spark, tmp_path):
    good = [(i, prose(120, i)) for i in range(200)]
    item = prose(30, 900)
    near = good[7][1].replace(good[7][1].split()[50], "changed", 1)
    texts = good + [(200 + i, " ".join(w + "!!" for w in words(60, i))) for i in range(100)]
    texts += [(400, good[7][1]), (401, near), (402, prose(60, 901) + " " + item + " " + prose(60, 902))]
    footed = [(i, f"{text}\nAll rights reserved." if i < 60 else text) for i, text in texts]
    root = str(tmp_path)
    documents(spark, footed).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_clean_documents_stay_and_others_go(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert kept == set(range(200))
    assert all(len(r.ids) == 4 * r.length for r in packed)


def test_stages_take_odd_and_empty_tables(spark, folder):
    for rows in (ODD, []):
        docs = documents(spark, rows)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stored(stage(spark, docs, folder), "stage")
            assert result.columns == docs.columns, name
            assert result.count() <= len(rows)
        corpus_pipeline.STAGES[-1][1](spark, docs, folder).count()


def test_further_columns_pass_through_whatever_their_names(spark, folder):
    """The added columns have the names that the stages use for their own."""
    names = ["row", "host", "lines", "site", "page", "value", "number", "root", "first", "quality", "score", "item_id", "ids", "length", "size"]
    docs = documents(spark, ODD).withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs, folder), "stage")
        assert result.columns == docs.columns, name
        assert all(r[c] == (None if r.doc_id is None else f"{c}{r.doc_id}") for r in result.collect() for c in names), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {i for i, _ in ODD} and sum(r.piece == 0 for r in packed) == len(ODD)
