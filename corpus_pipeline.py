"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept, and the folder with the tables
``labels`` and ``benchmark``.  Its result is written to the cluster's shared folder and read again
before the next stage, so a lost executor costs at most one stage.

Every stage treats a null text like an empty one and repeated rows like any others, gives
an empty table for an empty one, and passes further columns on unchanged, whatever their names; only
packing leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.decontaminate import leak_finder
from surveytab.llm.line_dedup import drop_boilerplate
from surveytab.llm.packing import pack, token_pieces
from surveytab.llm.quality import PASS_SCORE, fit_quality, quality_score
from surveytab.llm.queries import END_OF_TEXT, SEQUENCE_TOKENS, tokenizer_file
from surveytab.llm.simhash import keep_one_per_group
from surveytab.llm.storage import stored
from surveytab.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; a score of just the threshold passes.

    Empty texts are scored like all others.
    """
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= PASS_SCORE)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents of a source share out of the texts; every document stays.

    Documents without a source count as one source.
    """
    cleaned = drop_boilerplate(docs, F.col("source"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Empty texts are copies of one another, so one of them stays, and of fully repeated rows one.
    """
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage; empty texts contain none."""
    leaks = leak_finder(read_table(spark, sf_dir, "benchmark"), docs)
    return docs.where(F.size(leaks(F.col("text"))) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences.

    An empty text takes one place, that of the token which ends every document.
    """
    pieces = stored(token_pieces(docs, tokenizer_file(), END_OF_TEXT, SEQUENCE_TOKENS), "token-pieces")
    return pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
