"""The operations of this package on the tables of a folder.

Each function takes the session and the folder with ``documents.parquet``, ``pages.parquet``,
``labels.parquet`` and ``benchmark.parquet``, reads whole tables, and returns one row per input
row unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.chat import format_conversations, read_turns, trained_text
from surveytab.llm.decontaminate import leak_finder
from surveytab.llm.exact_dedup import exact_duplicates
from surveytab.llm.html_text import main_text
from surveytab.llm.language_model import fit_language_model, score_texts, word_counts
from surveytab.llm.line_dedup import drop_boilerplate
from surveytab.llm.packing import pack, token_pieces
from surveytab.llm.quality import PASS_SCORE, fit_quality, held_out, quality_score
from surveytab.llm.search import search
from surveytab.llm.sharding import order_key, shard_by_bytes
from surveytab.llm.simhash import near_duplicates
from surveytab.llm.storage import stored
from surveytab.llm.warc import find_captures, read_records, write_archive
from surveytab.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
SHARDS = 24


def tokenizer_file() -> str:
    """The word-level BPE definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 4096 tokens, one row per piece.

    A document is cut only if it is longer.  ``ids_crc32`` is the checksum of the piece's ids.
    """
    pieces = token_pieces(read_table(spark, root, "documents"), tokenizer_file(), END_OF_TEXT, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(digests, "token-pieces"), SEQUENCE_TOKENS)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a classifier fitted to the labels of this folder."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, look every URL up in their index, and describe what was read back."""
    pages = read_table(spark, root, "pages")
    archive = write_archive(pages)
    records = read_records(archive, find_captures(archive, pages), pages.schema["page_id"].dataType.simpleString())
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of turns and of trained text."""
    formatted = format_conversations(turns)
    read = formatted.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; a row weighs its text in UTF-8 plus 8 bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    sharded = shard_by_bytes(docs, size, order_key(F.col("text"), F.col("doc_id")), SHARDS)
    return sharded.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row per document and benchmark item found in it, with how closely they agree."""
    docs = read_table(spark, root, "documents")
    leaks = leak_finder(read_table(spark, root, "benchmark"), docs)
    return docs.select("doc_id", F.explode(leaks(F.col("text"))).alias("leak")).select("doc_id", "leak.*")


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return drop_boilerplate(read_table(spark, root, "documents"), F.col("source")).select("doc_id", "source", "text")


def mark_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    marked = exact_duplicates(read_table(spark, root, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    texts = read_table(spark, root, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is, by a model of four fifths of the documents.

    Scores are log10 probabilities; ``base_score`` takes words alone, ``score`` also the word before.
    """
    docs = read_table(spark, root, "documents")
    left_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    learned = docs.where(~left_out)
    counts = stored(word_counts(learned), "word-counts")
    model = fit_language_model(learned, counts)
    scores = score_texts(docs, F.struct("doc_id", left_out.alias("held_out")), counts, model)
    return scores.select("key.*", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by the weight of their common words."""
    return search(read_table(spark, root, "benchmark"), read_table(spark, root, "documents"))
