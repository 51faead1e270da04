"""Ranked search of documents by the words of given items, with integer scores.

The words of the items are owned by stages, the rarest first.  Bundles of items travel through the
stages, each with a sparse table of the documents it has met and their scores so far.  At every
stage a bundle meets the postings of the words that are owned there and adds what they contribute.  After
each stage a document is dropped when even the full weight of all words to come could not bring it among
the highest scores of its item.  Documents are divided into shares that go through the stages side by
side, so no task holds all postings of a frequent word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveytab.llm.storage import stored
from surveytab.llm.tokens import ALPHANUMERIC, cut_words

#: A word belongs to the first stage whose share of the documents it does not exceed.
STAGES = (0.001, 0.03, 1.0)
#: Items of a bundle, and documents that a bundle meets in one task.
BUNDLE_ITEMS, SHARE_DOCUMENTS = 256, 4_000
#: Slots that say which words occur in items at all; a fixed 2 MB, whatever the number of items.
WORD_SLOTS = 1 << 24
#: No word adds more than this times its weight to a score.
MOST = 1_000_000


def _count_terms(slots, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of terms of each text, and how often it has the terms that ``slots`` knows."""
    slots = None if slots is None else slots.value
    for words in cut_words(batches, ALPHANUMERIC):
        texts, codes, row = words.batch.num_rows, words.codes, words.rows()
        lengths = np.diff(words.starts)
        if slots is not None:
            at = words.hashes.view(np.uint64) % np.uint64(WORD_SLOTS)
            known = (slots[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1)[codes]
            codes, row = codes[known], row[known]
        pairs, counts = np.unique(row << 32 | codes, return_counts=True)
        ends = pa.array(np.r_[0, np.cumsum(np.bincount(pairs >> 32, minlength=texts))], pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int64())) for v in (words.hashes[pairs & 0xFFFFFFFF], counts)]
        yield pa.RecordBatch.from_pydict({"key": words.batch.column("key"), "length": lengths, "terms": lists[0], "times": lists[1]})


def term_counts(rows: DataFrame, slots=None) -> DataFrame:
    """``key, length, terms, times`` for ``rows`` (``key, text``): terms by hash, as often as they occur."""
    kind = rows.schema["key"].dataType.simpleString()
    return rows.select("key", "text").mapInArrow(partial(_count_terms, slots), f"key {kind}, length long, terms array<long>, times array<long>")


def _term_slots(terms: DataFrame):
    """A broadcast bit per slot that a term of ``terms`` falls into."""
    slot = F.expr(f"mod(mod(term, {WORD_SLOTS}) + {WORD_SLOTS}, {WORD_SLOTS})")
    words = terms.select(slot.alias("slot")).groupBy(F.shiftright("slot", 3).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(slot % 8 as int))")).cast("int").alias("bits")
    ).toArrow()
    bits = np.zeros(WORD_SLOTS // 8, dtype=np.uint8)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return terms.sparkSession.sparkContext.broadcast(bits)


def _highest(scores: np.ndarray, top: int) -> np.ndarray:
    """The ``top``-th highest score of each row, 0 with fewer columns."""
    if scores.shape[1] < top:
        return np.zeros(len(scores), np.int64)
    return np.partition(scores, -top, axis=1)[:, -top]


def _add_stage(stage, top, _key, held, postings):
    """Scores of a bundle in one share of the documents, after the words of one more stage.

    ``held`` has the bundle's words (``term`` set) and its documents so far (``term`` null).
    """
    column = {c: held.column(c) for c in held.column_names}
    is_word = column["term"].is_valid().to_numpy()
    item, value = column["item"].to_numpy(), column["value"].to_numpy()
    owner, terms = column["stage"].to_numpy(), column["term"].fill_null(0).to_numpy()
    items, item = np.unique(item, return_inverse=True)
    row, doc = column["row"].fill_null(0).to_numpy(), column["doc_id"].fill_null(0).to_numpy()
    met = np.r_[row[~is_word], postings.column("row").to_numpy()]
    rows, first, met = np.unique(met, return_index=True, return_inverse=True)
    ids = np.r_[doc[~is_word], postings.column("doc_id").to_numpy()][first]
    scores = np.zeros((len(items), len(rows)), dtype=np.int64)
    before = int((~is_word).sum())
    scores[item[~is_word], met[:before]] = value[~is_word]

    order = np.argsort(postings.column("term").to_numpy(), kind="stable")
    posted, at, part = (a[order] for a in (postings.column("term").to_numpy(), met[before:], postings.column("part").to_numpy()))
    here = is_word & (owner == stage)
    begins, ends = (np.searchsorted(posted, terms[here], side) for side in ("left", "right"))
    for i, weight, begin, end in zip(item[here], value[here], begins, ends):
        scores[i, at[begin:end]] += weight * part[begin:end]  # a document has one posting for a term

    later = is_word & (owner > stage)
    to_come = np.zeros(len(items), np.int64)
    np.add.at(to_come, item[later], value[later] * MOST)
    keep_item, keep_row = np.nonzero((scores > 0) & (scores + to_come[:, None] >= _highest(scores, top)[:, None]))
    score = scores[keep_item, keep_row]
    if not later.any():  # equal scores are told apart by id, so no more than ``top`` rows of an item stay
        order = np.lexsort((ids[keep_row], -score, keep_item))
        starts = np.searchsorted(keep_item[order], np.arange(len(items)))
        order = order[np.arange(len(order)) - starts[keep_item[order]] < top]
        keep_item, keep_row, score = keep_item[order], keep_row[order], score[order]
    return pa.table({"item": items[keep_item], "row": rows[keep_row], "doc_id": ids[keep_row], "value": score})


def search(items: DataFrame, docs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-scoring ``docs`` (``doc_id, text``) for each row of ``items`` (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``.  Terms are runs of letters, digits and characters beyond
    ASCII, in lower case.  A term adds its weight, which falls with the number of documents that have
    it, times a share that grows with its count in the document and falls with the document's
    length, once for each time the item has it.  Documents without a shared term are left out.  Equal scores are
    ranked by ``doc_id``, and of repeated rows each is ranked.  Null and empty texts have no terms.
    ``doc_id`` must be an integer; a null one ranks as 0.  Other columns are ignored.
    """
    asked = stored(items.select(F.struct("item_id", F.monotonically_increasing_id().alias("item")).alias("key"), "text"), "items")
    asked = stored(term_counts(asked), "item-terms")
    wanted = asked.select("key.item", F.explode(F.arrays_zip("terms", "times")).alias("t")).select("item", F.col("t.terms").alias("term"), F.col("t.times").alias("times"))

    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.monotonically_increasing_id().alias("row"))
    counted = stored(term_counts(docs.select(key.alias("key"), "text"), _term_slots(wanted)), "document-terms")
    total = counted.agg(F.count_if(F.col("length") > 0).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("length")).first()
    shares = -(-total.n // SHARE_DOCUMENTS) or 1

    postings = counted.select("key.*", "length", F.explode(F.arrays_zip("terms", "times")).alias("t")).select(
        "doc_id", "row", F.col("t.terms").alias("term"),
        F.expr(f"(1000000000L * t.times) div (1000 * t.times + 8 * (25 + (75 * length * {total.n}L) div {max(total.length, 1)}L))").alias("part"),
    )
    weight = F.floor(1000 * F.log((2 * F.lit(total.n) + 2) / (2 * F.col("df") + 1))).cast("long")
    stage = F.lit(len(STAGES) - 1)
    for i, share in reversed(list(enumerate(STAGES[:-1]))):
        stage = F.when(F.col("df") <= share * total.n, i).otherwise(stage)
    found = postings.groupBy("term").agg(F.count("*").alias("df")).join(wanted.select("term").distinct(), "term", "left_semi")
    owners = stored(found.select("term", weight.alias("weight"), stage.cast("long").alias("stage")), "term-owners")

    # Every share of the documents gets the words of every bundle once.
    bundle, share = F.floor(F.col("item") / BUNDLE_ITEMS), F.pmod(F.xxhash64("row"), F.lit(shares).cast("long"))
    words = stored(wanted.join(owners, "term").select(bundle.alias("bundle"), "item", "term", "stage", (F.col("weight") * F.col("times")).alias("value")), "bundle-words")
    dealt = words.withColumns({"share": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))), "row": F.lit(None).cast("long"), "doc_id": F.lit(None).cast("long")})
    bundles = words.select("bundle", "term").distinct().join(owners.select("term", "stage"), "term")
    postings = stored(postings.join(bundles, "term").withColumn("share", share), "postings")

    columns, groups = ["bundle", "share", "item", "term", "stage", "value", "row", "doc_id"], ["bundle", "share"]
    held = dealt.select(columns)
    for i in range(len(STAGES)):
        here = postings.where(F.col("stage") == i).select("bundle", "share", "term", "row", "doc_id", "part")
        scored = held.groupBy(groups).cogroup(here.groupBy(groups)).applyInArrow(partial(_add_stage, i, top), "item long, row long, doc_id long, value long")
        scored = stored(scored, "scores")
        so_far = scored.select(bundle.alias("bundle"), share.alias("share"), "item", F.lit(None).cast("long").alias("term"), F.lit(-1).cast("long").alias("stage"), "value", "row", "doc_id")
        held = dealt.select(columns).unionByName(so_far)

    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("value"), "doc_id", "row"))
    ranked = scored.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.join(asked.select("key.*"), "item").select("item_id", "rank", "doc_id", F.col("value").alias("score"))
