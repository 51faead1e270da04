"""Exact duplicates of texts, found with a two-pass Bloom filter.

The first pass hashes every text into a filter and notes the cells that were hit more than once;
texts in such cells go into a second filter by another hash.  A text can only have a copy when both
of its cells were hit again, so the second pass sends just those rows through a shuffle; all others
keep their place.  The filters grow with the number of texts, and very large tables are divided by
the digest into slices, so one text in a few hundred is shuffled without need at any size.  A fuller
filter would let more rows through to the shuffle but never change the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveytab.llm.storage import stored

#: Space, tab, line feed, vertical tab, form feed, carriage return: ignored when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"

#: Cells of a filter for each text in it: one in 16 texts shares its cell by chance.
CELLS_PER_TEXT = 16
#: Most cells of one filter. The repeated cells are broadcast as 64-bit words, so at most
#: MOST_CELLS / 64 rows of 16 bytes (256 MB) travel; without copies a tenth of that is filled.
MOST_CELLS = 1 << 30


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 without white space, as bytes; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256))


def _cell(turn: int, cells: int) -> Column:
    """A text's cell in the first filter (``turn`` 0) or the second one."""
    return F.pmod(F.xxhash64("digest", F.lit(turn)), F.lit(cells))


def repeated_cells(keys: DataFrame, turn: int, cells: int) -> DataFrame:
    """``word, bits``: the cells of a filter that were hit by two rows or more."""
    return (
        keys.select(_cell(turn, cells).alias("cell")).groupBy("cell").count().where("count > 1")
        .groupBy(F.shiftright("cell", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("bits"))
    )


def maybe_repeated(keys: DataFrame, cells: int) -> DataFrame:
    """Adds ``maybe``, true where a row's cells in both filters were hit more than once."""
    marked = keys.withColumn("maybe", F.lit(True))
    for turn in range(2):
        hit = F.broadcast(stored(repeated_cells(marked.where("maybe"), turn, cells), "repeated-cells"))
        marked = marked.withColumn("cell", _cell(turn, cells)).join(hit, F.shiftright("cell", 6) == F.col("word"), "left")
        again = F.coalesce(F.expr("bit_get(bits, cast(cell % 64 as int)) = 1"), F.lit(False))
        marked = marked.select(*keys.columns, (F.col("maybe") & again).alias("maybe"))
    return marked


def _marked(keys: DataFrame) -> DataFrame:
    """:func:`maybe_repeated` with filters of the right size, one slice of the texts after another if need be."""
    cells = max(64, keys.count() * CELLS_PER_TEXT)
    slices = -(-cells // MOST_CELLS)
    if slices == 1:
        return maybe_repeated(keys, cells)
    sliced = stored(keys.withColumn("slice", F.pmod(F.hash("digest"), F.lit(slices))), "sliced-digests", by=["slice"])
    parts = (sliced.where(F.col("slice") == i).drop("slice") for i in range(slices))
    return reduce(DataFrame.unionByName, [stored(maybe_repeated(part, MOST_CELLS), "marked-digests") for part in parts])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``), telling which copy of its text stays.

    Returns ``doc_id, keep_id, group_size, kept, digest``.  Texts are equal when they are the
    same without white space.  The longest original text stays, then the smallest ``doc_id``; a
    null ``doc_id`` loses to any other, and of fully repeated rows exactly one is kept.  Null
    texts are empty texts, which equal one another.  Other columns are ignored.
    """
    keys = stored(
        docs.select(
            "doc_id",
            F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
            text_digest(F.col("text")).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    marked = _marked(keys)
    single = marked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    repeated = marked.where("maybe").select("doc_id", "chars", "digest", "row")
    first = F.min(F.struct((-F.col("chars")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    # Stored, so that the join below has a shuffle of its own, whose largest groups Spark can split.
    groups = stored(repeated.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")), "text-groups")
    return single.unionByName(
        repeated.join(groups, "digest").select(
            "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
        )
    )
