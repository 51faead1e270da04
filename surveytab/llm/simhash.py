"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

Fingerprints meet when they agree on three of five bands of bits, which any two within two
differing bits do.  Inside such a block all distances are counted at once on bit planes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveytab.llm.components import components
from surveytab.llm.storage import stored

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
#: Shingles whose bits are counted at once; keeps the memory for long texts small.
_CHUNK = 1 << 16
#: Fingerprints that one comparison takes side by side, and the largest block not split again.
TILE = 1024


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased text: a bit is set if it is in over half of the shingles' hashes.

    Words lie between ASCII white space, only A-Z are lower-cased, repeated shingles count each
    time, and a text with fewer words is one shingle.  A text without words gives 0.
    """
    words = _WORD.findall((text or "").encode("utf-8", "replace").translate(_LOWER))
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    size, hashed = min(shingle_words, len(words)), xxhash.xxh64_intdigest
    ends = ends[size - 1 :].tolist()
    hashes = np.fromiter((hashed(joined[s:e], SEED) for s, e in zip(starts, ends)), np.uint64, len(ends))
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i : i + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprints as signed 64-bit integers."""
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return F.pandas_udf(batch, "long")(text)


def near_pairs(values: np.ndarray, radius: int) -> np.ndarray:
    """Boolean matrix: which of the distinct unsigned 64-bit ``values`` differ in at most ``radius`` bits."""
    return _compare(values, radius)[0]


def _compare(values: np.ndarray, radius: int) -> tuple[np.ndarray, int]:
    """The matrix of :func:`near_pairs`, and how many bit planes were read for it.

    The values are stored as 64 bit planes with one bit per value.  Each plane is compared with
    every value's own bit, and the differences go into vertical carry-save counters.  A counter
    starts so high that difference ``radius + 1`` overflows it, and the comparison is abandoned
    once all have overflowed.  Planes that part the values most evenly come first, and those in
    which all values agree are not read.  A value is never compared with itself.
    """
    count, full = len(values), ~np.uint64(0)
    bits = np.zeros((-(-count // 64) * 64, 64), dtype=np.uint8)
    bits[:count] = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    order = [p for p in np.argsort(np.abs(2 * ones - count), kind="stable") if 0 < ones[p] < count]
    width = (radius + 1).bit_length()
    start = (1 << width) - radius - 1
    digits = [np.full((count, len(bits) // 64), full if start >> i & 1 else 0, np.uint64) for i in range(width)]
    done = np.packbits(np.eye(count, len(bits), dtype=np.uint8) | (np.arange(len(bits)) >= count), axis=1).view(np.uint64)
    over, read = done.copy(), 0
    for read, p in enumerate(order, 1):
        plane = np.packbits(bits[:, p]).view(np.uint64)
        carry = plane[None, :] ^ np.where(bits[:count, p] == 1, full, np.uint64(0))[:, None]
        for digit in digits:
            carry, digit[:] = digit & carry, digit ^ carry
        over |= carry
        if read % 4 == 0 and (over == full).all():
            break
    near = np.unpackbits(over.view(np.uint8), axis=1)[:, :count] == 0
    np.fill_diagonal(near, True)
    return near, read


def _stars(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every value to the first one of its connected group within ``values``."""
    near = near_pairs(values, radius)
    group = np.arange(len(values), dtype=np.int32)
    while True:
        least = np.where(near, group[None, :], np.int32(len(values))).min(axis=1)
        least = least[least]
        if (least == group).all():
            linked = np.flatnonzero(group != np.arange(len(values)))
            return values[linked], values[group[linked]]
        group = least


def _tiles(blocks: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
    """Values of whole blocks, several small blocks together; blocks of one value are left out."""
    starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
    sizes = np.diff(np.r_[starts, len(blocks)])
    values = values[np.repeat(sizes > 1, sizes)]
    ends, at = np.cumsum(sizes[sizes > 1]), 0
    for end, following in zip(ends, [*ends[1:], np.inf]):
        if following - at > TILE:
            yield np.unique(values[at:end])
            at = end


def _compare_blocks(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            blocks = np.r_[blocks, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy().view(np.uint64)]
            whole = int(np.searchsorted(blocks, blocks[-1])) if len(blocks) else 0  # the last block may go on
            yield from found(blocks[:whole], values[:whole])
            blocks, values = blocks[whole:], values[whole:]
        yield from found(blocks, values)

    def found(blocks: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(blocks, values) if len(blocks) else ():
            a, b = _stars(tile, radius)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return links


def _masks(bits: list[int], radius: int) -> list[int]:
    """Masks of three of ``radius + 3`` bands; values within ``radius`` bits agree under one of them."""
    bands = [sum(1 << int(b) for b in part) for part in np.array_split(bits, radius + 3)]
    return [sum(kept) for kept in combinations(bands, 3)]


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (``value``) within ``radius`` bits.

    Blocks of more than :data:`TILE` fingerprints are split again by bands of the bits in which
    their members can still differ, so no block outgrows a task and no link is lost.
    """
    masks = _masks(list(range(64)), radius)
    keyed = values.select("value", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.xxhash64(F.lit(i), F.col("value").bitwiseAND(_signed(m))).alias("block")) for i, m in enumerate(masks)
    ])).alias("k")).select("value", "k.mask", "k.block")
    sizes = keyed.groupBy("block").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keyed.join(sizes, "block"), "blocks")

    def split(mask: int) -> Column:
        free = [b for b in range(64) if not mask >> b & 1]
        return F.array(*[F.xxhash64(F.col("block"), F.lit(j), F.col("value").bitwiseAND(_signed(m))) for j, m in enumerate(_masks(free, radius))])

    parts = F.coalesce(*[F.when(F.col("mask") == i, split(m)) for i, m in enumerate(masks)])
    small = shared.where(F.col("size") <= TILE).select("block", "value")
    large = shared.where(F.col("size") > TILE).select(F.explode(parts).alias("block"), "value")
    ordered = small.unionByName(large).repartition("block").sortWithinPartitions("block")
    return ordered.mapInArrow(_compare_blocks(radius), "a long, b long")


def group_fingerprints(rows: DataFrame, radius: int) -> DataFrame:
    """``value, root`` for each distinct ``value`` of ``rows``: connected ones share their root."""
    values = stored(rows.select("value").distinct(), "fingerprints")
    roots = components(near_links(values, radius)).withColumnRenamed("vertex", "value")
    return values.join(roots, "value", "left").select("value", F.coalesce("root", "value").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, value, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``value`` is the fingerprint as a signed integer.  Fingerprints within ``radius`` bits are
    linked, and ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included; it is null only if all of them are null.  Null and empty texts have fingerprint 0
    and are linked like any other.  Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("value")), "document-fingerprints")
    groups = stored(group_fingerprints(rows, radius), "fingerprint-groups")
    first = rows.groupBy("value").agg(F.min("doc_id").alias("doc_id")).join(groups, "value")
    least = first.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(groups.join(least, "root").select("value", "component_id"), "value").select("doc_id", "value", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate group does.

    The smallest ``doc_id`` stays; a null one loses to any other, and of repeated rows one stays.
    All columns of ``docs`` are returned as they are.
    """
    marked = docs.select(F.struct("*").alias("row"), fingerprints(F.col("text"), shingle_words).alias("value"), F.monotonically_increasing_id().alias("number"))
    marked = stored(marked, "marked-documents")
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "number"))
    best = marked.groupBy("value").agg(first.alias("first")).join(group_fingerprints(marked, radius), "value")
    kept = best.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.number").alias("number"))
    return marked.join(kept, "number", "left_semi").select("row.*")
