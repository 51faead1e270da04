"""Language-model scores of texts: bigram counts in a log-frequency Bloom filter.

The filter holds each bigram once per level of its count, where every level is twice the one
before, so its count is read by probing level after level until one is missing.  A probability
takes the count off a discount and gives what is left of the context to the single word:

    p(w | h) = (count(h w) - discount) / count(h) + left(h) * p(w)
    p(w)     = (count(w) + 0.5) / (tokens + 0.5 * (distinct words + 1))

Words and bigrams are *common* when they make up at least one in ``2 ** resolution`` of all tokens.
Only common ones are sent to the workers: whatever the size of the corpus, there can be no more
than ``2 ** resolution`` common words, nor more than that many levels in the filter.  All other words
and bigrams are dealt into parts, each held by one task at a time, where those of the texts meet their
exact counts.  So a word or bigram counts for the score however rare it is.  Between tasks, bigrams go
as compressed columns, which take a third of the room of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.storage import stored
from surveytab.llm.tokens import CHUNK_BYTES, Words, cut_words, release_unused

RESOLUTION = 23
#: Bits of the filter for each level of a bigram, and how many of them are set.  One missing bigram in
#: five million is taken for a held one, so that even half a million followers add no false share.
LEVEL_BITS, PROBES = 35, 22
#: Parts of the filter, each filled by one task.
SEGMENTS = 64
#: Stands for the end of a text, which counts as a token, among the hashes of words.
END = -1
#: The sign bit, set in the ids of rare words.
RARE = -(1 << 63)
#: Stands before a word that is looked up by itself, not as part of a bigram.
ALONE = 1 << 62
#: Tokens of the corpus for each part that bigrams are dealt into.
PART_TOKENS = 1 << 19
_PACKED = "part int, size int, packed binary"
_PAIRS = "before long, word long, n long"


def _mixed(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit integers, from a multiply-and-shift hash of ``keys``."""
    x = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _bit(x: np.ndarray, probe: int, size: int) -> np.ndarray:
    """One of the bits, out of ``size``, of bigrams whose hashes for a level are ``x``."""
    first, step = x & np.uint64(0xFFFFFFFF), (x >> np.uint64(32)) | np.uint64(1)
    return ((first + np.uint64(probe) * step + np.uint64(probe**3)) % np.uint64(size)).astype(np.int64)


def _segments(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys) % np.uint64(SEGMENTS)).astype(np.int64)


def _pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _mixed(_mixed(before, 1) + word.astype(np.uint64))


def _packed(columns: np.ndarray) -> bytes:
    """Rows of 64-bit integers, compressed with bytes of the same place side by side."""
    count, size = columns.shape
    return pa.compress(np.ascontiguousarray(columns).view(np.uint8).reshape(count, size, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpacked(table: pa.Table | pa.RecordBatch, count: int = 3) -> np.ndarray:
    """The ``count`` columns that all rows of ``table`` have packed, one after another."""
    found = [np.zeros((count, 0), np.int64)]
    for size, packed in zip(table.column("size").to_pylist(), table.column("packed")):
        planes = np.frombuffer(pa.decompress(packed.as_buffer(), size * count * 8, "zstd"), np.uint8)
        found.append(np.ascontiguousarray(planes.reshape(count, 8, size).transpose(0, 2, 1)).view(np.int64)[:, :, 0])
    return np.concatenate(found, axis=1)


def _parts(before: np.ndarray, word: np.ndarray, parts: int) -> np.ndarray:
    """The part of each bigram: that of its first rare word, where all about this word is found, or any."""
    rare = np.where(before < 0, before, word)
    return (np.where(rare < 0, _mixed(rare, 2), _pair_hashes(before, word)) % np.uint64(parts)).astype(np.int64)


def _dealt(part: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
    """A row for each part, with its share of ``columns`` packed."""
    order = np.lexsort((columns[0], part))
    columns, (found, starts) = columns[:, order], np.unique(part[order], return_index=True)
    ends = np.r_[starts[1:], len(part)] if len(found) else starts
    packed = [_packed(columns[:, a:b]) for a, b in zip(starts, ends)]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(ends - starts, pa.int32()), pa.array(packed, pa.binary())], ["part", "size", "packed"])


def filter_segment(keys: np.ndarray, levels: np.ndarray, size: int) -> np.ndarray:
    """Bytes of a segment of ``size`` bits that holds ``keys``, each with levels 1 to its own."""
    bits = np.zeros(size, dtype=np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        x = _mixed(keys[levels >= level], level)
        for probe in range(PROBES):
            bits[_bit(x, probe, size)] = 1
    return np.packbits(bits, bitorder="little")


@dataclass
class LanguageModel:
    """Common words by hash with their counts, and the filter of common bigrams.

    ``left`` and ``context`` are, per common word and for the start of a text at the end, the share
    of its followers that no bigram takes and the total its bigrams are divided by.
    ``means[level]`` is the mean count of the bigrams at that level; level 0 is a missing one.
    ``bigrams`` is the table of all bigrams with their counts, packed by part, if some are not in the filter.
    """

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    discount: float = 0.5
    means: np.ndarray | None = None
    left: np.ndarray | None = None
    context: np.ndarray | None = None
    segments: np.ndarray | None = None
    segment_bits: int = 0
    least: float = 1.0
    parts: int = 1
    bigrams: DataFrame | None = None

    def sent(self, spark: SparkSession) -> Broadcast:
        """The part that workers hold."""
        return spark.sparkContext.broadcast(replace(self, bigrams=None))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where common words stand in ``words``; -1 for all others."""
        at = np.searchsorted(self.words, hashes)
        found = np.append(self.words, 0)[at] == hashes
        return np.where(found & (at < len(self.words)), at, -1)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Places of common words, and for all others their hashes made negative."""
        places = self.places(hashes)
        return np.where(places >= 0, places, hashes | np.int64(RARE))

    def word_log(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each bigram, by repeated probes of the filter."""
        out = np.zeros(len(keys), np.int64)
        if len(self.means) > 1:
            held = self._held(keys, 1)  # most are missing, and the others come again and again
            pairs, at = np.unique(keys[held], return_inverse=True)
            levels, open_ = np.ones(len(pairs), np.int64), np.arange(len(pairs))
            for level in range(2, len(self.means)):
                open_ = open_[self._held(pairs[open_], level)]
                levels[open_] = level
            out[held] = levels[at]
        return out

    def _held(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Where in ``keys`` the bigrams are that the filter holds at ``level``."""
        open_, x, offsets = np.arange(len(keys)), _mixed(keys, level), _segments(keys) * self.segment_bits
        for probe in range(PROBES):  # a missing bit ends the search for that bigram
            at = offsets + _bit(x, probe, self.segment_bits)
            held = (self.segments[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            open_, x, offsets = open_[held], x[held], offsets[held]
        return open_


def _with_ends(words: Words, places: np.ndarray, end: int, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of every token, ends of texts included, of the token before it, and its row."""
    texts = len(words.starts) - 1
    row = words.rows()
    token = np.full(len(row) + texts, end, dtype=np.int64)
    token[np.arange(len(row)) + row] = places[words.codes]
    before = np.r_[start, token[:-1]]
    before[words.starts[:-1] + np.arange(texts)] = start
    rows = np.repeat(np.arange(texts), np.diff(words.starts) + 1)
    return token, before, rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in cut_words(batches):
        counts = np.bincount(words.codes, minlength=len(words.hashes))
        yield pa.RecordBatch.from_pydict({"word": np.r_[words.hashes, END], "n": np.r_[counts, words.batch.num_rows]})


def _count_pairs(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = model.value
    for words in cut_words(batches, chunk_bytes=CHUNK_BYTES // 2):
        end = len(words.hashes)
        token, before, _ = _with_ends(words, np.arange(end), end, end + 1)
        ids = np.r_[model.ids(np.r_[words.hashes, END]), len(model.words)]
        pairs, counts = np.unique(before << 32 | token, return_counts=True)
        before, word = ids[pairs >> 32], ids[pairs & 0xFFFFFFFF]
        yield _dealt(_parts(before, word, model.parts), np.stack([before, word, counts]))


def _sum_pairs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Each bigram of a part once, with its count."""
    columns = _unpacked(table)
    before, word, n = columns[:, np.lexsort((columns[1], columns[0]))]
    first = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (word[1:] != word[:-1])])
    summed = np.stack([before[first], word[first], np.add.reduceat(n, first)])
    return pa.Table.from_batches([_dealt(np.full(len(first), key[0].as_py()), summed)])


def _list_pairs(batches: Iterator[pa.RecordBatch], least: float = 0, rare: bool = False) -> Iterator[pa.RecordBatch]:
    """Packed bigrams as rows: those that occur ``least`` times or more, or only those of two rare words."""
    for batch in batches:
        for at in range(batch.num_rows):
            pairs = _unpacked(batch.slice(at, 1))
            pairs = pairs[:, (pairs[0] < 0) & (pairs[1] < 0) if rare else pairs[2] >= least]
            yield from pa.Table.from_arrays([pa.array(c) for c in pairs], ["before", "word", "n"]).to_batches(1 << 16)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each word (by its hash) and the end of a text occur in ``texts``."""
    counted = texts.select("text").mapInArrow(_count_words, "word long, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def fit_language_model(texts: DataFrame, counts: DataFrame, resolution: int = RESOLUTION) -> LanguageModel:
    """Fit to all texts of the column ``text``; ``counts`` are their :func:`word_counts`."""
    spark = texts.sparkSession
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    least = max(1.0, total.tokens / (1 << resolution))
    common = counts.where(F.col("n") >= least).toArrow().sort_by("word")
    words, n = (common.column(c).to_numpy() for c in ("word", "n"))
    model = LanguageModel(words, n, total.tokens, total.distinct, least=least, parts=1 + total.tokens // PART_TOKENS)
    pairs = texts.select("text").mapInArrow(partial(_count_pairs, model.sent(spark)), _PACKED)
    bigrams = stored(pairs.groupBy("part").applyInArrow(_sum_pairs, _PACKED), "bigrams")
    if least > 1:
        model.bigrams = bigrams

    level = F.when(F.col("n") >= least, F.floor(F.log2(F.col("n") / F.lit(least))) + 1).otherwise(0).cast("int")
    pairs = bigrams.mapInArrow(_list_pairs, _PAIRS).withColumn("level", level)
    ones = [F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2)]
    found = pairs.groupBy("level").agg(F.avg("n").alias("mean"), F.count("*").alias("pairs"), *ones).collect()
    once, twice = sum(r.n1 for r in found), sum(r.n2 for r in found)
    model.discount = max(0.5, once / (once + 2 * twice)) if once else 0.5
    means = {r.level: r.mean for r in found if r.level}
    model.means = np.array([0.0] + [means.get(i, least * 2 ** (i - 1)) for i in range(1, max(means, default=0) + 1)])
    _set_contexts(model, pairs, texts.count())
    kept = bigrams.mapInArrow(partial(_list_pairs, least=least), _PAIRS)
    kept = kept.select(F.shiftleft("before", 32).bitwiseOR(F.col("word")).alias("pair"), level.alias("level"))
    _fill_filter(model, kept, sum(r.level * r.pairs for r in found))
    return model


def _set_contexts(model: LanguageModel, pairs: DataFrame, texts: int) -> None:
    mean = F.element_at(F.lit(model.means.tolist()).cast("array<double>"), F.col("level") + 1)
    count = F.when(F.col("level") > 0, mean).otherwise(F.col("n"))
    common = pairs.where(F.col("before") >= 0)
    sums = common.groupBy(F.col("before").alias("place")).agg(F.sum(count).alias("taken"), F.count("*").alias("followers"))
    sums = sums.toArrow()
    place, taken, followers = (sums.column(c).to_numpy() for c in ("place", "taken", "followers"))
    model.context = np.r_[model.counts, texts].astype(np.float64)
    model.context[place] = np.maximum(model.context[place], taken)
    model.left = np.ones(len(model.context))
    model.left[place] = 1 - (taken - model.discount * followers) / model.context[place]


def _fill_filter(model: LanguageModel, kept: DataFrame, levels: int) -> None:
    """Fill each segment of the filter in a task of its own, and put them together."""
    each = levels / SEGMENTS
    # Some segments get more than their share, and in a small one two bigrams could share all their bits.
    size = model.segment_bits = max(1 << 16, int(LEVEL_BITS * (each + 6 * each**0.5)) // 8 * 8)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("segment", pa.array(_segments(batch.column(0).to_numpy())))

    def fill(key, table):
        held = filter_segment(table.column("pair").to_numpy(), table.column("level").to_numpy(), size)
        return pa.table({"segment": [key[0].as_py()], "bits": [held.tobytes()]})

    dealt = kept.mapInArrow(numbered, "pair long, level int, segment long")
    filled = dealt.groupBy("segment").applyInArrow(fill, "segment long, bits binary").collect()
    model.segments = np.zeros(SEGMENTS * size // 8, dtype=np.uint8)
    for row in filled:
        at = row.segment * size // 8
        model.segments[at : at + size // 8] = np.frombuffer(row.bits, np.uint8)


def _score(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per text over its common words and bigrams, and its other ones packed by part."""
    model = model.value
    end = int(model.ids(np.array([END]))[0])
    word_log = np.append(model.word_log(model.counts), 0.0)  # place -1: rare, added later
    left, context = np.append(model.left, 1.0), np.append(model.context, 1.0)
    for words in cut_words(batches, chunk_bytes=CHUNK_BYTES // 2):
        texts = len(words.starts) - 1
        word_ids, before_ids, row = _with_ends(words, model.ids(words.hashes), end, len(model.words))
        token, before = np.maximum(word_ids, -1), np.maximum(before_ids, -1)
        common = token >= 0
        score = np.log10(left[before]) + word_log[token]
        both = np.flatnonzero(common & (before >= 0))
        level = model.levels(before[both] << 32 | token[both])
        both, level = both[level > 0], level[level > 0]
        open_ = np.full(len(token), model.least > 1)
        open_[both] = False
        share = np.maximum(model.means[level] - model.discount, 0) / context[before[both]]
        score[both] = np.log10(share + 10 ** score[both])
        score, base, known = (np.bincount(row, weights, texts) for weights in (score, word_log[token], common))
        del token, before, both, level, share
        key, ids = words.batch.column("key"), words.batch.column("row").to_numpy()
        sums = {"key": key, "row": ids, "score": score, "base": base, "known": known.astype(np.int64), "tokens": np.bincount(row, minlength=texts)}
        parts = pa.array(ids % model.parts, pa.int32())
        yield pa.RecordBatch.from_pydict(sums | {"part": parts, "size": pa.nulls(texts, pa.int32()), "packed": pa.nulls(texts, pa.binary())})
        sought = np.concatenate([
            np.stack([before_ids[open_], word_ids[open_], ids[row[open_]]]),
            np.stack([np.full((~common).sum(), ALONE), word_ids[~common], ids[row[~common]]]),
        ], axis=1)
        dealt = _dealt(_parts(sought[0], sought[1], model.parts), sought)
        none = {name: pa.nulls(dealt.num_rows, pa.array(values).type) for name, values in sums.items()}
        yield pa.RecordBatch.from_pydict(none | {name: dealt.column(name) for name in dealt.schema.names})


def _deal_counts(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs counts of rare words, many at a time.

    A word after another rare one goes to the part of that one, which then stands before it without its sign.
    """
    held, size = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(np.stack([batch.column(c).to_numpy() for c in ("before", "word", "n")]))
            size += batch.num_rows
        if size >= PART_TOKENS or batch is None and size:
            before, word, n = np.concatenate(held, axis=1)
            yield _dealt(_parts(before, word, parts), np.stack([before & ~np.int64(RARE), word, n]))
            held, size = [], 0


def _rare_sums(model, texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds to the rows of texts what the rare words and bigrams of one part give, packed for the parts of their texts."""
    release_unused()
    model = model.value
    whole = pc.is_null(texts.column("packed"))
    sums = texts.filter(whole)
    before, word, row = _unpacked(texts.filter(pc.invert(whole)))
    held_before, held_word, held_n = _unpacked(counts)
    hashes = _pair_hashes(held_before, held_word)
    order = np.argsort(hashes)
    hashes, held_n = np.append(hashes[order], np.uint64(0)), np.append(held_n[order], 0)
    contexts, followers = np.unique(held_before[held_before < 0], return_counts=True)
    contexts, followers = np.append(contexts, 0), np.append(followers, 0)

    def count(before: np.ndarray, word: np.ndarray) -> np.ndarray:
        sought = _pair_hashes(before, word)
        at = np.searchsorted(hashes[:-1], sought)
        return np.where(hashes[at] == sought, held_n[at], 0)

    def rare_room(ids: np.ndarray) -> np.ndarray:
        """What rare words leave to others: all their followers are rare bigrams, and each leaves the discount."""
        at = np.searchsorted(contexts[:-1], ids)
        return model.discount * np.where(contexts[at] == ids, followers[at], 0)

    n, alone = count(before, word), before == ALONE
    base, gain = np.zeros(len(n)), np.zeros(len(n))
    base[alone] = model.word_log(n[alone])
    seen = np.flatnonzero(alone & (n > 0))
    room = rare_room(word[seen])
    gain[seen] = np.log10(np.where(room > 0, room / n[seen], 1.0))
    seen = np.flatnonzero(~alone & (n > 0))
    b, w = before[seen], word[seen]
    room, times = np.empty(len(seen)), np.empty(len(seen))
    room[b >= 0] = (model.left * model.context)[b[b >= 0]]
    room[b < 0] = rare_room(b[b < 0])
    times[w >= 0] = model.counts[w[w >= 0]]
    times[w < 0] = count(np.where(b < 0, b & ~np.int64(RARE), ALONE)[w < 0], w[w < 0])
    gain[seen] = np.log10(1 + (n[seen] - model.discount) / (room * 10 ** model.word_log(times)))
    rows, at = np.unique(row, return_inverse=True)
    base, gain, known = (np.bincount(at, weights, len(rows)) for weights in (base, gain, alone & (n > 0)))
    more = _dealt(rows % model.parts, np.stack([rows, (base + gain).view(np.int64), base.view(np.int64), known.astype(np.int64)]))
    more = {name: more.column(name) if name in more.schema.names else pa.nulls(more.num_rows, sums.schema.field(name).type) for name in sums.schema.names}
    return pa.concat_tables([sums, pa.table(more, schema=sums.schema)])


def _total(table: pa.Table) -> pa.Table:
    """One row per text: its sums over common words and bigrams plus those over rare ones."""
    release_unused()
    whole = pc.is_null(table.column("packed"))
    texts = table.filter(whole).sort_by("row")
    row, score, base, known = _unpacked(table.filter(pc.invert(whole)), 4)
    at = np.searchsorted(texts.column("row").to_numpy(), row)
    rare = {"known": known, "base": base.view(np.float64), "score": score.view(np.float64)}
    sums = {name: texts.column(name).to_numpy() + np.bincount(at, values, texts.num_rows) for name, values in rare.items()}
    known = sums["known"].astype(np.int64)
    columns = [texts.column("key"), texts.column("tokens"), known, sums["base"], sums["score"]]
    return pa.table(columns, names=["key", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, key: Column, counts: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every text of ``docs``, one row per row of ``docs``.

    Returns ``key`` (the given column), ``n_tokens``, ``n_known`` (tokens that ``counts`` has),
    ``base_score`` (by words alone) and ``score`` (by bigrams).  Null and empty texts consist of
    their end alone; repeated rows are scored each.  Other columns are ignored.
    """
    known = model.sent(docs.sparkSession)
    rows = docs.select(key.alias("key"), F.monotonically_increasing_id().alias("row"), "text")
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, row long, score double, base double, known long, tokens long, {_PACKED}"
    scored = rows.mapInArrow(partial(_score, known), schema)
    words = counts.where(F.col("n") < model.least).select(F.col("word").bitwiseOR(F.lit(RARE)).alias("word"), "n")
    rare = words.select(F.lit(ALONE).alias("before"), "word", "n")
    if model.bigrams is not None:
        after_rare = model.bigrams.mapInArrow(partial(_list_pairs, rare=True), _PAIRS).select("before", "word")
        rare = rare.unionByName(after_rare.join(words, "word").select("before", "word", "n"))
    held = rare.mapInArrow(partial(_deal_counts, model.parts), _PACKED)
    if model.bigrams is not None:
        held = held.unionByName(model.bigrams)
    summed = scored.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(partial(_rare_sums, known), schema)
    return summed.groupBy("part").applyInArrow(_total, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
