"""Packing tokenised documents into sequences of a fixed length.

Only the histogram of lengths matters for a good packing.  Patterns of a few lengths that fill a
sequence exactly are fitted to the histogram by non-negative least squares and rounded; what is
left is packed best-fit, longest first.  Both work on counts, so planning takes the same time for
a thousand documents or a trillion.  The plan is then looked up by each piece's length and its
number among the pieces of that length.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words whose ids a Python worker remembers, and as many again that were not used lately.
CACHED_WORDS = 400_000
#: Tasks that number the pieces of one length side by side.
SLICES = 64
#: Parts of a text that are tokenised alone: letters before common punctuation, or all up to white space.
_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,!?;:#$%&*\s])|[^ \t\n\r]+")


def _word_ids(definition: str) -> dict[str, bytes]:
    """A table that looks up the ids of a word when it is first asked for.

    It is kept with the tokenizer library, which outlives a task: a Python worker serves many
    tasks, and later ones find the words of earlier ones.
    """
    import tokenizers

    tables = vars(tokenizers).setdefault("_word_ids", {})
    if definition not in tables:
        tokenizer = tokenizers.Tokenizer.from_str(definition)

        class WordIds(dict):
            older: dict[str, bytes] = {}

            def __missing__(self, word: str) -> bytes:
                if len(self) >= CACHED_WORDS:
                    self.older = dict(self)
                    self.clear()
                ids = self.older.get(word)
                if ids is None:
                    small = word.lower() if word.isascii() and word.isalpha() else word
                    if small != word:  # the tokenizer ignores case
                        ids = self[small]
                    else:
                        ids = np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
                self[word] = ids
                return ids

        tables[definition] = WordIds()
    return tables[definition]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of all documents (``doc_id, text``), cut where one is longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds unsigned little-endian 32-bit
    integers.  Each document ends with ``end_id``; an empty or null text is that id alone.
    ``tokenizer_file`` is a definition that ignores case and whose tokens never cross white space, so the
    ids of each word are looked up once.  The driver reads it and sends it to the tasks.
    """
    definition, end = Path(tokenizer_file).read_text(encoding="utf-8"), np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(definition)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join(map(known.__getitem__, _WORD.findall(text.as_py() or ""))) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > 1 << 24:
                    yield _pieces(rows, batch.schema.field(0).type)
                    rows, held = [], 0
            yield _pieces(rows, batch.schema.field(0).type)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def _pieces(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"])


def full_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of one to four of the ``present`` lengths that sum to ``capacity``, padded with 0.

    Every length is combined with a few ways of dividing the rest, not with all of them.
    """
    there = np.zeros(capacity + 1, dtype=bool)
    there[present] = there[0] = True
    shares = np.linspace(0, 0.5, 9)
    a = present[:, None, None]
    b = ((capacity - a) * shares[None, :, None]).astype(np.int64)
    c = ((capacity - a - b) * shares[None, None, :]).astype(np.int64)
    patterns = np.stack(np.broadcast_arrays(a, b, c, capacity - a - b - c), axis=-1).reshape(-1, 4)
    patterns = patterns[there[patterns].all(axis=1)]
    return np.unique(np.sort(patterns, axis=1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative repeat counts whose lengths match ``counts`` in the least-squares sense."""
    used = patterns > 0
    flat, weight = patterns.ravel(), used.ravel().astype(float)
    rows = np.maximum(np.bincount(flat, weight, len(counts)), 1)
    repeats = np.zeros(len(patterns))
    for _ in range(steps):
        fitted = np.bincount(flat, np.repeat(repeats, 4) * weight, len(counts))
        step = np.where(used, ((counts - fitted) / rows)[patterns], 0).sum(axis=1) / np.maximum(used.sum(axis=1), 1)
        repeats = np.maximum(repeats + step, 0)
    return repeats


class _Plan:
    """Rows of ``length, rank, count, sequence, offset``: the pieces of a length numbered from
    ``rank`` on go to the sequences from ``sequence`` on, one each, at ``offset``."""

    def __init__(self, counts: np.ndarray):
        self.left, self.rank, self.rows, self.sequences = counts.copy(), np.zeros_like(counts), [], 0

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.rows.append((length, self.rank[length], count, sequence, offset))
        self.rank[length] += count
        self.left[length] -= count


def plan_packing(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where to put ``counts[n]`` pieces of each length n, up to ``capacity``; see :class:`_Plan`."""
    plan = _Plan(counts.astype(np.int64))
    present = np.flatnonzero(counts)
    patterns = full_patterns(present[present > 0], capacity)
    repeats = fit_repeats(patterns, counts)
    for i in np.argsort(-repeats, kind="stable"):
        parts = [int(n) for n in patterns[i] if n]
        times = min(int(round(repeats[i])), *(int(plan.left[n]) // parts.count(n) for n in parts))
        if times > 0:
            offset = 0
            for n in parts:
                plan.place(n, times, plan.sequences, offset)
                offset += n
            plan.sequences += times
    _pack_rest(plan, capacity)
    return np.array(plan.rows, dtype=np.int64).reshape(-1, 5)


def _pack_rest(plan: _Plan, capacity: int) -> None:
    """Longest pieces first, each into the fullest sequence that still takes it."""
    open_runs: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, count)
    free: list[int] = []

    def add(space: int, first: int, count: int) -> None:
        if space:
            if space not in open_runs:
                insort(free, space)
            open_runs.setdefault(space, []).append((first, count))

    for length in range(capacity, 0, -1):
        while left := int(plan.left[length]):
            at = bisect_left(free, length)
            if at < len(free):
                space = free[at]
                first, count = open_runs[space].pop()
                if count > left:
                    open_runs[space].append((first + left, count - left))
                    count = left
                if not open_runs[space]:
                    del open_runs[space], free[at]
                plan.place(length, count, first, capacity - space)
                add(space - length, first, count)
            else:  # open sequences for all that are left and fill each with this length
                each = capacity // length
                count, first = max(1, left // each), plan.sequences
                filled = min(each, left)
                for i in range(filled):
                    plan.place(length, count, first, i * length)
                plan.sequences += count
                add(capacity - filled * length, first, count)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` for each row's ``length`` (1 to ``capacity``).

    ``pieces`` must give the same rows each time it is read, and have ``doc_id`` and ``piece``.
    Sequences are filled from offset 0 without gaps.  The driver sees only the histogram, at most
    ``capacity x SLICES`` counts.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = pieces.select(*kept, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)).cast("int").alias("_slice"))
    table = np.zeros((capacity + 1, SLICES), dtype=np.int64)
    counts = numbered.groupBy("length", "_slice").count().toPandas()
    table[counts["length"], counts["_slice"]] = counts["count"]
    starts = table.cumsum(axis=1) - table
    plan = plan_packing(table.sum(axis=1), capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast((starts, plan))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        starts, plan = shared.value
        rank = starts[length, part] + number.to_numpy() - 1
        bits = int(plan[:, 1].max()).bit_length() + 1 if len(plan) else 1
        row = plan[np.searchsorted((plan[:, 0] << bits) + plan[:, 1], (length.to_numpy() << bits) + rank, side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + rank - row[:, 1], "offset": row[:, 4]})

    order = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")
    numbered = numbered.withColumn("_number", F.row_number().over(order))
    return numbered.withColumn("_place", placed("length", "_slice", "_number")).select(*kept, "_place.*")
