"""Cutting Arrow columns of texts into words, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
#: Byte translation that lower-cases A-Z and nothing else.
LOWER_CASE = bytes.maketrans(_UPPER, _LOWER)
#: The same, with every ASCII character but letters and digits made a space.
ALPHANUMERIC = bytes(
    LOWER_CASE[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
SEED = 42
#: Bytes of text that are cut at once, unless one text alone is longer.
CHUNK_BYTES = 1 << 23


@dataclass
class Words:
    """Words of the rows of ``batch``: row ``i`` has ``codes[starts[i]:starts[i + 1]]``.

    Code ``c`` is a word whose 64-bit hash is ``hashes[c]``, the same that Spark's ``xxhash64``
    gives the word, as a signed integer.
    """

    batch: pa.RecordBatch
    starts: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray

    def rows(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def _cut(batch: pa.RecordBatch, texts: pa.Array) -> Words:
    lists = pc.ascii_split_whitespace(texts)
    values, offsets = lists.values, np.asarray(lists.offsets)
    filled = pc.greater(pc.binary_length(values), 0)  # white space at either end leaves empty words
    before = np.r_[0, np.cumsum(np.asarray(filled), dtype=np.int64)]
    coded = values.filter(filled).dictionary_encode()
    hashes = (xxhash.xxh64_intdigest(w, SEED) for w in coded.dictionary.cast(pa.binary()).to_pylist())
    return Words(batch, before[offsets], np.asarray(coded.indices), np.fromiter(hashes, np.uint64, len(coded.dictionary)).view(np.int64))


def release_unused() -> None:
    """Give freed memory back to the system: a worker process lives on between tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # also trims what numpy has freed


def _translated(texts: pa.Array, translation: bytes) -> pa.Array:
    """``texts``, null ones empty, after ``translation`` of their bytes; only these are copied, not the column around them."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = data.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes().translate(translation) if data else b""
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))


def cut_words(
    batches: Iterable[pa.RecordBatch], translation: bytes = LOWER_CASE, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Words]:
    """Words between ASCII white space of the column ``text``, after ``translation`` of its bytes.

    Null texts have no words.  ``chunk_bytes`` of text are cut at once, unless one text alone is longer.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        ends, at = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64), 0
        while at < len(texts):
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + chunk_bytes, "right")))
            yield _cut(batch.slice(at, upto - at), _translated(texts.slice(at, upto - at), translation))
            at = upto
        release_unused()
