"""Finding benchmark passages in documents, reworded ones included, by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, with word counts from all documents, and a distributed
randomised SVD finds the space that a block of them spans.  Windows of each document are projected
into that space.  One is close to a passage by its cosine, or because the text around it holds most
of the passage's vector, which other words there cannot hide.  Close windows are then checked word
by word: most of the passage must appear in order, its answer included.  Very short items are
found where all their words follow one another.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Benchmark items, or parts of long ones, that share a latent space.  It has as many dimensions, so
#: each keeps its whole vector however many items the benchmark has.
ITEMS_PER_BLOCK = 256
#: Words of half a window; a window overlaps the next one by half.
HALF = 32
#: Items with fewer words are found unchanged only; reworded ones cannot be told from chance.
LEAST_WORDS = 8
#: Words at the end of a passage that are taken as its answer.
ANSWER_WORDS = 6

LEAST_COSINE = 0.6
#: Share of a passage's vector that the four halves around a window's middle hold; a copy has all of it.
LEAST_HELD = 0.6
LEAST_OVERLAP = 0.7
LEAST_ANSWER = 0.5

_WORD = re.compile(r"\w+")
LEAKS = "array<struct<item_id: {id}, cosine: double, overlap: double, word: int>>"


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for word in b:
        if match := row & places.get(word, 0):
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


@dataclass(frozen=True)
class Space:
    """Passages of one block: their words, latent vectors of length 1, and the lengths these had."""

    item_ids: list
    passages: list[list[str]]
    vectors: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray  #: row of each benchmark word in ``term_vectors``; 0 if no passage here has it
    term_vectors: np.ndarray


@dataclass(frozen=True)
class Index:
    """All benchmark words, numbered from 1, the short items by their rarest word, and the blocks of passages."""

    terms: dict[str, int]
    short: dict[int, list[tuple]]  #: item_id, words, and where the rarest one stands among them
    spaces: list[Space]


def passages_of(text: str | None) -> list[list[str]]:
    """The words of an item in passages of a window's length; a short rest joins the one before."""
    words = words_of(text)
    count = max(1, round(len(words) / (2 * HALF)))
    parts = [list(p) for p in np.array_split(np.array(words, dtype=object), count)]
    return [p for p in parts if len(p) >= LEAST_WORDS]


def _document_counts(docs: DataFrame, terms: dict[str, int]) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                seen.update(terms.keys() & set(words_of(text.as_py())))
            total += batch.num_rows
        found = np.array([[terms[t], n] for t, n in seen.items()] + [[0, total]], dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["term", "n"])

    counts = np.zeros(len(terms) + 1, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row["term"]] = row["n"]
    return counts, int(counts[0])


def randomised_basis(rows: DataFrame, width: int, dimensions: int, seed: int = 7) -> np.ndarray:
    """Orthonormal basis (``width x dimensions``) of the leading right singular vectors of a sparse matrix.

    ``rows`` holds its rows as ``terms array<int>, weights array<double>``.  Every task multiplies
    its own rows with the current basis and back, and sums over tasks are taken in Spark; the
    driver only orthonormalises.  One power iteration sharpens the first random guess.
    """
    chunk = 512

    def product(basis: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for terms, weights in zip(batch.column(0), batch.column(1)):
                    at, w = np.array(terms.as_py(), dtype=np.int64), np.array(weights.as_py())
                    np.add.at(total, at, np.outer(w, w @ basis[at]))
            parts = range(0, len(total), chunk)
            yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array([total[i : i + chunk].tobytes() for i in parts])], ["at", "part"])

        def add(parts: pd.DataFrame) -> pd.DataFrame:
            total = reduce(np.add, (np.frombuffer(p) for p in parts["part"]))
            return pd.DataFrame({"at": parts["at"][:1], "part": [total.tobytes()]})

        sums = rows.mapInArrow(partial, "at long, part binary").groupBy("at").applyInPandas(add, "at long, part binary")
        result = np.zeros_like(basis)
        for row in sums.collect():
            part = np.frombuffer(row["part"]).reshape(-1, basis.shape[1])
            result[row["at"] : row["at"] + len(part)] = part
        return result

    guess = np.random.default_rng(seed).standard_normal((width, min(dimensions, width)))
    basis, _ = np.linalg.qr(product(guess))
    image = product(basis)
    basis, _ = np.linalg.qr(image)
    return basis


def fit_space(spark: SparkSession, named: list[tuple], terms: dict[str, int], weight: np.ndarray) -> Space:
    """The latent space of one block of passages (``item_id, words``), given the weight of each term."""
    own = [Counter(terms[w] for w in words) for _, words in named]
    used = np.array([0, *sorted(set().union(*own))])
    rows = np.zeros(len(weight), dtype=np.int32)
    rows[used] = np.arange(len(used))
    sparse, lengths = [], []
    for counts in own:
        vector = np.array(list(counts.values())) * weight[list(counts)]
        lengths.append(np.linalg.norm(vector))
        sparse.append((rows[list(counts)].tolist(), (vector / lengths[-1]).tolist()))
    basis = randomised_basis(spark.createDataFrame(sparse, "terms array<int>, weights array<double>"), len(used), len(sparse))
    vectors = np.array([np.array(w) @ basis[t] for t, w in sparse])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    term_vectors = (basis * weight[used, None]).astype(np.float32)
    return Space([i for i, _ in named], [w for _, w in named], vectors.astype(np.float32), np.array(lengths, np.float32), rows, term_vectors)


def fit_index(benchmark: DataFrame, docs: DataFrame) -> Index:
    """Latent spaces of all benchmark items (``item_id, text``), with word counts from one pass over ``docs``."""
    texts = sorted(((row["item_id"], row["text"]) for row in benchmark.select("item_id", "text").collect()), key=str)
    named = [(item_id, words) for item_id, text in texts for words in passages_of(text)]
    brief = [(item_id, words) for item_id, text in texts if 0 < len(words := words_of(text)) < LEAST_WORDS]
    if not named and not brief:
        return Index({}, {}, [])
    terms = {term: i for i, term in enumerate(sorted({w for _, words in named + brief for w in words}), 1)}
    counts, total = _document_counts(docs, terms)
    weight = np.log((total + 1) / (counts + 0.5)).clip(1e-3)
    weight[0] = 0
    short: dict[int, list[tuple]] = {}
    for item_id, words in brief:
        at = min(range(len(words)), key=lambda i: counts[terms[words[i]]])
        short.setdefault(terms[words[at]], []).append((item_id, words, at))
    blocks = [named[i : i + ITEMS_PER_BLOCK] for i in range(0, len(named), ITEMS_PER_BLOCK)]
    return Index(terms, short, [fit_space(benchmark.sparkSession, block, terms, weight) for block in blocks])


def _half_vectors(ids: np.ndarray, halves: np.ndarray, count: int, space: Space) -> np.ndarray:
    """Latent vector of each half window: the sum over its words.  One empty half comes first and two last."""
    sums = np.zeros((count + 3, space.term_vectors.shape[1]), dtype=np.float32)
    rows = space.rows[ids]
    known = np.flatnonzero(rows)
    for part in np.array_split(known, len(known) // 4096 + 1):
        if len(part):
            starts = np.flatnonzero(np.diff(halves[part], prepend=-1))
            sums[halves[part][starts] + 1] += np.add.reduceat(space.term_vectors[rows[part]], starts, axis=0)
    return sums


def _close_windows(halves: np.ndarray, space: Space) -> Iterator[tuple[int, int, float]]:
    """Windows close to a passage: number of the window, number of the passage, cosine."""
    for first in range(0, len(halves) - 3, 4096):
        part = halves[first : first + 4096 + 3]
        norms = np.linalg.norm(part[1:-2] + part[2:-1], axis=1, keepdims=True).clip(1e-9)
        shared = part @ space.vectors.T
        cosines = shared[1:-2] + shared[2:-1]
        held = cosines + shared[:-3] + shared[3:]
        cosines /= norms
        windows, passages = np.nonzero((cosines >= LEAST_COSINE) | (held >= LEAST_HELD * space.lengths))
        yield from zip((first + windows).tolist(), passages.tolist(), cosines[windows, passages].tolist())


def _short_items(documents: list[list[str]], ids: np.ndarray, index: Index) -> Iterator[tuple]:
    """Number of the document, item and first word of every place where a short item stands unchanged."""
    ends = np.cumsum([len(words) for words in documents])
    places = np.flatnonzero(np.isin(ids, list(index.short))) if index.short else np.zeros(0, np.int64)
    owners = np.searchsorted(ends, places, side="right")
    for place, owner in zip(places.tolist(), owners.tolist()):
        words = documents[owner]
        for item, wanted, at in index.short[int(ids[place])]:
            start = place - int(ends[owner]) + len(words) - at
            if start >= 0 and words[start : start + len(wanted)] == wanted:
                yield owner, item, start


def _search(texts: list[str | None], index: Index) -> list[list[tuple]]:
    """Leaks of each text: the best place of every item found in it."""
    documents = [words_of(text) for text in texts]
    ids, halves, owners, at = [], [], [], 0
    for owner, words in enumerate(documents):
        size = len(words) // HALF + 2  # an empty half keeps the last window inside its document
        ids.append(np.fromiter(map(index.terms.get, words, repeat(0)), np.int32, len(words)))
        halves.append(at + np.arange(len(words)) // HALF)
        owners.append(np.stack([np.full(size, owner), np.arange(size)], axis=1))
        at += size
    ids, halves, owners = np.concatenate(ids), np.concatenate(halves), np.concatenate(owners)
    found: list[dict] = [{} for _ in texts]
    for owner, item, start in _short_items(documents, ids, index):
        found[owner].setdefault(item, (item, 1.0, 1.0, start))
    for space in index.spaces:
        for window, passage, cosine in _close_windows(_half_vectors(ids, halves, at, space), space):
            owner, half = owners[window].tolist()
            start = max(0, (half - 1) * HALF)
            near, wanted = documents[owner][start : (half + 3) * HALF], space.passages[passage]
            common = common_words(wanted, near)
            overlap = common / len(wanted)
            item = space.item_ids[passage]
            if overlap >= LEAST_OVERLAP and (overlap, cosine) > found[owner].get(item, (0, 0, 0))[2:0:-1]:
                answered = common - common_words(wanted[:-ANSWER_WORDS], near)  # answer words that follow the rest
                if answered >= LEAST_ANSWER * ANSWER_WORDS:
                    found[owner][item] = (item, cosine, overlap, start)
    return [list(leaks.values()) for leaks in found]


def leak_finder(benchmark: DataFrame, docs: DataFrame) -> Callable[[Column], Column]:
    """A function of a text column that gives the leaks in it: ``item_id, cosine, overlap, word``.

    ``benchmark`` has ``item_id, text``; word counts come from all of ``docs``.  A leak says which
    item was found, how close it is, which share of its words appears in order, and near which
    word.  Each item is named once per text, at its best place.  Items of fewer than
    :data:`LEAST_WORDS` words are found unchanged only.  Null or empty texts have no leaks, and
    items without words are never found.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    index = fit_index(benchmark, docs)

    def leaks(texts: pd.Series) -> pd.Series:
        found, texts = [], list(texts)
        for first in range(0, len(texts), 256):
            found += _search(texts[first : first + 256], index)
        return pd.Series([[dict(zip(("item_id", "cosine", "overlap", "word"), leak)) for leak in row] for row in found], dtype=object)

    return F.pandas_udf(leaks, LEAKS.format(id=item_type))
