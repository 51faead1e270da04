"""A quality classifier: boosted trees over simple statistics of a document."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveytab.llm.trees import Trees, fit_trees

#: Labelled documents used for fitting at most; those with the smallest hashed ids are taken.
TRAINING_ROWS = 20_000
#: A document passes when its score reaches this.
PASS_SCORE = 0.7

_SIGNS = [b"!", b"?", b".", b",", b"#$%&*", b"|<>{}[]\\/_=+~^@", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n", b":;-()'\""]


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe the form of a text, not its subject; an empty text has zeros."""
    data = (text or "").encode("utf-8", "replace")
    words = (text or "").split()
    if not words:
        return [0.0] * (len(_SIGNS) + 13)
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    n = len(words)
    sizes = np.fromiter(map(len, words), np.float64, n)
    ends = np.fromiter((not w[-1].isalnum() for w in words), np.float64, n)
    return [
        *(float(bytes_seen[list(signs)].sum()) for signs in _SIGNS),
        float(bytes_seen[128:].sum()),
        np.log1p(n),
        float(sizes.mean()),
        float(sizes.std()),
        float(sizes.max()),
        len(counts) / n,
        len(counts) / np.sqrt(n),
        max(counts.values()) / n,
        float(ends.mean()),
        sum(map(str.isupper, words)) / n,
        np.log1p(len(lines)),
        len(set(lines)) / len(lines),
        n / len(lines),
    ]


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], dtype=np.float64).reshape(len(texts), len(_SIGNS) + 13)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never used for fitting; a null id counts as an empty one."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees:
    """Fit on documents whose ``labels.quality`` is known and whose id is not held out.

    At most ``training_rows`` labelled ids are used.  An id labelled more than once counts with
    the mean of its labels, and null labels or ids are left out.  With no labels every score
    is a half.
    """
    known = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.avg("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    statistics = F.pandas_udf(lambda texts: pd.Series(list(_features(texts))), "array<double>")
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "quality", statistics("text").alias("x"))
    table = rows.toPandas().sort_values("doc_id", kind="stable")
    x = np.array(table["x"].tolist(), dtype=np.float64).reshape(len(table), len(_SIGNS) + 13)
    return fit_trees(x, table["quality"].to_numpy(np.float64))


def quality_score(text: Column, model: Trees) -> Column:
    """Probability that a text is good, from 0 to 1; null counts as an empty text."""
    return F.pandas_udf(lambda texts: pd.Series(model.probability(_features(texts))), "double")(text)
