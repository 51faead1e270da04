import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveytab.llm import language_model
from surveytab.llm.language_model import END, LEVEL_BITS, LanguageModel, filter_segment, fit_language_model, score_texts, word_counts
from surveytab.llm.storage import stored
from tests.llm.rows import ODD, documents, prose


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), END]


def plain_scores(learned, texts, resolution):
    """The model with exact counts in dictionaries."""
    words, pairs = Counter(), Counter()
    for text in map(tokens, learned):
        words.update(text)
        pairs.update(zip([None, *text], text))
    total, distinct = sum(words.values()), len(words)
    least = max(1, total / 2**resolution)
    once, twice = (sum(n == i for n in pairs.values()) for i in (1, 2))
    discount = max(0.5, once / (once + 2 * twice)) if once else 0.5
    level = {p: int(math.log2(n / least)) for p, n in pairs.items() if n >= least}
    means = {i: np.mean([pairs[p] for p in level if level[p] == i]) for i in set(level.values())}
    pairs = {p: means[level[p]] if p in level else n for p, n in pairs.items()}  # rare ones count exactly
    taken, followers = Counter(), Counter()
    for p in pairs:
        taken[p[0]] += pairs[p]
        followers[p[0]] += 1
    out = []
    for text in map(tokens, texts):
        base = [(words[w] + 0.5) / (total + 0.5 * (distinct + 1)) for w in text]
        score = 0.0
        for before, w, p in zip([None, *text], text, base):
            context = max(len(learned) if before is None else words[before], taken[before])
            left = 1 - (taken[before] - discount * followers[before]) / context if followers[before] else 1
            share = (pairs[before, w] - discount) / context if (before, w) in pairs else 0
            score += math.log10(share + left * p)
        out.append((len(text), sum(words[w] > 0 for w in text), sum(map(math.log10, base)), score))
    return out


@pytest.mark.parametrize("part_tokens", [None, 300])
@pytest.mark.parametrize("resolution", [23, 9])
def test_equals_counts_in_dictionaries(spark, monkeypatch, resolution, part_tokens):
    monkeypatch.setattr(language_model, "PART_TOKENS", part_tokens or language_model.PART_TOKENS)
    learned = [prose(60, i % 50) for i in range(80)] + [t for _, t in ODD]
    texts = [prose(60, i) for i in range(40, 70)] + [t for _, t in ODD]
    corpus = documents(spark, list(enumerate(learned)))
    counts = stored(word_counts(corpus), "counts")
    model = fit_language_model(corpus, counts, resolution)
    got = score_texts(documents(spark, list(enumerate(texts))), F.col("doc_id"), counts, model).orderBy("key").collect()
    expected = plain_scores(learned, texts, resolution)
    assert [(r.n_tokens, r.n_known) for r in got] == [e[:2] for e in expected]
    assert [r.base_score for r in got] == pytest.approx([e[2] for e in expected])
    assert [r.score for r in got] == pytest.approx([e[3] for e in expected])


def test_bigrams_too_rare_for_the_filter_still_count(spark):
    corpus = documents(spark, [(i, f"a{i % 150} b{i % 150} c{i % 150}") for i in range(200)])
    counts = stored(word_counts(corpus), "counts")
    model = fit_language_model(corpus, counts, resolution=5)
    texts = documents(spark, [(0, "a1 b1 c1"), (1, "a1 b2 c3")])
    held, mixed = score_texts(texts, F.col("doc_id"), counts, model).orderBy("key").collect()
    assert held.base_score == pytest.approx(mixed.base_score)
    assert held.score > mixed.score + 2


def test_bigrams_take_little_room_between_tasks(spark):
    corpus = documents(spark, [(i, " ".join(f"w{i * j % 997}" for j in range(1, 200))) for i in range(300)])
    model = fit_language_model(corpus, stored(word_counts(corpus), "counts"), resolution=12)
    room = model.bigrams.agg(F.sum("size").alias("pairs"), F.sum(F.length("packed")).alias("bytes")).first()
    assert room.pairs > 20_000
    assert room.bytes < 5 * room.pairs


def test_filter_holds_every_level_and_little_else():
    keys, levels = np.arange(2000) * 7919, np.arange(2000) % 4 + 1
    size = int(levels.sum()) * LEVEL_BITS
    model = LanguageModel(np.zeros(0), np.zeros(0), 0, 0, means=np.zeros(6), segment_bits=size)
    model.segments = np.tile(filter_segment(keys, levels, size), 64)
    found = model.levels(keys)
    assert (found == levels).all()
    assert not model.levels(keys + 3).any()


def test_probabilities_of_followers_sum_to_one(spark):
    corpus = documents(spark, [(i, prose(30, i % 9)) for i in range(30)])
    counts = stored(word_counts(corpus), "counts")
    model = fit_language_model(corpus, counts)
    words = np.arange(len(model.words))
    p = 10 ** model.word_log(model.counts)
    unseen = 0.5 / (model.tokens + 0.5 * (model.distinct + 1))
    sums = []
    for before in range(len(model.context)):
        level = model.levels(np.full(len(words), before) << 32 | words)
        share = np.where(level > 0, model.means[level] - model.discount, 0) / model.context[before]
        sums.append(share.sum() + model.left[before] * (p.sum() + unseen))
    assert sums == pytest.approx([1] * len(sums))


def test_empty_tables_and_other_columns(spark):
    none = documents(spark, [])
    counts = stored(word_counts(none), "counts")
    model = fit_language_model(none, counts)
    assert score_texts(none, F.col("doc_id"), counts, model).count() == 0
    more = documents(spark, ODD).withColumns({"row": F.lit("x"), "key": F.lit(1), "score": F.lit(None), "word": F.lit(2)})
    scored = score_texts(more, F.col("doc_id"), counts, model).collect()
    assert len(scored) == len(ODD) and all(r.n_known == 0 and r.score == 0 for r in scored)  # one unseen token has all the mass
