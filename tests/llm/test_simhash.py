import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from surveytab.llm import simhash
from tests.llm.rows import ODD, documents, words


def by_hand(text):
    parts = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(rows):
    values = sorted({v for _, v in rows})
    group = {v: {v} for v in values}
    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
    least = {}
    for doc_id, v in rows:
        if doc_id is not None:
            least[id(group[v])] = min(doc_id, least.get(id(group[v]), doc_id))
    return sorted(((doc_id, v, least.get(id(group[v]))) for doc_id, v in rows), key=str)


def test_fingerprints(spark):
    texts = [t for _, t in ODD] + ["Two words", "A b C d a B c"]
    assert [simhash.fingerprint(t) for t in texts] == [by_hand(t) for t in texts]


def test_distances_on_bit_planes():
    dice = np.random.default_rng(3)
    values = dice.integers(0, 2**63, 200, dtype=np.uint64)
    for i in range(0, 198, 3):  # neighbours one to three bits away
        values[i + 1] = values[i] ^ np.uint64(1 << int(dice.integers(64)))
        values[i + 2] = values[i + 1] ^ np.uint64((1 << int(dice.integers(64))) | (1 << int(dice.integers(64))))
    for radius in (0, 1, 2, 3, 6):
        expected = [[(int(a) ^ int(b)).bit_count() <= radius for b in values] for a in values]
        assert (simhash.near_pairs(values, radius) == np.array(expected)).all()


def test_a_tile_without_near_pairs_is_abandoned_early():
    values = np.random.default_rng(4).integers(0, 1 << 63, 1000, dtype=np.uint64)
    near, read = simhash._compare(values, 2)
    assert read < 40 and (near == np.eye(1000, dtype=bool)).all()
    close = np.unique(values[:500] & np.uint64(0xFFFF))  # values of 16 bits have no more planes to read
    assert simhash._compare(close, 2)[1] <= 16


def test_groups_equal_brute_force(spark):
    dice, texts = random.Random(5), []
    for i in range(120):
        own = words(60, i)
        for copy in range(dice.randint(1, 4)):
            changed = list(own)
            if copy:
                changed[dice.randrange(60)] = "changed"
            texts.append((len(texts), " ".join(changed)))
    texts += [(i and i + 1000, t) for i, t in ODD]
    got = simhash.near_duplicates(documents(spark, texts).withColumn("value", F.lit("clash"))).collect()
    rows = [(i, by_hand(t)) for i, t in texts]
    assert sorted(((r.doc_id, r.value % 2**64, r.component_id) for r in got), key=str) == groups_by_hand(rows)


def test_large_blocks_lose_no_link(spark, monkeypatch):
    dice = random.Random(1)
    base = dice.getrandbits(64)
    values = {base ^ sum(1 << dice.randrange(20) for _ in range(dice.randint(0, 6))) for _ in range(300)}
    values |= {dice.getrandbits(64) for _ in range(50)}
    monkeypatch.setattr(simhash, "TILE", 20)
    rows = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "value long")
    roots = {r.value % 2**64: r.root for r in simhash.group_fingerprints(rows, 2).collect()}
    expected = {v: c for _, v, c in groups_by_hand([(v, v) for v in values])}
    assert set(roots) == values
    same = {}
    for v, root in roots.items():
        assert same.setdefault(root, expected[v]) == expected[v]
    assert len(same) == len(set(expected.values()))


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ODD)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({by_hand(t) for _, t in ODD})  # no two of these are near
    assert simhash.keep_one_per_group(documents(spark, [])).count() == 0
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
