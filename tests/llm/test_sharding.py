import random
from bisect import bisect_left
from collections import defaultdict

from pyspark.sql import functions as F

from surveytab.llm.sharding import find_splitters, order_key, shard_by_bytes
from tests.llm.rows import ODD, documents, prose


def shards(df, count, **options):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    return shard_by_bytes(df, size, order_key(F.col("text"), F.col("doc_id")), count, **options)


def sizes_and_slots(rows):
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.shard] += len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return size


def test_sizes_are_near_equal_and_slots_have_no_gaps(spark):
    texts = [(i, prose(20 + i % 50, i)) for i in range(2000)]
    rows = shards(documents(spark, texts), 6).collect()
    size = sizes_and_slots(rows)
    assert sorted((r.doc_id, r.text) for r in rows) == sorted(texts)
    assert len(size) == 6 and max(size.values()) < 1.02 * min(size.values())


def test_a_text_in_a_third_of_the_rows_is_divided(spark):
    texts = [(i, "very frequent text" if i % 3 == 0 else prose(3, i)) for i in range(3000)]
    size = sizes_and_slots(shards(documents(spark, texts), 8).collect())
    assert len(size) == 8 and max(size.values()) < 1.03 * min(size.values())


def test_equal_texts_stay_together_where_sizes_allow(spark):
    texts = [(i, prose(40, i % 500)) for i in range(2000)]
    places = defaultdict(set)
    for r in shards(documents(spark, texts), 4, tolerance=0.05).collect():
        places[r.text].add(r.shard)
    assert all(len(p) == 1 for p in places.values())


def test_rows_that_are_large_against_a_shard(spark):
    texts = [(i, prose(3000 if i % 50 == 0 else 30, i % 380)) for i in range(400)]
    rows = shards(documents(spark, texts), 5).collect()
    size, places = sizes_and_slots(rows), defaultdict(set)
    for r in rows:
        places[r.text].add(r.shard)
    assert len(size) == 5 and max(size.values()) < 1.01 * min(size.values())
    assert all(len(p) == 1 for p in places.values())


def test_splitters_equal_those_of_a_full_sort(spark):
    dice = random.Random(2)
    rows = [(dice.randrange(1 << 63), dice.randrange(1, 40)) for _ in range(3000)]
    room, below, expected = [2.0, 1.0, 3.0], 0, []
    total = sum(size for _, size in rows)
    for key, size in sorted(rows):
        if len(expected) < 2 and below + size / 2 > total * (2, 3)[len(expected)] / 6:
            expected.append(key)
        below += size
    found = find_splitters(spark.createDataFrame(rows, "key long, size long"), room, 0)
    order = sorted(key for key, _ in rows)
    assert [bisect_left(order, f) for f in found] == [bisect_left(order, e) for e in expected]


def test_odd_rows(spark):
    rows = shards(documents(spark, ODD).withColumns({"slot": F.lit("old"), "row": F.lit(1), "key": F.lit(2)}), 3).collect()
    sizes_and_slots(rows)
    assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted(ODD, key=str)
    assert {(r.row, r.key) for r in rows} == {(1, 2)}
    assert shards(documents(spark, []), 3).count() == 0
