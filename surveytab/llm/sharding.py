"""Shards of nearly equal bytes, by histogram sort.

Rows are ordered by a key made from their text.  The boundaries between shards are found by
counting the exact bytes below candidate keys over all partitions, and looking closer only where
a boundary is not yet good enough.  The rows themselves then move once.

Texts that alone would fill a noticeable part of a shard are placed first, the largest where
most room is, and the boundaries then share out the room that is left.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveytab.llm.storage import stored

KEY_BITS = 63
#: Bits that each round of counting adds to the candidate keys: 512 candidates per open boundary.
STEP_BITS = 9
#: Low bits of a key come from the row's id, so that a text repeated very often can be divided.
ID_BITS = 24
#: Tasks that number the rows of one shard side by side.
SLICES = 64


def order_key(text: Column, row_id: Column) -> Column:
    """Non-negative 63-bit key: equal texts are neighbours, in the order of their hashed ids."""
    low = (1 << ID_BITS) - 1
    high = F.shiftrightunsigned(F.xxhash64(text), 1).bitwiseAND(F.lit(((1 << KEY_BITS) - 1) ^ low))
    return high.bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(low)))


def text_part(key: Column) -> Column:
    """What the keys of equal texts have in common."""
    return F.shiftright(key, ID_BITS)


def place_large(keys: DataFrame, shards: int, tolerance: float) -> tuple[dict[int, int], list[float]]:
    """Shards of the texts whose rows together exceed ``tolerance`` of a shard, and the room left in each shard.

    There are fewer than ``shards / tolerance`` such texts.  Equal ones go together, unless they
    would fill more than a shard; those are left to the boundaries, which can divide them.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    each = total / shards
    texts = keys.groupBy(text_part(F.col("key")).alias("text")).agg(F.sum("size").alias("size"))
    large = texts.where(F.col("size") > tolerance * each)
    placed, room = {}, [each] * shards
    for row in sorted(large.where(F.col("size") <= each).collect(), key=lambda r: (-r["size"], r["text"])):
        shard = max(range(shards), key=room.__getitem__)
        placed[row["text"]] = shard
        room[shard] -= row["size"]
    return placed, [max(r, 0.0) for r in room]


def find_splitters(keys: DataFrame, room: list[float], tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin, for rows with ``key`` and ``size``.

    Shards get bytes in proportion to their ``room``.

    Each round counts the exact bytes below 512 candidates inside the range of every open
    boundary, at most ``512 x (shards - 1)`` sums, and closes a boundary whose nearest candidate
    is within ``tolerance`` of a shard's size.  Coarse candidates come first; they do not part
    equal texts.  Once no bits are left the nearest candidate is taken.
    """
    total, found, shards = None, {}, len(room)
    parts = [below / (sum(room) or 1) for below in accumulate(room)]
    ranges = {boundary: (0, 0) for boundary in range(1, shards)}  # boundary -> key prefix, bytes below it
    for depth in range(0, KEY_BITS, STEP_BITS):
        fine, coarse = KEY_BITS - depth - STEP_BITS, KEY_BITS - depth
        rows = keys if not depth else keys.where(F.shiftright("key", coarse).isin({prefix for prefix, _ in ranges.values()}))
        sums = rows.groupBy(F.shiftright("key", fine).alias("cell")).agg(F.sum("size").alias("bytes")).collect()
        cells = sorted((row["cell"], row["bytes"]) for row in sums)
        total = sum(size for _, size in cells) if total is None else total
        for boundary, (prefix, below) in list(ranges.items()):
            target, inner = total * parts[boundary - 1], (prefix << STEP_BITS, below)
            nearest = inner
            for cell, size in cells:
                if cell >> STEP_BITS != prefix:
                    continue
                if below <= target:
                    inner = (cell, below)
                nearest = min(nearest, (cell, below), (cell + 1, below + size), key=lambda c: abs(c[1] - target))
                below += size
            if abs(nearest[1] - target) <= tolerance * sum(room) / shards or not fine:
                found[boundary] = nearest[0] << fine
                del ranges[boundary]
            else:
                ranges[boundary] = inner
        if not ranges:
            break
    return [found[boundary] for boundary in sorted(found)]


def shard_by_bytes(df: DataFrame, size: Column, key: Column, shards: int, tolerance: float = 0.002) -> DataFrame:
    """All rows and columns of ``df`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in it).

    ``size`` gives a row's bytes and ``key`` its place in the order (see :func:`order_key`); both
    must depend on the row alone.  Columns of ``df`` named ``shard`` or ``slot`` are replaced.  An
    empty table stays empty.  Rows that agree in their whole key stay in one shard.
    """
    kept = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    rows = df.select(key.alias("key"), size.cast("long").alias("size"), F.struct(*kept).alias("row"))
    keys = stored(rows.select("key", "size"), "shard-keys")
    placed, room = place_large(keys, shards, tolerance)
    places = df.sparkSession.createDataFrame(sorted(placed.items()), "text long, placed int")

    def with_place(rows: DataFrame) -> DataFrame:
        return rows.withColumn("text", text_part(F.col("key"))).join(F.broadcast(places), "text", "left")  # under shards / tolerance rows

    splitters = find_splitters(with_place(keys).where("placed is null"), room, tolerance)
    keys, rows = with_place(keys), with_place(rows)

    between = reduce(add, [(F.col("key") >= F.lit(s)).cast("int") for s in splitters], F.lit(0))
    place = [F.coalesce("placed", between).alias("shard"), F.pmod("key", F.lit(SLICES)).cast("int").alias("slice")]
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = keys.select(*place).groupBy("shard", "slice").count().select(
        "shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "slice").orderBy("key")
    return (
        rows.select("key", "row", *place)
        .withColumn("number", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "slice"])  # at most shards x SLICES rows
        .select("row.*", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
    )
