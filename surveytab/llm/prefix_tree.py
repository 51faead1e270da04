"""The tree of shared beginnings of conversations, with totals over the subtree of every node.

A node is a distinct sequence of first turns.  Totals over subtrees are rolled up by centroids: a
large component of the tree is split at the node that has at least half of its weight below it
while none of its children has.  The total of the part below goes to all nodes on the path from the
centroid to the top of the component, and the pieces are split again.  Each piece has at most half the
weight, so a tree of any shape and depth takes a few rounds, until every piece fits in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveytab.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
ROOT = b""
#: Nodes of a component that one task sums alone.
LOCAL_NODES = 1000
_PATHS = "conv_id long, depth long, node binary, parent binary, words long, last boolean"


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each beginning of each conversation, from rows sorted by conversation and turn."""
    now, depth, prefix = None, 0, ROOT
    held = None  # the latest turn; whether it is the last one shows in the next row
    for batch in batches:
        out = []
        for conv_id, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words"))):
            if held:
                out.append((*held, conv_id != now))
            if conv_id != now:
                now, depth, prefix = conv_id, 0, ROOT
            parent, depth = prefix, depth + 1
            prefix = hashlib.md5(parent + turn).digest()
            held = (conv_id, depth, prefix, parent, words)
        yield _rows(out)
    if held:
        yield _rows([(*held, True)])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "depth": pa.int64(), "node": pa.binary(), "parent": pa.binary(), "words": pa.int64(), "last": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words, last`` for every turn: the node it leads to and the one before."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    return ordered.select("conv_id", "digest", "words").mapInArrow(_prefixes, _PATHS)


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of consecutive rows of one node."""
    for batch in batches:
        pieces = []
        for node, conv_id in zip(*(batch.column(c).to_pylist() for c in ("node", "conv_id"))):
            if not pieces or pieces[-1][0] != node:
                pieces.append((node, conv_id, []))
            pieces[-1][2].append(str(conv_id))
        columns = [pa.array([p[0] for p in pieces], pa.binary()), pa.array([p[1] for p in pieces], pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([",".join(p[2]) for p in pieces], pa.string())], ["node", "first", "ids"])


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined pieces of each node, taken up one after another."""
    now, sha = None, None
    for batch in batches:
        out = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node != now:
                if sha:
                    out.append((now, sha.hexdigest()))
                now, sha = node, hashlib.sha256()
            else:
                sha.update(b",")
            sha.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.string())], ["node", "ends_sha256"])
    if sha:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([sha.hexdigest()])], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the ascending ids of the conversations that end at a node.

    Ids are first joined into pieces in as many tasks as there are, so that a node where very many
    conversations end sends few rows to the task that takes its digest.
    """
    ordered = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ordered.mapInArrow(_list_members, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(_digest_members, "node binary, ends_sha256 string")


def _sum_upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of whole components, whose rows come deepest first: a node is complete when it is read."""
    part, below = None, {}
    for batch in batches:
        out = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("part", "node", "parent", "leaves", "saved"))):
            if row[0] != part:
                part, below = row[0], {}
            leaves, saved = below.pop(row[1], (0, 0))
            leaves, saved = leaves + row[3], saved + row[4]
            above = below.get(row[2], (0, 0))
            below[row[2]] = above[0] + leaves, above[1] + saved
            out.append((row[1], leaves, saved))
        columns = [pa.array([o[i] for o in out], k) for i, k in enumerate((pa.binary(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["node", "leaves", "saved"])


def subtree_totals(nodes: DataFrame, paths: DataFrame, local_nodes: int = LOCAL_NODES) -> DataFrame:
    """``node, leaves, saved``: the columns ``leaves`` and ``saved`` of ``nodes`` summed over subtrees.

    ``nodes`` has a row per node with its ``parent``, ``depth``, a member ``conv_id``, the ``part``
    (the node at the top of its tree) and ``weight``, the number of turns of all members from the
    node on.  ``paths`` has the node of each member at each depth.
    """
    added, done, large = [], [], nodes
    while True:
        size = large.groupBy("part").agg(F.count("*").alias("size"))
        large = large.join(size, "part")
        done.append(stored(large.where(F.col("size") <= local_nodes).drop("size"), "small-parts"))
        large = stored(large.where(F.col("size") > local_nodes).drop("size"), "large-parts")
        if large.isEmpty():
            break
        large, path = _split(large, paths)
        added.append(path)
    pieces = done[0]
    for piece in done[1:]:
        pieces = pieces.unionByName(piece)
    ordered = pieces.repartition("part").sortWithinPartitions("part", F.desc("depth")).select("part", "node", "parent", "leaves", "saved")
    sums = ordered.mapInArrow(_sum_upwards, "node binary, leaves long, saved long")
    for path in added:
        sums = sums.unionByName(path)
    return sums.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _split(large: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut every component at its centroid; returns the pieces, and what is added to the nodes above.

    A centroid stays as a piece of its own with what its subtree adds to it.
    """
    tops = large.groupBy("part").agg(F.max("weight").alias("whole"))
    heavy = large.join(tops, "part").where(F.col("weight") * 2 >= F.col("whole"))
    centroids = stored(heavy.groupBy("part").agg(F.min(F.struct("weight", "node", "depth", "conv_id")).alias("c")).select(
        "part", F.col("c.node").alias("centroid"), F.col("c.depth").alias("at"), F.col("c.conv_id").alias("through"), F.col("c.weight").alias("taken")
    ), "centroids")
    # Every node below a centroid has a member that passes through the centroid and one of its children.
    members = paths.join(centroids.select(F.col("centroid").alias("node"), "part"), "node").select("conv_id", "part", F.col("depth").alias("at"))
    children = paths.join(members, "conv_id").where(F.col("depth") == F.col("at") + 1).select("conv_id", "part", "at", F.col("node").alias("child"))
    passing = members.join(children, ["conv_id", "part", "at"], "left")
    marked = stored(large.join(passing, ["conv_id", "part"], "left").withColumn("below", F.coalesce(F.col("depth") >= F.col("at"), F.lit(False))), "marked-parts")
    totals = marked.where("below").groupBy("part").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    cut = centroids.join(totals, "part")
    # The path from the centroid to the top of its component; nodes above the top are in no component.
    above = cut.select("part", "at", F.col("through").alias("conv_id"), "leaves", "saved", "taken").join(paths.select("conv_id", "depth", "node"), "conv_id")
    above = above.where(F.col("depth") < F.col("at")).join(large.select("part", "node"), ["part", "node"]).select("part", "node", "leaves", "saved", "taken")
    above = stored(above, "centroid-paths")
    alone = F.col("below") & (F.col("depth") == F.col("at"))
    pieces = marked.join(above.select("part", "node", "taken"), ["part", "node"], "left").select(
        F.when(alone, F.col("node")).when(F.col("below"), F.col("child")).otherwise(F.col("part")).alias("part"),
        "node", "parent", "depth", "conv_id", "leaves", "saved",
        F.when(alone, F.lit(1)).otherwise(F.col("weight") - F.coalesce("taken", F.lit(0))).alias("weight"),
    )
    own = marked.where(alone).select("part", "node", F.col("leaves").alias("l"), F.col("saved").alias("s")).join(totals, "part")
    own = own.select("node", (F.col("leaves") - F.col("l")).alias("leaves"), (F.col("saved") - F.col("s")).alias("saved"))
    return pieces, own.unionByName(above.select("node", "leaves", "saved"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, local_nodes: int = LOCAL_NODES) -> DataFrame:
    """One row per node of the tree of shared beginnings of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` (``conv_id``) may name more members, which have no turns.  A node is told by
    ``depth`` and its smallest member ``conv_id``; ``n_convs`` counts its members, ``n_children`` and
    ``n_leaves`` the nodes after it and the childless ones in its subtree.  ``saved_tokens`` is what
    storing every shared turn once saves in words, over the subtree.  ``ends_sha256`` is the digest
    of the ascending, comma-joined ids of the conversations that end here.

    Turns are taken by ``turn``, nulls first, and equal ones by their content; null roles and texts are
    empty.  Rows without a ``conv_id`` are left out, other columns are ignored, and without
    any conversation the tree has no row.
    """
    paths = stored(conversation_paths(turns), "conversation-paths")
    ends = paths.where("last").select("conv_id", F.col("depth").alias("length"), "node")
    members = ends.select("conv_id", "node")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where(F.col("conv_id").isNotNull()).distinct()
        members = members.unionByName(named.join(ends, "conv_id", "left_anti").withColumn("node", F.lit(ROOT)))
    members = stored(members, "conversation-ends")

    shared = paths.join(ends.select("conv_id", "length"), "conv_id").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    nodes = stored(shared, "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tops = paths.where("depth = 1").select("conv_id", F.col("node").alias("part"))
    n = F.coalesce("n_children", F.lit(0))
    nodes = stored(nodes.join(children, "node", "left").join(above, "parent", "left").join(tops, "conv_id").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", n.alias("n_children"), "part", "weight",
        (n == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    ), "linked-nodes")
    totals = subtree_totals(nodes.select("part", "node", "parent", "depth", "conv_id", "weight", "leaves", "saved"), paths, local_nodes)

    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").crossJoin(
        nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    )
    first = F.when(F.col("depth") == 1, root.select("conv_id").scalar()).otherwise(F.col("parent_conv_id"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "leaves", "saved"]
    below = nodes.drop("leaves", "saved").join(totals, "node").withColumn("parent_conv_id", first).select(*columns)
    top = root.withColumns({
        "node": F.lit(ROOT), "depth": F.lit(0).cast("long"), "parent_conv_id": F.lit(None).cast("long"),
        "leaves": F.coalesce("leaves", F.lit(1)), "saved": F.coalesce("saved", F.lit(0)),
    }).select(*columns)
    none = F.lit(hashlib.sha256().hexdigest())
    return top.unionByName(below).join(end_digests(members), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
