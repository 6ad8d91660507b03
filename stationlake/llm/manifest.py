"""A Merkle tree over a dataset, with a proof for every row.

Each row is a leaf, each group of rows a tree, and the trees' tops are the
leaves of one last tree.  A manifest that keeps only the root can later tell
whether a row is the one that was published: its digest and its proof must
lead to the root.

Nodes are worked off in the order of their labels (level, place).  A node
posts its digest to its parent in a priority queue ordered by the parent's
label, so a parent finds all its children's digests when its turn comes.  A
sweep in reverse order then hands each node the part of the proof that lies
above it.  A task works on a few levels over a bounded run of nodes; between
such steps, shuffles carry the queue.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.llm.ordering import group_key, running_sums
from stationlake.llm.staging import stage

# Children of a node.
FANOUT = 8
# Levels that one task builds at a time, and the nodes below them.
LEVELS = 4
RUN = FANOUT**LEVELS

PROOF = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))
NODES = "tree string, place long, nodes long, digest string"

Step = tuple[str, str]


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes, and a dash for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def levels_above(nodes: int) -> int:
    """Levels between so many nodes and the single one on top of them."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def send_up(leaves: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digests of all nodes up to ``levels`` above a run of leaves, by level and place."""
    digests = {(0, place): digest for place, digest in enumerate(leaves)}
    # Messages: the label of the parent, then the place and digest of the child.
    queue = [(1, place // FANOUT, place, digest) for place, digest in enumerate(leaves)] if levels else []
    while queue:
        level, place = label = queue[0][:2]
        children = []
        while queue and queue[0][:2] == label:
            children.append(heappop(queue)[3])
        digests[label] = hashlib.sha256("".join(children).encode()).hexdigest()
        if level < levels:
            heappush(queue, (level + 1, place // FANOUT, place, digests[label]))
    return digests


def send_down(digests: dict[tuple[int, int], str], levels: int, above: list[Step]) -> list[list[Step]]:
    """The proof of each leaf, given the proof of the top node."""
    received = {(levels, 0): above}
    for level, place in sorted(digests, reverse=True):
        if not level:
            break
        suffix = received.pop((level, place))
        places = range(place * FANOUT, (place + 1) * FANOUT)
        children = [digests[level - 1, child] for child in places if (level - 1, child) in digests]
        for number, child in enumerate(places[:len(children)]):
            received[level - 1, child] = [("".join(children[:number]), "".join(children[number + 1:])), *suffix]
    return [received[0, place] for place in range(len(received))]


def _in_order(run: pa.Table) -> tuple[pa.Table, list[str], int]:
    """A run of nodes by place, their digests, and the levels to build on them."""
    run = run.take(np.argsort(run["place"].to_numpy()))
    return run, run["digest"].to_pylist(), min(levels_above(run["nodes"][0].as_py()), LEVELS)


def _top(run: pa.Table) -> pa.Table:
    run, digests, levels = _in_order(run)
    return pa.table({"tree": run["tree"][:1], "place": [run["place"][0].as_py() // RUN],
                     "nodes": [-(-run["nodes"][0].as_py() // RUN)], "digest": [send_up(digests, levels)[levels, 0]]})


def _proofs(columns: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add the proof of each node of a run, and the digest on top of its tree."""
    def run(nodes: pa.Table, top: pa.Table) -> pa.Table:
        nodes, leaves, levels = _in_order(nodes)
        digests = send_up(leaves, levels)
        above = [(step["left"], step["right"]) for step in (top["proof"][0].as_py() if len(top) else [])]
        apex = top["apex"][0].as_py() if len(top) else digests[levels, 0]
        found = send_down(digests, levels, above)
        offsets = np.r_[0, np.cumsum([len(proof) for proof in found])].astype(np.int32)
        sides = [pa.array([step[side] for proof in found for step in proof], pa.string()) for side in (0, 1)]
        proofs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(sides, ["left", "right"]))
        return nodes.select(columns).append_column("proof", proofs).append_column("apex", pa.array([apex] * len(nodes)))
    return run


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The nodes at every ``LEVELS`` levels, from the leaves to one node for each tree."""
    steps = [leaves]
    while (steps[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        runs = steps[-1].select("tree", "place", "nodes", "digest").groupBy("tree", F.floor(F.col("place") / RUN))
        steps.append(stage(runs.applyInArrow(_top, NODES), "tree-nodes"))
    return steps


def _descend(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``proof`` and ``apex``, given those of the top node of each tree (none: it is a root)."""
    for nodes in reversed(steps):
        schema = T.StructType([*nodes.schema.fields, T.StructField("proof", PROOF), T.StructField("apex", T.StringType())])
        runs = nodes.groupBy("tree", F.floor(F.col("place") / RUN).alias("run"))
        tops = above.select("tree", "place", "proof", "apex").groupBy("tree", F.col("place").alias("run"))
        above = runs.cogroup(tops).applyInArrow(_proofs(nodes.columns), schema)
    return above


def _tree(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """Number the leaves of each ``tree`` and build the nodes above them."""
    placed = running_sums(leaves, "tree", order, place=F.lit(1))
    return _climb(stage(placed.withColumn("place", F.col("place") - 1).withColumnRenamed("place_total", "nodes"), "leaves"))


def merkle_manifest(leaves: DataFrame, digest_col: str = "leaf", group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a digest.

    The rows of a group are ordered by id, null first; rows that share an id
    are ordered by digest.  While several nodes remain, every eight in a row
    become one, the last ones also if there are fewer.  The group's last node
    is its subroot.  Subroots, ordered by group as text with null first, make
    the root in the same way.  A proof has one step for each level from the
    leaf to the root: the digests to the ``left`` and to the ``right`` of the
    node, joined.  ``fold`` follows it.  An empty table gives an empty one.
    All other columns come along.
    """
    names = [name for name in leaves.columns if name not in ("subroot", "root", "proof")]
    rows = leaves.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"),
                         group_key(F.col(f"`{group_col}`")).alias("tree"), F.col(f"`{id_col}`").alias("id"),
                         F.col(f"`{digest_col}`").alias("digest"))
    # Ordering samples its input first, so the digests are made once beforehand.
    groups = _tree(stage(rows, "digests"), ["id", "digest"])
    subroots = _tree(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    no_more = leaves.sparkSession.createDataFrame([], T.StructType().add("tree", "string").add("place", "long")
                                                  .add("proof", PROOF).add("apex", "string"))
    tops = stage(_descend(subroots, no_more).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"),
                                                    "proof", F.col("digest").alias("apex"), F.col("apex").alias("root")), "subroots")
    root = tops.agg(F.min("root")).first()[0]
    return _descend(groups, tops).select("row.*", F.col("apex").alias("subroot"), F.lit(root).alias("root"), "proof")
