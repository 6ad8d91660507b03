"""A prefix trie of conversations, with totals rolled up from every branch.

Logged conversations often start alike.  Every distinct opening of turns is a
node; its parent is the opening without the last turn.  What the branches
below a node hold is added up by centroid decomposition: a tree is split at
the node that halves it, the parts are summed in the same way, and the total
below that node is added to all nodes on the way from it to the top.  So long
chains cost no more than bushy trees.

Subtrees that fit into a task are summed there.  Their totals then go up to
the few large nodes above them along the turns of one of their conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.staging import narrow_join, stage

# Logged turns below a node that one task sums up, a node for each at most.
TASK_TURNS = 200_000
KEY = "struct<depth: int, a: long, b: long>"
SUMS = f"key {KEY}, n_leaves long, saved_tokens long"
NOTHING = hashlib.sha256(b"").hexdigest()


def openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's openings: ``conv_id, key, parent, n_bytes, turns_left``.

    ``key`` is the depth and a 128-bit hash of the turns so far; the empty
    opening comes first.  Only numbers are sorted, never texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("said"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    everyone = said.select("conv_id") if conversations is None else said.select("conv_id").union(conversations.select("conv_id"))
    none = F.lit(None).cast("long")
    starts = everyone.where("conv_id IS NOT NULL").distinct().select(
        "conv_id", F.lit(0).alias("said"), none.alias("turn"), none.alias("a"), none.alias("b"), F.lit(0).cast("long").alias("n_bytes"))
    order = Window.partitionBy("conv_id").orderBy("said", "turn", "a", "b")
    placed = starts.unionByName(said).withColumn("depth", F.row_number().over(order) - 1)
    mixed = placed.withColumns({name: F.when(F.col("said") == 0, 0).otherwise(F.xxhash64("depth", name)) for name in "ab"})
    so_far = mixed.withColumns({f"{name}_all": F.bit_xor(name).over(order.rowsBetween(Window.unboundedPreceding, 0)) for name in "ab"})
    key = F.struct("depth", F.col("a_all").alias("a"), F.col("b_all").alias("b"))
    above = F.struct((F.col("depth") - 1).alias("depth"), F.col("a_all").bitwiseXOR(F.col("a")).alias("a"),
                     F.col("b_all").bitwiseXOR(F.col("b")).alias("b"))
    turns_left = F.count(F.lit(1)).over(Window.partitionBy("conv_id")) - F.col("depth")
    return so_far.select("conv_id", key.alias("key"), F.when(F.col("depth") > 0, above).alias("parent"), "n_bytes",
                         turns_left.alias("turns_left"))


def subtree_sums(parents: list[int], weights: list[int], values: list[tuple[int, int]]) -> list[list[int]]:
    """Sums of ``values`` over the subtree of every node of a forest, by centroid decomposition.

    ``parents`` gives each node's parent by number, or -1; ``weights`` the
    size of each subtree by any measure that every node adds to.
    """
    children: list[set[int]] = [set() for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].add(node)
    weights = list(weights)
    parts = [node for node, parent in enumerate(parents) if parent < 0]
    # Each split: the part's top, the way from there to its centroid, the parts below the centroid.
    splits: list[tuple[int, list[int], list[int]]] = []
    while parts:
        top = parts.pop()
        way, half = [top], weights[top] / 2
        while (heavy := next((child for child in children[way[-1]] if weights[child] >= half), None)) is not None:
            way.append(heavy)
        centroid = way.pop()
        below = list(children[centroid])
        parts += below
        splits.append((top, way, [centroid, *below]))
        if way:
            children[way[-1]].discard(centroid)
            for node in way:
                weights[node] -= weights[centroid]
            parts.append(top)
    sums = [[0, 0] for _ in parents]
    whole: dict[int, tuple[int, int]] = {}
    for top, way, (centroid, *below) in reversed(splits):
        first, second = values[centroid]
        for part in below:
            first, second = first + whole[part][0], second + whole[part][1]
        for node in (*way, centroid):
            sums[node][0] += first
            sums[node][1] += second
        rest = whole.get(top, (0, 0)) if way else (0, 0)
        whole[top] = first + rest[0], second + rest[1]
    return sums


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add subtree sums to nodes that arrive sorted by ``top``; a whole subtree is held at most."""
    def solve(nodes: pa.Table) -> list[pa.RecordBatch]:
        keys, parents = ([*zip(*(nodes[side].combine_chunks().field(part).to_pylist() for part in ("depth", "a", "b")))]
                         for side in ("key", "parent"))
        place = {key: number for number, key in enumerate(keys)}
        values = list(zip(nodes["leaf"].to_pylist(), nodes["saved"].to_pylist()))
        sums = subtree_sums([place.get(parent, -1) for parent in parents], nodes["weight"].to_pylist(), values)
        leaves, saved = (pa.array([found[part] for found in sums], pa.int64()) for part in (0, 1))
        return nodes.select(["key"]).append_column("n_leaves", leaves).append_column("saved_tokens", saved).to_batches()

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held else table
        last = held["top_id"][-1].as_py() if len(held) else None
        open_rows = pc.equal(held["top_id"], last)
        finished = held.filter(pc.invert(open_rows))
        if len(finished):
            yield from solve(finished)
            held = held.filter(open_rows)
    if held and len(held):
        yield from solve(held)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksum of the sorted ids at each node, without holding them: rows arrive sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, conv_id in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            if key != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield _ends_batch(done, batch.schema)
    if digest:
        yield _ends_batch([(node, digest.hexdigest())], batch.schema)


def _ends_batch(done: list[tuple[dict, str]], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([node for node, _ in done], schema.field("key").type),
                                       pa.array([checksum for _, checksum in done], pa.string())], ["key", "ends_sha256"])


def _sums_of_large(rows: DataFrame, large: DataFrame, nodes: DataFrame, small_sums: DataFrame) -> DataFrame:
    """Subtree sums of the nodes that are too large for a task: ``key, n_leaves, saved_tokens``.

    The value of each node belongs to the smallest conversation that passes
    it.  Along the turns of that conversation it is added to all nodes above.
    """
    own = nodes.join(F.broadcast(large), "key", "left_semi").select("conv_id", "key", F.col("leaf").alias("n"), F.col("saved").alias("s"))
    tops = nodes.join(F.broadcast(large.withColumnRenamed("key", "parent")), "parent", "left_semi").join(
        F.broadcast(large), "key", "left_anti").join(small_sums, "key").select("conv_id", "key", F.col("n_leaves").alias("n"),
                                                                              F.col("saved_tokens").alias("s"))
    passed = narrow_join(rows.select("conv_id", "key"), large, "key", "left_semi")
    along = passed.join(own, ["conv_id", "key"], "left").unionByName(tops)
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("key.depth")).rowsBetween(Window.unboundedPreceding, 0)
    carried = along.select("key", *[F.coalesce(F.sum(name).over(upwards), F.lit(0)).alias(name) for name in ("n", "s")])
    return narrow_join(carried, large, "key", "left_semi").groupBy("key").agg(F.sum("n").alias("n_leaves"),
                                                                             F.sum("s").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS) -> DataFrame:
    """Every distinct opening of the logged conversations, with totals of the openings that go on from it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered
    by number, null first, and repeated numbers by what is said.  A null role
    or text is empty, and rows without a conversation id are left out.
    ``conversations`` may name the ids of all conversations, also of those
    without turns.

    Returns one row per node: ``conv_id`` (smallest conversation that starts
    like this), ``depth`` in turns, ``parent_conv_id`` (null for the empty
    opening on top), ``n_convs`` (conversations that start like this),
    ``n_children``, ``n_leaves`` (openings below, itself included, that
    nothing goes on from), ``saved_tokens`` (bytes of text that the subtree
    stores once instead of once per conversation) and ``ends_sha256``
    (checksum of the sorted ids of conversations that end here, comma-joined).
    """
    rows = stage(openings(turns, conversations), "openings")
    counted = stage(rows.groupBy("key", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.sum("turns_left").alias("weight")), "trie-nodes")
    below = counted.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stage(counted.join(below, "key", "left").select(
        "key", "parent", "conv_id", "n_convs", "weight", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")), "trie")

    large = stage(nodes.where(F.col("weight") > task_turns).select("key"), "large-nodes")
    small = narrow_join(nodes, large, "key", "left_anti")
    # The topmost small node on the way of a conversation is the top of every small subtree it passes.
    tops = narrow_join(rows.select("conv_id", "key"), large, "key", "left_anti").groupBy("conv_id").agg(F.min("key").alias("top"))
    sums = stage(small.join(tops, "conv_id").select(F.xxhash64("top").alias("top_id"), "key", "parent", "leaf", "saved", "weight")
                 .repartition("top_id").sortWithinPartitions("top_id").mapInArrow(_summed, SUMS), "subtree-sums")
    sums = sums.unionByName(_sums_of_large(rows, large, nodes, sums))

    ends = (rows.where("turns_left = 1").select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(_ends, f"key {KEY}, ends_sha256 string"))
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "key").join(ends, "key", "left").join(above, "parent", "left").select(
        "conv_id", F.col("key.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
