"""Near-duplicate documents by b-bit MinHash.

Every text becomes the set of its word shingles.  The minima of many hash
functions over that set are cut into bands, and documents that share a band
are candidates.  Of each minimum only the low bits are kept and packed; the
share of equal bits, corrected for values that agree by chance, estimates
the similarity of two candidates.  Candidates that are similar enough by
that estimate form families, and inside a family links are confirmed on the
full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.components import connected_components
from stationlake.llm.staging import narrow_join, stage
from stationlake.llm.words import shingles, word_hashes

# A pair at similarity 0.8 shares none of 40 bands of 6 minima once in 190,000 times.
BANDS, BAND_ROWS = 40, 6
MINIMA = BANDS * BAND_ROWS
LOW_BITS = 2
# How far the estimate may fall below the threshold: four standard deviations at 240 minima.
SLACK = 0.125
# Documents of one bucket or family that a task compares with each other.
BLOCK = 1024

_draw = np.random.default_rng(20240501)
_FACTOR = (_draw.integers(0, 2**32, (MINIMA, 1), dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_OFFSET = _draw.integers(0, 2**32, (MINIMA, 1), dtype=np.uint64).astype(np.uint32)
_PAIR_MASK = np.uint8(0b01010101)

SKETCH = "doc_id long, n_shingles long, digest binary, bits binary, bands array<long>"


def minima(values: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingle hashes."""
    high = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 2**32 - 1, np.uint32)
    for start in range(0, len(high), 256):
        np.minimum(least, (high[start:start + 256] * _FACTOR + _OFFSET).min(axis=1), out=least)
    return least


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """Rows of minima as rows of packed two-bit values."""
    low = (least & np.uint32(3)).astype(np.uint8).reshape(len(least), -1, 4)
    return low[..., 0] | low[..., 1] << 2 | low[..., 2] << 4 | low[..., 3] << 6


def estimate(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others, corrected for chance agreement."""
    differ = bits ^ others
    unequal = np.bitwise_count((differ | differ >> 1) & _PAIR_MASK).sum(axis=1)
    chance = 0.5**LOW_BITS
    return ((1 - unequal / MINIMA) - chance) / (1 - chance)


def band_keys(least: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each row of minima."""
    rows = least.reshape(len(least), BANDS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for column in range(BAND_ROWS):
        key = (key ^ rows[..., column]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def _sketches(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, digests, least = [], [], [], []
            for doc_id, data in zip(batch[0].to_pylist(), batch[1]):
                values = shingles(word_hashes(data.as_py()), shingle_words)
                if len(values):
                    ids.append(doc_id)
                    sizes.append(len(values))
                    digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                    least.append(minima(values))
            if ids:
                table = np.stack(least)
                keys = pa.array(band_keys(table).ravel())
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * BANDS), keys)
                bits = [row.tobytes() for row in pack_low_bits(table)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(bits, pa.binary()), bands], ["doc_id", "n_shingles", "digest", "bits", "bands"])
    return run


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join everything reachable among ``count`` items, at most ``count - 1`` of them.

    ``near(item, others)`` tells which of ``others`` are linked to ``item``.
    """
    found: list[tuple[int, int]] = []
    rest = np.arange(count)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            item = reached.pop()
            hit = near(item, rest)
            linked = rest[hit].tolist()
            found += [(item, other) for other in linked]
            reached += linked
            rest = rest[~hit]
    return found


def _candidates(least_estimate: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links inside each bucket by estimated similarity; rows arrive sorted by bucket."""
    def bucket_links(ids: np.ndarray, bits: np.ndarray) -> list[tuple[int, int]]:
        links = spanning_links(len(ids), lambda item, rest: estimate(bits[item], bits[rest]) >= least_estimate)
        return [(int(ids[a]), int(ids[b])) for a, b in links]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            block = np.stack([batch[0].to_numpy(), batch[1].to_numpy()], axis=1)
            ids = batch[2].to_numpy()
            bits = np.frombuffer(b"".join(batch[3].to_pylist()), np.uint8).reshape(len(ids), -1)
            if held:
                block, ids, bits = (np.concatenate(pair) for pair in zip(held, (block, ids, bits)))
            starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]).any(axis=1)])
            links = []
            for start, end in zip(starts[:-1], starts[1:]):
                if end - start > 1:
                    links += bucket_links(ids[start:end], bits[start:end])
            last = starts[-1]
            held = block[last:], ids[last:], bits[last:]
            yield _link_batch(links)
        if held and len(held[1]) > 1:
            yield _link_batch(bucket_links(held[1], held[2]))
    return run


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def in_blocks(rows: DataFrame, key: str, item: str, block: int = BLOCK) -> DataFrame:
    """Deal the rows of each ``key`` into parts so that any two of its rows meet in some part.

    Keys of up to ``block`` rows are one part.  Larger ones are cut into
    blocks, and every pair of blocks is a part, so that no task holds more
    than about two blocks.  The column ``part`` tells the parts of a key apart.
    """
    large = stage(rows.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > block), "large-groups")
    blocks = F.ceil(F.col("_rows") / block).cast("int")
    own = F.pmod(F.xxhash64(item), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda other: other != own)
    parts = F.transform(others, lambda other: F.least(other, own).cast("long") * blocks + F.greatest(other, own))
    dealt = narrow_join(rows, large, key, "left")
    return dealt.withColumn("part", F.explode(F.coalesce(parts, F.array(F.lit(0).cast("long"))))).drop("_rows")


def _confirmed(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links of one part of a family whose full sets are similar enough."""
    def run(family: pa.Table) -> pa.Table:
        ids = family["doc_id"].to_pylist()
        sets = [np.frombuffer(data, np.uint64) for data in family["shingles"].to_pylist()]
        sizes = np.array([len(values) for values in sets])
        universe, place = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        mark = np.zeros(len(universe), np.uint8)

        def near(item: int, rest: np.ndarray) -> np.ndarray:
            own = place[starts[item]:starts[item] + sizes[item]]
            mark[own] = 1
            shared = np.add.reduceat(mark[place], starts, dtype=np.int64)[rest]
            mark[own] = 0
            return 100 * shared >= percent * (sizes[item] + sizes[rest] - shared)

        return pa.Table.from_batches([_link_batch([(ids[a], ids[b]) for a, b in spanning_links(len(ids), near)])])
    return run


def _full_sets(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(word_hashes(data.as_py()), shingle_words).tobytes() for data in batch[3]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())],
                                             ["family", "part", "doc_id", "shingles"])
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % similar (Jaccard).

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (smallest doc_id reachable over links, itself
    included) and ``kept`` (the document is its component's smallest).  A
    text with fewer words than a shingle has its word sequence as the only
    shingle.  Null texts and texts without words have no shingles and no
    links.  Rows without an id come back unlinked, with a null component,
    and are kept.  Only the two named columns are read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    named = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    sketches = stage(named.mapInArrow(_sketches(shingle_words), SKETCH), "sketches")

    # Documents with equal sets are one class, represented by its smallest id.
    classes = stage(sketches.groupBy("digest").agg(F.min("doc_id").alias("first_id"),
                                                   F.min_by(F.struct("bits", "bands"), "doc_id").alias("sketch")),
                    "classes")
    banded = classes.select(F.explode("sketch.bands").alias("band"), F.col("first_id").alias("doc_id"), "sketch.bits")
    candidates = (in_blocks(banded, "band", "doc_id").select("band", "part", "doc_id", "bits")
                  .repartition("band", "part").sortWithinPartitions("band", "part")
                  .mapInArrow(_candidates(percent / 100 - SLACK), "a long, b long"))
    families = stage(connected_components(candidates).select(F.col("node").alias("doc_id"),
                                                             F.col("component").alias("family")), "families")

    members = stage(in_blocks(families, "family", "doc_id"), "family-parts")
    sets = (narrow_join(named, members, "doc_id").select("family", "part", "doc_id", "text")
            .mapInArrow(_full_sets(shingle_words), "family long, part long, doc_id long, shingles binary"))
    links = sets.groupBy("family", "part").applyInArrow(_confirmed(percent), "a long, b long")
    components = connected_components(links).select(F.col("node").alias("first_id"), "component")

    labelled = classes.select("digest", "first_id").join(components, "first_id", "left")
    grouped = (sketches.select("doc_id", "n_shingles", "digest").join(labelled, "digest").groupBy("doc_id")
               .agg(F.max("n_shingles").alias("n_shingles"),
                    F.min(F.coalesce("component", "first_id")).alias("component_id")))
    return (texts.select("doc_id").join(grouped, "doc_id", "left")
            .select("doc_id", F.coalesce("n_shingles", F.lit(0).cast("long")).alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
