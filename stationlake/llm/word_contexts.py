"""Restaurants for the tokens that follow each word.

Every pair of neighbouring tokens belongs to one part of the work, chosen by
its first word, and a word that opens many pairs is spread over several parts
by the second one.  So a part sees all pairs of its restaurants' dishes and
seats them alone.  Pairs travel as packed columns, a few bytes for each token;
sums by text come back the same way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

END = b"\n"  # no word holds white space
# What a task holds in memory at a time: tokens of one part, and bytes of texts (a longer text stands alone).
PART_TOKENS = 2_000_000
TEXT_BYTES = 8_000_000
DISCOUNT, STRENGTH = 0.75, 1.0
BURN_IN, SAMPLES = 2, 2
# Sums of scores travel in steps of a thousandth.
STEPS = 1000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)

ROUTED = ("part int, batch long, pairs binary, keys array<long>, "
          "texts array<struct<row_id:long,doc_id:long,n_tokens:long,n_common:long,common_base:double>>")
SCORED = "batch long, sums binary, rare array<struct<row_id:long,key:long,own:double,fresh:double>>"


def word_key(word: bytes) -> int:
    """A signed 64-bit number for a word."""
    value = xxh3_64_intdigest(word)
    return value - (value >> 63 << 64)


def seat(guests: np.ndarray, pull: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables that a Chinese restaurant process opens for each dish.

    ``pull`` weighs a new table against the customers already seated.
    Customers enter in groups that grow with those present, so that a dish
    with millions of them takes a few dozen draws.
    """
    tables = np.minimum(guests, 1)
    seated = tables.copy()
    active = np.flatnonzero(guests > seated)
    while len(active):
        now, opened, weight = seated[active], tables[active], pull[active]
        group = np.minimum(np.maximum(now // 2, 1), guests[active] - now)
        tables[active] += draw.binomial(group, weight / (weight + now - discount * opened))
        seated[active] += group
        active = active[seated[active] < guests[active]]
    return tables


def pack(*columns: np.ndarray) -> bytes:
    """Unsigned 32-bit columns of one length as compressed bytes."""
    planes = [np.ascontiguousarray(column, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for column in columns]
    return ZstdCompressor(level=1).compress(b"".join(planes))


def unpack(data: bytes, columns: int) -> list[np.ndarray]:
    planes = np.frombuffer(ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 4, -1)
    return [np.ascontiguousarray(plane.T).view("<u4").ravel() for plane in planes]


@dataclass(frozen=True)
class Menu:
    """Common words by their number, from 1; number 0 stands for all others.

    ``counts`` are a word's training tokens, which are as many as those that
    follow it, ``chance`` its probability in the parent restaurant, and
    ``opened`` the tables in its own restaurant, 0 before they are known.  The pairs that a word opens
    go over ``spread`` parts.
    """

    keys: np.ndarray
    counts: np.ndarray
    spread: np.ndarray
    chance: np.ndarray
    opened: np.ndarray

    def served(self, chance: np.ndarray, opened: np.ndarray) -> Menu:
        """The menu after the restaurants were seated."""
        return replace(self, chance=np.r_[self.chance[0], chance], opened=np.r_[0, opened])


def first_menu(keys: np.ndarray, counts: np.ndarray, tokens: int, distinct: int) -> Menu:
    """A menu to start from: words are as likely as they are frequent."""
    others = max(tokens - counts.sum(), 1) / max(distinct - len(keys), 1)
    counts = np.r_[0, counts]
    return Menu(np.r_[0, keys], counts, 1 + 2 * counts // PART_TOKENS, np.r_[others, counts[1:]] / max(tokens, 1),
                np.zeros_like(counts))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of texts that fit into memory as tokens."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
        start = 0
        while start < len(ends):
            room = TEXT_BYTES + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, room, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _route(shared, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Split the token pairs of each batch by part; sizes and baseline sums of its texts go with the first one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        menu = shared.value
        order = np.argsort(menu.keys[1:]) + 1
        known, spread, base = menu.keys[order], menu.spread, np.log10(menu.counts + 1.0)
        for batch in _pieces(batches):
            numbers: defaultdict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            texts = [[*(text.as_py() or b"").lower().split(), END] for text in batch["text"]]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
            keys = np.fromiter(map(word_key, numbers), np.int64, len(numbers))
            codes = np.zeros(len(keys), np.int64)
            if len(known):
                spot = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                codes = np.where(known[spot] == keys, order[spot], 0)
            before = np.r_[numbers[END], words[:-1]]  # an end stands before each text, too
            spot = keys.view(np.uint64)
            part = ((spot % np.uint64(parts))[before].astype(np.int64)
                    + (spot >> np.uint64(20)).astype(np.int64)[words] % spread[codes][before]) % parts
            starts = np.cumsum(sizes) - sizes
            facts = pa.StructArray.from_arrays(
                [batch["row_id"], batch["doc_id"], pa.array(sizes), pa.array(np.add.reduceat((codes > 0).astype(np.int64)[words], starts)),
                 pa.array(np.add.reduceat(base[codes][words], starts))], ["row_id", "doc_id", "n_tokens", "n_common", "common_base"])

            # A text's place in the batch and whether the model learns from it, in one number.
            first = batch["row_id"][0].as_py()
            row = np.repeat((batch["row_id"].to_numpy() - first) * 2 + batch["learn"].to_numpy(zero_copy_only=False), sizes)
            by_part = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
            edges = np.r_[0, np.flatnonzero(np.diff(part[by_part])) + 1, len(part)]
            pairs, others = [], []
            for start, stop in zip(edges, edges[1:]):
                at = by_part[start:stop]
                left, right = before[at], words[at]
                pairs.append(pack(codes[left], codes[right], np.diff(row[at], prepend=0) & 0xFFFFFFFF))
                others.append(np.r_[keys[left[codes[left] == 0]], keys[right[codes[right] == 0]]])
            ends = np.cumsum([0, *map(len, others)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[by_part[edges[:-1]]].astype(np.int32)), pa.array(np.full(len(pairs), first)), pa.array(pairs, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(others))),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, np.full(len(pairs), len(facts))].astype(np.int32)), facts)],
                ["part", "batch", "pairs", "keys", "texts"])
    return run


def route(texts: DataFrame, menu: Menu, tokens: int) -> DataFrame:
    """Bring the pairs of each restaurant together.  The result is read twice, so it is kept on the executors' disks."""
    parts = max(1, -(-tokens // PART_TOKENS))
    shared = texts.sparkSession.sparkContext.broadcast(menu)
    routed = texts.mapInArrow(_route(shared, parts), ROUTED).repartitionById(parts, F.col("part"))
    return routed.persist(StorageLevel.DISK_ONLY)


@dataclass
class Pairs:
    """Token pairs of one batch: numbers and keys of both words, and the text of each."""

    left: np.ndarray
    right: np.ndarray
    left_key: np.ndarray
    right_key: np.ndarray
    row: np.ndarray
    learn: np.ndarray

    def codes(self) -> np.ndarray:
        """One number for each pair of words."""
        mixed = self.left_key.view(np.uint64) * _SPREAD
        return (mixed ^ mixed >> np.uint64(29)) + self.right_key.view(np.uint64)


def read_pairs(data: bytes, others: np.ndarray, menu: Menu) -> Pairs:
    left, right, steps = unpack(data, 3)
    row = np.cumsum(steps, dtype=np.uint32).astype(np.int64)
    left_key, right_key = menu.keys[left], menu.keys[right]
    split = np.count_nonzero(left == 0)
    left_key[left == 0], right_key[right == 0] = others[:split], others[split:]
    return Pairs(left, right, left_key, right_key, row >> 1, row & 1 == 1)


class Followers:
    """The restaurants of one part, as arrays over the distinct training pairs."""

    def __init__(self, batches: Iterator[Pairs], menu: Menu):
        columns = [np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int64, np.int64, np.int64)]
        found = [columns]
        for pairs in batches:
            codes = pairs.codes()[pairs.learn]
            codes, first, counts = np.unique(codes, return_index=True, return_counts=True)
            at = np.flatnonzero(pairs.learn)[first]
            found.append([codes, counts, *(column[at] for column in (pairs.left_key, pairs.right_key, pairs.left, pairs.right))])
        codes, counts, left_key, right_key, left, right = map(np.concatenate, zip(*found))
        self.codes, first, place = np.unique(codes, return_index=True, return_inverse=True)
        self.counts = np.bincount(place, counts, len(self.codes)).astype(np.int64)
        self.dishes, self.chance = right_key[first], menu.chance[right[first]]
        self.contexts, first_pair, self.place = np.unique(left_key[first], return_index=True, return_inverse=True)
        self.number = left[first][first_pair].astype(np.int64)
        # Restaurants spread over several parts have their totals on the menu.
        self.shared = menu.spread[self.number] > 1
        here = np.bincount(self.place, self.counts, len(self.contexts))
        self.total = np.where(self.shared, menu.counts[self.number], here)
        self.share = here / self.total
        self.opened = np.where(self.shared, menu.opened[self.number], 0)
        self.tables = np.minimum(self.counts, 1)

    def fresh(self) -> np.ndarray:
        """The weight of a new table in each restaurant."""
        here = np.bincount(self.place, self.tables, len(self.contexts))
        return STRENGTH + DISCOUNT * np.where(self.opened > 0, self.opened, here / self.share)

    def samples(self, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Seat all customers anew, again and again; yields the predictions of each seating after the first few."""
        draw = np.random.default_rng(seed)
        for turn in range(BURN_IN + SAMPLES):
            self.tables = seat(self.counts, self.fresh()[self.place] * self.chance, DISCOUNT, draw)
            if turn >= BURN_IN:
                yield ((self.counts - DISCOUNT * self.tables) / (STRENGTH + self.total[self.place]),
                       self.fresh() / (STRENGTH + self.total))


def _rows(batches: Iterator[pa.RecordBatch]) -> list[tuple[int, bytes, np.ndarray]]:
    """The rows of a part, which is a partition of its own: batch, pairs and keys."""
    return [(first, data, keys.values.to_numpy()) for batch in batches
            for first, data, keys in zip(batch["batch"].to_pylist(), batch["pairs"].to_pylist(), batch["keys"])]


def _seat(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tables for each dish of a part, and those opened in restaurants that are spread over parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        menu, rows = shared.value, _rows(batches)
        followers = Followers((read_pairs(data, keys, menu) for _, data, keys in rows), menu)
        for _ in followers.samples(len(rows)):
            pass
        dishes, place = np.unique(followers.dishes, return_inverse=True)
        guests = np.bincount(place, followers.tables, len(dishes)).astype(np.int64)
        opened = np.bincount(followers.place, followers.tables, len(followers.contexts)).astype(np.int64)[followers.shared]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[dishes, followers.contexts[followers.shared]]), pa.array(np.r_[guests, np.zeros_like(opened)]),
             pa.array(np.r_[np.zeros_like(guests), opened])], ["key", "guests", "opened"])
    return run


def seat_followers(routed: DataFrame, menu: Menu) -> DataFrame:
    """Per training word: its tables in all restaurants, and the tables of its own one if that is spread over parts."""
    shared = routed.sparkSession.sparkContext.broadcast(menu)
    return (routed.select("batch", "pairs", "keys").mapInArrow(_seat(shared), "key long, guests long, opened long")
            .groupBy("key").agg(F.sum("guests").alias("guests"), F.sum("opened").alias("opened")))


def _score(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of the scores of common words for each text; for other words, what their restaurant says of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        menu, rows = shared.value, _rows(batches)
        everywhere = np.where(menu.spread > 1, (STRENGTH + DISCOUNT * menu.opened) / (STRENGTH + menu.counts), 1.0)
        followers = Followers((read_pairs(data, keys, menu) for _, data, keys in rows), menu)
        own, fresh = (np.r_[sum(values) / SAMPLES, 0.0] for values in zip(*followers.samples(len(rows))))
        for first, data, keys in rows:
            pairs = read_pairs(data, keys, menu)
            codes = pairs.codes()
            spot = np.searchsorted(followers.codes, codes)
            seated = (np.r_[followers.codes, np.uint64(0)][spot] == codes) & (spot < len(followers.codes))
            mine = np.where(seated, own[spot], 0.0)
            new = everywhere[pairs.left]
            new[seated] = fresh[followers.place[spot[seated]]]
            # Pairs that the training texts lack: their first word may have a restaurant all the same.
            unseen = np.flatnonzero(~seated)
            spot = np.searchsorted(followers.contexts, pairs.left_key[unseen])
            seated = (np.r_[followers.contexts, 0][spot] == pairs.left_key[unseen]) & (spot < len(followers.contexts))
            new[unseen[seated]] = fresh[spot[seated]]
            common = pairs.right > 0
            texts, score = pairs.row[common], np.log10(mine[common] + new[common] * menu.chance[pairs.right[common]])
            starts = np.flatnonzero(np.diff(texts, prepend=-1))
            sums = np.rint(np.add.reduceat(score, starts) * -STEPS) if len(starts) else score
            rare = pa.StructArray.from_arrays(
                [pa.array(pairs.row[~common] + first), pa.array(pairs.right_key[~common]), pa.array(mine[~common]), pa.array(new[~common])],
                ["row_id", "key", "own", "fresh"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([first], pa.int64()), pa.array([pack(np.diff(texts[starts], prepend=0), sums)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, len(rare)], pa.int32()), rare)], ["batch", "sums", "rare"])
    return run


def score_followers(routed: DataFrame, menu: Menu) -> DataFrame:
    """Score all tokens, given the word before; ``add_up`` turns the packed sums into one row for each text."""
    shared = routed.sparkSession.sparkContext.broadcast(menu)
    return routed.select("batch", "pairs", "keys").mapInArrow(_score(shared), SCORED)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((first, data) for batch in batches for first, data in zip(batch[0].to_pylist(), batch[1].to_pylist()))
    for first, group in groupby(rows, itemgetter(0)):
        total = np.zeros(0)
        for _, data in group:
            steps, sums = unpack(data, 2)
            texts = np.cumsum(steps, dtype=np.int64)
            if len(texts) and texts[-1] >= len(total):
                total = np.pad(total, (0, texts[-1] + 1 - len(total)))
            total[texts] += sums
        yield pa.RecordBatch.from_arrays([pa.array(first + np.arange(len(total))), pa.array(total / -STEPS)], ["row_id", "common_score"])


def add_up(scored: DataFrame) -> DataFrame:
    """The summed scores of each text's common words."""
    return (scored.select("batch", "sums").repartition("batch").sortWithinPartitions("batch")
            .mapInArrow(_add_up, "row_id long, common_score double"))
