"""Perplexity under a hierarchical Pitman-Yor model of words and their spelling.

Every word is a context with a restaurant of its own for the tokens that
follow it (see ``word_contexts``).  The tables of all these are customers of
one restaurant of words, the parent they share.  Its tables are customers of
a spelling model, which makes words byte by byte: each context, up to
``DEPTH`` bytes back inside the word, is a restaurant whose tables are
customers of the next shorter context.  The seating is drawn by Gibbs
sampling, and the predictive probabilities of several samples are averaged.
A unigram model with add-one smoothing is scored alongside as a baseline.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm import word_contexts
from stationlake.llm.staging import stage
from stationlake.llm.word_contexts import END, seat, word_key

DEPTH = 6
# A context has its own restaurant if it holds more than one in this many of all symbols,
# so there are at most this many restaurants for each length.  Rarer ones sit with their parent.
RESTAURANTS = 10_000
# Words held by more than one in this many training tokens are looked up in memory, others by a join.
COMMON_WORDS = 5_000_000
DISCOUNT, STRENGTH = 0.5, 1.0
CHAINS, BURN_IN, SAMPLES = 3, 2, 2
END_CHANCE = 0.001

_SPACE = np.uint8(32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of the training texts; the row of the end also has the number of tokens in all texts."""
    for batch in batches:
        counts: Counter[bytes] = Counter({END: 0})
        seen = batch.num_rows
        for text, learn in zip(batch[0], batch[1].to_pylist()):
            words = (text.as_py() or b"").lower().split()
            seen += len(words)
            if learn:
                counts.update(words)
                counts[END] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(word_key, counts), pa.int64()), pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64()),
             pa.array([seen] + [0] * (len(counts) - 1), pa.int64())], ["key", "word", "count", "seen"])


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of words, one after another: context, next byte, and number of the word.

    A context is the bytes before, nearest first in the low bits, back to the
    space that starts the word.  The last symbol of a word is a space.
    """
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    gaps = data == _SPACE
    number = np.cumsum(gaps)[:-1] - 1
    since = np.arange(1, len(data)) - np.flatnonzero(gaps)[number]
    context = np.zeros(len(data) - 1, np.int64)
    for back in range(1, DEPTH + 1):
        before = np.r_[np.zeros(back - 1, np.int64), data[:len(data) - back].astype(np.int64)]
        context |= np.where(since >= back, before, 0) << 8 * (back - 1)
    return context, data[1:], number


def _count_symbols(discount: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Symbols of the words at each table, seated as if every word were spelled alike often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch[1].to_numpy()
            if not len(counts):
                continue
            tables = seat(counts, np.full(len(counts), discount), discount, np.random.default_rng(len(counts)))
            context, symbol, number = spell(batch[0].to_pylist())
            codes, place = np.unique(context << 8 | symbol, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes >> 8), pa.array((codes & 255).astype(np.int32)),
                 pa.array(np.bincount(place, tables[number]).astype(np.int64))], ["context", "symbol", "count"])
    return run


def own_restaurants(symbols: DataFrame) -> DataFrame:
    """Counts by the longest context that is frequent enough: ``context, symbol, count``."""
    lengths = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("length")
    shorter = F.expr("context & (shiftleft(1L, 8 * length) - 1)")
    suffixes = symbols.groupBy("context").agg(F.sum("count").alias("count")).select("context", "count", lengths)
    total = symbols.agg(F.sum("count")).first()[0] or 0
    frequent = stage(suffixes.withColumn("suffix", shorter).distinct().groupBy("suffix").agg(F.sum("count").alias("count"))
                     .where(F.col("count") * RESTAURANTS > total).select("suffix"), "restaurants")
    seated = (symbols.select("context", "symbol", "count", lengths).withColumn("suffix", shorter)
              .join(F.broadcast(frequent), "suffix")
              .groupBy("context", "symbol").agg(F.max("suffix").alias("own"), F.first("count").alias("count")))
    return seated.groupBy(F.col("own").alias("context"), "symbol").agg(F.sum("count").alias("count"))


def context_length(context: np.ndarray) -> np.ndarray:
    """Number of bytes in a context."""
    return sum((context >> 8 * back != 0).astype(np.int64) for back in range(DEPTH))


class Restaurants:
    """The seating arrangement of every context, as arrays over (context, next byte)."""

    def __init__(self, context: np.ndarray, symbol: np.ndarray, count: np.ndarray):
        codes = [context << 8 | symbol]
        for _ in range(DEPTH):
            shorter = self._parent(codes[-1])
            codes.append(np.unique(shorter))
        self.codes = np.unique(np.concatenate(codes))
        self.customers = np.zeros(len(self.codes), np.int64)
        np.add.at(self.customers, np.searchsorted(self.codes, context << 8 | symbol), count)
        self.contexts, self.place = np.unique(self.codes >> 8, return_inverse=True)
        self.length = context_length(self.codes >> 8)
        self.parent = np.searchsorted(self.codes, self._parent(self.codes))
        self.tables = np.zeros(len(self.codes), np.int64)

    @staticmethod
    def _parent(codes: np.ndarray) -> np.ndarray:
        context = codes >> 8
        keep = np.left_shift(np.int64(1), 8 * np.maximum(context_length(context) - 1, 0)) - 1
        return (context & keep) << 8 | codes & 255

    def _guests(self) -> np.ndarray:
        """Customers of each dish: those of the text and the tables of longer contexts."""
        longer = self.length > 0
        return self.customers + np.bincount(self.parent[longer], self.tables[longer], len(self.codes)).astype(np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each entry, and of a new table in each context, under the current seating."""
        guests = self._guests()
        total = np.bincount(self.place, guests, len(self.contexts))
        tables = np.bincount(self.place, self.tables, len(self.contexts))
        fresh = (STRENGTH + DISCOUNT * tables) / (STRENGTH + total)
        own = np.maximum(guests - DISCOUNT * self.tables, 0) / (STRENGTH + total[self.place])
        chance = np.zeros(len(self.codes))
        for length in range(DEPTH + 1):
            at = np.flatnonzero(self.length == length)
            above = chance[self.parent[at]] if length else 1 / 256
            chance[at] = own[at] + fresh[self.place[at]] * above
        return chance, fresh

    def sweep(self, draw: np.random.Generator) -> None:
        """Seat the customers of every dish anew, longest contexts first, given all other seats."""
        chance, _ = self.predict()
        for length in range(DEPTH, -1, -1):
            at = np.flatnonzero(self.length == length)
            if not len(at):
                continue
            guests = self._guests()[at]
            in_context = np.bincount(self.place, self.tables, len(self.contexts))[self.place[at]]
            above = chance[self.parent[at]] if length else np.full(len(at), 1 / 256)
            pull = (STRENGTH + DISCOUNT * in_context) * above
            self.tables[at] = seat(guests, pull, DISCOUNT, draw)


def _run_chains(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chain in batch[0].to_pylist():
                draw, seating = np.random.default_rng(chain), Restaurants(*shared.value)
                for turn in range(BURN_IN + SAMPLES):
                    seating.sweep(draw)
                    if turn >= BURN_IN:
                        chance, fresh = seating.predict()
                        # A context's chance of a new table is filed under the complement of the context.
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.r_[seating.codes, ~seating.contexts]), pa.array(np.r_[chance, fresh])],
                            ["code", "chance"])
    return run


class Speller:
    """The averaged model as a table of states: the longest known context after each byte."""

    def __init__(self, codes: np.ndarray, chance: np.ndarray):
        entry = codes >= 0
        order = np.argsort(~codes[~entry])
        self.contexts, fresh = ~codes[~entry][order], chance[~entry][order]
        place = np.searchsorted(self.contexts, codes[entry] >> 8)
        known = np.full((len(self.contexts), 256), np.nan)
        known[place, codes[entry] & 255] = chance[entry]
        length = context_length(self.contexts)
        following = np.zeros((len(self.contexts), 256), np.int32)
        for size in range(DEPTH + 1):
            at = np.flatnonzero(length == size)
            keep = (1 << 8 * max(size - 1, 0)) - 1
            above = known[np.searchsorted(self.contexts, self.contexts[at] & keep)] if size else np.full((len(at), 256), 1 / 256)
            known[at] = np.where(np.isnan(known[at]), fresh[at, None] * above, known[at])
        longer = self.contexts[:, None] << 8 | np.arange(256)
        for size in range(1, DEPTH + 1):
            wanted = longer & ((1 << 8 * size) - 1)
            spot = np.minimum(np.searchsorted(self.contexts, wanted), len(self.contexts) - 1)
            following = np.where((self.contexts[spot] == wanted) & (length + 1 >= size)[:, None], spot, following)
        self.scores = np.log10(known).astype(np.float32).ravel()
        self.following = (following * 256).astype(np.int32).ravel()

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 probability that the spelling model makes each word, or the end of a text."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        starts = (np.cumsum(sizes) - sizes)[order]
        alive = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
        state = np.full(len(words), self.following[32], np.int64)
        total = np.zeros(len(words))
        for step, count in enumerate(alive):
            at = state[:count] + data[starts[:count] + step]
            total[:count] += self.scores[at]
            state[:count] = self.following[at]
        result = np.empty(len(words))
        result[order] = total
        ends = np.fromiter((word == END for word in words), bool, len(words))
        return np.where(ends, np.log10(END_CHANCE), result + np.log10(1 - END_CHANCE))


def _seat_words(shared, discount: float, tables: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Seat the tables of all word contexts, given how likely the spelling model makes each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            guests, spelled = batch["guests"].to_numpy(), shared.value.score(batch["word"].to_pylist())
            seated = seat(guests, (STRENGTH + discount * tables) * 10**spelled, discount, np.random.default_rng(len(guests)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in ("key", "count", "guests", "opened")), pa.array(seated), pa.array(spelled)],
                ["key", "count", "guests", "opened", "tables", "spelled"])
    return run


def train_speller(words: DataFrame, discount: float) -> Speller:
    """Fit the spelling model to the tables of the words' restaurant."""
    spark = words.sparkSession
    symbols = stage(words.where(F.col("word") != F.lit(bytearray(END))).select("word", "guests")
                    .mapInArrow(_count_symbols(discount), "context long, symbol int, count long")
                    .groupBy("context", "symbol").agg(F.sum("count").alias("count")), "symbol-counts")
    seated = own_restaurants(symbols).toPandas()
    counts = spark.sparkContext.broadcast(tuple(seated[name].to_numpy(np.int64) for name in seated.columns))
    chains = spark.range(0, CHAINS, 1, CHAINS).mapInArrow(_run_chains(counts), "code long, chance double")
    model = chains.groupBy("code").agg(F.avg("chance").alias("chance")).toPandas()
    return Speller(model["code"].to_numpy(np.int64), model["chance"].to_numpy())


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts that ``learn`` selects.

    Tokens are the words of a text, A-Z lower-cased, and one end.  Returns one
    row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that
    occur in the training texts), ``train_tokens``, ``base_score`` (log10
    probability under add-one unigrams), ``score`` (log10 probability under
    the Pitman-Yor model, given the word before each token) and ``perplexity``
    (per token, of the latter).  Under both models a token that the training
    texts lack counts as one outcome, "any other word".  Null texts count as
    empty: they have the end only.  Repeated rows are scored, and learned
    from, one by one.  Without training texts every token is that outcome.
    """
    spark = docs.sparkSession
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = stage(texts.select("text", "learn").mapInArrow(_count_words, "key long, word binary, count long, seen long")
                    .groupBy("key", "word").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen")), "word-counts")
    words = counted.where("count > 0")
    tokens, distinct, seen = (value or 0 for value in counted.agg(F.sum("count"), F.count_if(F.col("count") > 0), F.sum("seen")).first())

    is_common = F.col("count") * COMMON_WORDS > tokens
    common = words.where(is_common).select("key", "count").toPandas().sort_values(["count", "key"], ascending=False)
    menu = word_contexts.first_menu(common["key"].to_numpy(np.int64), common["count"].to_numpy(np.int64), tokens, distinct)
    routed = word_contexts.route(texts, menu, seen)
    seats = word_contexts.seat_followers(routed, menu)
    words = stage(words.join(seats, "key"), "word-tables")
    guests, once, twice = (value or 0 for value in words.agg(
        F.sum("guests"), F.count_if(F.col("guests") == 1), F.count_if(F.col("guests") == 2)).first())
    discount = (once + 1) / (once + 2 * twice + 2)

    speller = spark.sparkContext.broadcast(train_speller(words, discount))
    seats = stage(words.mapInArrow(_seat_words(speller, discount, distinct),
                                   "key long, count long, guests long, opened long, tables long, spelled double"), "word-seats")
    tables, spelled = (value or 0 for value in seats.agg(F.sum("tables"), F.sum(F.pow(F.lit(10.0), "spelled"))).first())
    new_table = (STRENGTH + discount * tables) / (STRENGTH + guests)
    own = (F.col("guests") - discount * F.col("tables")) / (STRENGTH + guests)
    known = seats.select("key", "count", "opened", F.log10(F.col("count") + 1.0).alias("base"),
                         (own + new_table * F.pow(F.lit(10.0), "spelled")).alias("chance"))

    common = known.where(is_common).select("key", "opened", "chance").toPandas().set_index("key").loc[menu.keys[1:]]
    menu = menu.served(common["chance"].to_numpy(np.float64), common["opened"].to_numpy(np.int64))
    sizes = stage(routed.select(F.inline("texts")), "text-sizes")
    scored = stage(word_contexts.score_followers(routed, menu), "context-scores")
    routed.unpersist()

    other_word = float(new_table * max(1 - spelled, 1e-9))
    chance = F.col("own") + F.col("fresh") * F.coalesce("chance", F.lit(other_word))
    rare = (scored.select(F.inline("rare")).join(known.where(~is_common), "key", "left").groupBy("row_id")
            .agg(F.count("base").alias("n_rare"), F.sum("base").alias("rare_base"), F.sum(F.log10(chance)).alias("rare_score")))
    none = F.lit(0.0)
    base = F.col("common_base") + F.coalesce("rare_base", none) - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))
    score = F.coalesce("common_score", none) + F.coalesce("rare_score", none)
    return (sizes.join(word_contexts.add_up(scored), "row_id", "left").join(rare, "row_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity")))
