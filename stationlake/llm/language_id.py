"""Language identification by cross-parsing.

A suffix automaton per language holds a sample of labelled text.  A text is
read from left to right as the longest phrases that occur in the sample; the
language whose sample explains it with the fewest phrases, normalised by
the sample's length, is the prediction.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The labelled sample: this many documents per language, one passage of each.
SAMPLE_DOCUMENTS, PASSAGE_CHARS = 150, 150
# Letters told apart; rarer ones share one symbol.
LETTERS = 100
# Texts are parsed in blocks of this many symbols, side by side.
BLOCK_SYMBOLS = 1024
UNDETERMINED = "und"


def labelled_passages(docs: DataFrame, learn: Column, text_col: str, lang_col: str, id_col: str) -> dict[str, list[str]]:
    """A bounded sample of labelled text: passages of ``SAMPLE_DOCUMENTS`` documents per language.

    Documents are drawn by a hash of their id, and each gives a passage from
    a place that the hash names.
    """
    draw = F.xxhash64(F.col(id_col), F.lit(11))
    places = F.greatest(F.length(text_col) - PASSAGE_CHARS, F.lit(0)) + 1
    passages = (docs.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
                .select(F.col(lang_col).alias("language"), draw.alias("draw"),
                        F.col(text_col).substr((F.pmod(draw, places) + 1).cast("int"), F.lit(PASSAGE_CHARS)).alias("passage")))
    order = Window.partitionBy("language").orderBy("draw", "passage")
    sample: dict[str, list[str]] = {}
    for row in passages.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_DOCUMENTS).collect():
        sample.setdefault(row["language"], []).append(row["passage"])
    return dict(sorted(sample.items()))


class Symbols:
    """Maps text to small numbers: 0 is a gap between words, then letters by frequency."""

    def __init__(self, texts: list[str]):
        letters = Counter(char for text in texts for char in text.lower() if char.isalpha())
        ranked = {char: place for place, (char, _) in enumerate(letters.most_common(LETTERS), start=1)}
        self.rare = len(ranked) + 1
        self.count = self.rare + 1
        self.table = np.zeros(0x110000, np.uint8)
        for point in range(0x110000):
            char = chr(point)
            if char.isalpha():
                self.table[point] = ranked.get(char.lower(), self.rare)

    def __call__(self, text: str) -> np.ndarray:
        """Symbols of a text, with runs of other characters as one gap and none at the ends."""
        coded = self.table[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
        letters = np.flatnonzero(coded)
        if not len(letters):
            return coded[:0]
        coded = coded[letters[0]:letters[-1] + 1]
        return coded[np.r_[True, (coded[1:] | coded[:-1]) != 0]]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        state = len(following)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if longest[target] != longest[at] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return following


def parsing_table(following: list[dict[int, int]], symbols: int) -> np.ndarray:
    """The automaton as one flat table whose negative entries start a new phrase.

    An entry is the row offset of the next state, or its complement when the
    phrase so far can't be extended.  After the last state comes the state
    behind an unknown symbol, where every symbol starts a phrase.  The last
    column, for padding, leads to the start at no cost.
    """
    width, unknown = symbols + 1, len(following)
    first = np.full(width, ~(unknown * width), np.int32)
    for symbol, state in following[0].items():
        first[symbol] = ~(state * width)
    table = np.tile(first, (unknown + 1, 1))
    for state, targets in enumerate(following):
        for symbol, target in targets.items():
            table[state, symbol] = target * width
    table[:, symbols] = 0
    return table.ravel()


def count_phrases(table: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Phrases in each column of symbols, all columns read in step."""
    state = np.zeros(columns.shape[1], np.int32)
    phrases = np.ones(columns.shape[1], np.int32)
    for symbols in columns:
        entry = table[state + symbols]
        broken = entry >> 31
        phrases -= broken
        state = entry ^ broken
    return phrases


class CrossParser:
    """Languages and their automata, ready to be sent to tasks."""

    def __init__(self, sample: dict[str, list[str]]):
        self.languages = list(sample)
        self.symbols = Symbols([text for texts in sample.values() for text in texts])
        self.tables, self.weights = [], []
        for texts in sample.values():
            coded = [int(symbol) for text in texts for symbol in (*self.symbols(text), 0)]
            self.tables.append(parsing_table(suffix_automaton(coded), self.symbols.count))
            self.weights.append(math.log(len(coded) + 1))

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text, and how clearly it won: 0 for a tie, towards 1 for few phrases."""
        coded = [self.symbols(text) for text in texts]
        blocks = np.array([-(-len(symbols) // BLOCK_SYMBOLS) for symbols in coded], np.int64)
        if not self.languages or not blocks.sum():
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        lanes = np.full((int(blocks.sum()), BLOCK_SYMBOLS), self.symbols.count, np.uint8)
        for start, symbols in zip(np.cumsum(blocks) - blocks, coded):
            lanes[start:].reshape(-1)[:len(symbols)] = symbols
        columns, owner = np.ascontiguousarray(lanes.T), np.repeat(np.arange(len(texts)), blocks)
        cost = np.stack([np.bincount(owner, count_phrases(table, columns), len(texts)) * weight
                         for table, weight in zip(self.tables, self.weights)])
        best = cost.argmin(axis=0)
        ranked = np.sort(cost, axis=0)
        second = ranked[1] if len(cost) > 1 else np.full(len(texts), np.inf)
        score = 1 - ranked[0] / np.maximum(second, 1e-9)
        return ([self.languages[winner] if count else UNDETERMINED for winner, count in zip(best, blocks)],
                np.where(blocks > 0, score, 0.0).tolist())


def identify_languages(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", carry: bool = False) -> DataFrame:
    """Predict the language of every text, learning from the rows that ``learn`` selects.

    Returns one row per input row: ``doc_id``, ``lang_pred`` (a label of the
    sample, or ``und`` for null texts and texts without a letter) and
    ``score`` from 0 to 1.  Whole texts are parsed.  A tie goes to the first
    label in alphabetical order.  Without labelled rows every text is ``und``.
    With ``carry`` the whole input row comes along as the struct ``row``.
    The sample that reaches the driver is at most ``SAMPLE_DOCUMENTS``
    passages of ``PASSAGE_CHARS`` characters for each label.
    """
    sample = labelled_passages(docs, F.lit(True) if learn is None else learn, text_col, lang_col, id_col)
    shared = docs.sparkSession.sparkContext.broadcast(CrossParser(sample))
    row = [F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")] if carry else []
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *row)
    found = texts.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), *(["row"] if carry else []))
    return texts.mapInArrow(_predictions(shared), found.schema)


def _predictions(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, 2000) for start in range(0, batch.num_rows, 2000)):
                languages, scores = shared.value.predict([text or "" for text in part[1].to_pylist()])
                columns = [part[0], pa.array(languages, pa.string()), pa.array(scores, pa.float64()), *part.columns[2:]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", *part.schema.names[2:]])
    return run
