"""Repeated passages by a sparse suffix array.

Of all suffixes of all texts only those are kept that start where a hash of
the next words is the smallest nearby.  Equal passages choose equal places,
so their suffixes stand next to each other once sorted.  Neighbours that
begin alike are extended to the left and right as far as they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.staging import stage
from stationlake.llm.words import run_hashes, word_hashes

# A place is chosen by a hash of its next CHOICE_WORDS words, the smallest of REACH places in a row.
CHOICE_WORDS, REACH = 8, 16
# Suffixes that share this many first words are a match; every repeat of REACH + MATCH_WORDS - 1 words has one.
MATCH_WORDS = 32

SUFFIX = "suffix long, doc_id long, place int, after int, context binary"
SPAN = "doc_id long, start int, stop int, edge binary, suffix long, place int, after int"


def chosen_places(hashes: np.ndarray) -> np.ndarray:
    """Places at which suffixes are kept, in order."""
    order = run_hashes(hashes, CHOICE_WORDS)
    if len(order) < REACH:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(order, REACH)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kept suffixes: a hash of their first words, and one byte for each word just before and after those."""
    for batch in batches:
        keys, places, after, contexts, counts = [], [], [], [], []
        for text in batch[1]:
            hashes = word_hashes(text.as_py())
            starts = chosen_places(hashes)
            starts = starts[starts + MATCH_WORDS <= len(hashes)]
            keys.append(run_hashes(hashes, MATCH_WORDS)[starts])
            places.append(starts)
            after.append(np.minimum(len(hashes) - starts - MATCH_WORDS, REACH))
            padded = np.pad((hashes >> np.uint64(40)).astype(np.uint8), REACH)
            around = np.lib.stride_tricks.sliding_window_view(padded, REACH)
            contexts.append(np.hstack([around[starts][:, ::-1], around[starts + REACH + MATCH_WORDS]]))
            counts.append(len(starts))
        if sum(counts):
            context = np.ascontiguousarray(np.concatenate(contexts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(batch[0].to_numpy(zero_copy_only=False), counts), pa.int64()),
                 pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(after).astype(np.int32)),
                 pa.array(context.view(f"V{2 * REACH}").ravel().tolist(), pa.binary())],
                ["suffix", "doc_id", "place", "after", "context"])


def agreement(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """In how many leading columns each row of one table equals that of the other."""
    return np.logical_and.accumulate(first == second, axis=1).sum(axis=1)


def _extend(suffix, doc_id, place, after, context) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the sorted suffixes that begin like the one before them: document, start and stop."""
    again = np.flatnonzero(suffix[1:] == suffix[:-1]) + 1
    left = agreement(context[again, :REACH], context[again - 1, :REACH])
    right = agreement(context[again, REACH:], context[again - 1, REACH:])
    left = np.minimum(left, np.minimum(place[again], place[again - 1]))
    right = np.minimum(right, np.minimum(after[again], after[again - 1]))
    return doc_id[again], place[again] - left, place[again] + MATCH_WORDS + right


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    context = np.frombuffer(b"".join(batch["context"].to_pylist()), np.uint8).reshape(-1, 2 * REACH)
    return [batch[name].to_numpy() for name in ("suffix", "doc_id", "place", "after")] + [context]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted neighbours; the first and the last suffix come along as edges of the partition."""
    def spans(columns: list[np.ndarray]) -> pa.RecordBatch:
        found = [pa.array(column, kind) for column, kind in zip(_extend(*columns), (pa.int64(), pa.int32(), pa.int32()))]
        empty = [pa.nulls(len(found[0]), kind) for kind in (pa.binary(), pa.int64(), pa.int32(), pa.int32())]
        return pa.RecordBatch.from_arrays([*found, *empty], names)

    def edge(columns: list[np.ndarray], at: int) -> pa.RecordBatch:
        suffix, doc_id, place, after, context = (column[at] for column in columns)
        return pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in (
                (doc_id, pa.int64()), (None, pa.int32()), (None, pa.int32()), (context.tobytes(), pa.binary()),
                (suffix, pa.int64()), (place, pa.int32()), (after, pa.int32()))], names)

    names = ["doc_id", "start", "stop", "edge", "suffix", "place", "after"]
    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = _columns(batch)
        if held is None:
            yield edge(columns, 0)
        else:
            columns = [np.concatenate([last, column]) for last, column in zip(held, columns)]
        yield spans(columns)
        held = [column[-1:] for column in columns]
    if held is not None:
        yield edge(held, 0)


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged = []
        for spans in batch[1].to_pylist():
            whole: list[dict] = []
            for span in sorted(spans or [], key=lambda span: span["start"]):
                if whole and span["start"] <= whole[-1]["stop"]:
                    whole[-1]["stop"] = max(whole[-1]["stop"], span["stop"])
                else:
                    whole.append(span)
            merged.append(whole)
        total = [sum(span["stop"] - span["start"] for span in spans) for spans in merged]
        yield pa.RecordBatch.from_arrays([batch[0], pa.array(total, pa.int64()), pa.array(merged, batch[1].type)],
                                         ["doc_id", "n_repeated", "spans"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find passages that occur earlier in the collection, ordered by document id and place.

    Returns one row per input row: ``doc_id``, ``n_repeated`` (words inside
    such passages) and ``spans`` (their first word and the word after the
    last, counted from 0).  Every repeat of at least 47 words is found; some
    from 32 words on are too.  Letter case (A-Z) and white space don't matter.
    An edge may lie one word too far in one case of 256, since words around a
    match are compared by one byte of their hash.  Null and short texts, and
    rows without an id, have no passages.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kept = stage(texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_suffixes, SUFFIX), "suffixes")
    order = ["suffix", "doc_id", "place"]
    compared = stage(kept.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare, SPAN), "neighbours")
    # The last suffix of a partition and the first of the next one are neighbours too: two rows for each partition.
    edges = (compared.where("edge IS NOT NULL").withColumnRenamed("edge", "context")
             .select("suffix", "doc_id", "place", "after", "context").coalesce(1).sortWithinPartitions(*order)
             .mapInArrow(_compare, SPAN).where("edge IS NULL"))
    spans = (compared.where("edge IS NULL").unionByName(edges).groupBy("doc_id")
             .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    return (texts.select("doc_id").join(spans, "doc_id", "left")
            .mapInArrow(_join_spans, "doc_id long, n_repeated long, spans array<struct<start:int,stop:int>>"))
