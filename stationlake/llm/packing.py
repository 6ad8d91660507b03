"""Packing token sequences for training, balanced by the cost of attention.

Every task tokenises its own documents and packs them, so no text is
shuffled.  Documents go, longest first, to the sequence that is cheapest so
far and still has room.  The cost of a document in a sequence grows with its
length and with the square of it, since attention stays inside a document.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Tokens that a task packs at once (4 bytes each in memory).
WINDOW_TOKENS = 4_000_000
# Cost of a token outside attention, in units of one attended pair.
LINEAR_COST = 1024
# Words whose ids a worker remembers, and the bytes of the longest of them: about 150 MB in all.
REMEMBERED_WORDS = 250_000
REMEMBERED_BYTES = 64

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit bytes, tokenised when first asked for.

    For byte-level tokenizers that lower-case text and split it at white
    space and between letters and punctuation: words that differ in case or in a final
    comma or full stop share their work.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(b".,")
        plain = core.lower()
        text = plain.decode("utf-8", "replace")
        if not text.isalpha() or text != text.lower() or not is_normalized("NFC", text):
            found = self._packed(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)
        elif plain != word:
            found = self[plain] + (self[word[len(core):]] if len(core) < len(word) else b"")
        else:
            if not text.isascii():
                text = self.letters.pre_tokenize_str(text)[0][0]
            found = self._packed([token.id for token in self.model.tokenize(text)])
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The words a worker process has met, kept from task to task."""
    return WordIds(tokenizer_file)


def sequence_sizes(tokens: int, length: int) -> list[int]:
    """Sequence sizes that hold ``tokens`` exactly: full ones, then powers of two for the rest."""
    rest = tokens % length
    return [length] * (tokens // length) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def balance(pieces: list[tuple[int, int, int]], sizes: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign (document, start, length) pieces to sequences of the given sizes.

    Yields (document, start, length, sequence, offset).  A piece that fits
    nowhere whole is cut where the roomiest sequence ends.  The sizes must
    add up to the lengths.
    """
    room = np.array(sizes, np.int64)
    cost = np.zeros(len(sizes))
    for document, start, length in sorted(pieces, key=lambda piece: (-piece[2], piece)):
        while length:
            fits = room >= length
            chosen = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            taken = min(length, int(room[chosen]))
            yield document, start, taken, chosen, sizes[chosen] - int(room[chosen])
            room[chosen] -= taken
            cost[chosen] += LINEAR_COST * taken + taken * taken
            start, length = start + taken, length - taken


def _pack(tokenizer_file: str, length: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def packed(ids: list[int | None], tokens: list[bytes], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        rows, rests, sequence = [], [], first_sequence
        for document, data in enumerate(tokens):
            whole = len(data) // 4 // length * length
            for start in range(0, whole, length):
                rows.append((document, start, length, sequence, 0))
                sequence += 1
            if len(data) // 4 > whole:
                rests.append((document, whole, len(data) // 4 - whole))
        sizes = sequence_sizes(sum(piece[2] for piece in rests), length)
        rows += [(document, start, taken, sequence + chosen, offset)
                 for document, start, taken, chosen, offset in balance(rests, sizes)]
        table = np.array(rows, np.int64).reshape(-1, 5)
        pieces = [tokens[document][4 * start:4 * (start + taken)] for document, start, taken, _, _ in rows]
        columns = [pa.array([ids[row[0]] for row in rows], pa.int64()), table[:, 1], table[:, 2],
                   pa.array(pieces, pa.binary()), pa.array([len(tokens[row[0]]) // 4 for row in rows], pa.int64()),
                   table[:, 3], table[:, 4]]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names), sequence + len(sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_file).encode
        sequence = TaskContext.get().partitionId() << 33
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids.append(doc_id)
                tokens.append(encode(text.as_py() or b"") + end)
                held += len(tokens[-1]) // 4
                if held >= WINDOW_TOKENS:
                    rows, sequence = packed(ids, tokens, sequence)
                    yield rows
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, sequence)[0]
    return run


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack all documents into sequences of at most ``length`` tokens.

    A document is its token ids followed by ``end_id``; null and empty texts
    are that id alone.  Returns one row per piece: ``doc_id``, ``start`` (ids
    of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every sequence is full: the few that are shorter than ``length`` (at most
    one of each size for every four million tokens, or task) hold a power of
    two of tokens.  ``length`` must be a power of two.  Repeated rows are packed
    repeatedly.  Only the two named columns are read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(_pack(tokenizer_file, length, end_id), PIECE)
