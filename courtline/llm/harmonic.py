"""Packing of tokenized documents into sequences by harmonic length classes.

A piece belongs to class ``k`` if ``k`` pieces of its length fit into a
sequence, but not ``k + 1``. A sequence takes pieces of one class only and is
full once it holds ``k`` of them, so every task fills sequences on its own, in
one pass and without knowing the other lengths. Documents may be cut, so a
length that would waste much of its share of a sequence is cut to the next
class's exact share, and the rest goes to a class of its own.

What a task cannot fill, less than one sequence per class, is packed again with
the rest of a few other tasks, and so on up to one last, small remainder. That
one is laid end to end and cut into full sequences and powers of two, which need
no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import ids_and_texts, stored
from courtline.llm.word_ids import WordIds

CAPACITY = 4096
END_OF_TEXT = 2
# Classes up to this number of pieces a sequence are kept apart. All shorter
# pieces share one class, whose sequences end when the next piece doesn't fit.
CLASSES = 64
# The part of a document's tokens that its last piece may waste rather than be cut again.
SLACK = 0.01
# Remainders of this many tasks are packed together.
FAN_IN = 8

COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "part", "ids"]
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, part bigint, ids binary"
)
ARROW_SCHEMA = pa.schema([(c, pa.binary() if c == "ids" else pa.int64()) for c in COLUMNS])

# A piece on its way into a sequence: document, start, tokens of the document, ids.
Piece = tuple[int, int, int, bytes]


def cut_lengths(tokens: int, capacity: int = CAPACITY, classes: int = CLASSES, slack: float = SLACK) -> list[int]:
    """The lengths into which a document of so many tokens is cut."""
    out, rest = [capacity] * (tokens // capacity), tokens % capacity
    while rest:
        k = capacity // rest
        if k >= classes or capacity // k - rest <= slack * tokens:
            return [*out, rest]
        out.append(capacity // (k + 1))
        rest -= out[-1]
    return out


class Sequences:
    """Fills sequences class by class and numbers the full ones from ``first``."""

    def __init__(self, first: int, capacity: int, classes: int):
        self.next, self.capacity, self.classes = first, capacity, classes
        self.open: dict[int, list[Piece]] = {}
        self.filled: dict[int, int] = {}
        self.rows: list[tuple] = []

    def close(self, pieces: Iterable[Piece]) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, self.next, offset, None, None))
            offset += len(ids) // 4
        self.next += 1

    def add(self, piece: Piece) -> None:
        length = len(piece[3]) // 4
        k = min(self.capacity // length, self.classes + 1)
        if k > self.classes and self.filled.get(k, 0) + length > self.capacity:
            self.close(self.open.pop(k))
            self.filled[k] = 0
        pieces = self.open.setdefault(k, [])
        pieces.append(piece)
        self.filled[k] = self.filled.get(k, 0) + length
        if len(pieces) == k <= self.classes:
            self.close(self.open.pop(k))
            self.filled[k] = 0

    def remainder(self) -> list[Piece]:
        """Pieces in sequences that are not full, longest class first."""
        return [p for k in sorted(self.open) for p in self.open[k]]

    def lay_out(self) -> None:
        """End the sequences that are not full: end to end, cut at the capacity and at powers of two."""
        pieces = self.remainder()[::-1]
        left = sum(len(p[3]) // 4 for p in pieces)
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            taken = []
            while room:
                doc, start, total, ids = pieces.pop()
                n = min(room, len(ids) // 4)
                taken.append((doc, start, total, ids[: 4 * n]))
                if 4 * n < len(ids):
                    pieces.append((doc, start + n, total, ids[4 * n :]))
                room -= n
            self.close(taken)
        self.open = {}

    def take_rows(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def first_number(level: int, part: int) -> int:
    """Sequences of every task at every level are numbered from a start of their own."""
    return level << 58 | part << 30


def open_rows(pieces: list[Piece], part: int) -> list[tuple]:
    return [(d, s, len(i) // 4, zlib.crc32(i), t, None, None, part, i) for d, s, t, i in pieces]


def _fill(tokenizer_path: str, end_of_text: int, capacity: int, classes: int, slack: float):
    """Tokenize, cut and pack the documents of one task; its remainder keeps the token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(tokenizer_path), end_of_text.to_bytes(4, "little")
        sequences, part = None, 0
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows = batch.slice(first, 512).to_pydict()
                part = rows["part"][0]
                sequences = sequences or Sequences(first_number(0, part), capacity, classes)
                for doc, text in zip(rows["doc_id"], rows["text"]):
                    ids, start = words.encode(text) + end, 0
                    for n in cut_lengths(len(ids) // 4, capacity, classes, slack):
                        sequences.add((doc, start, len(ids) // 4, ids[4 * start : 4 * (start + n)]))
                        start += n
                yield as_batch(sequences.take_rows())
        if sequences:
            yield as_batch(open_rows(sequences.remainder(), part))

    return run


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


def _merge(level: int, capacity: int, classes: int, last: bool):
    """Pack the remainders of a few tasks together."""

    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start", "ids_crc32"], kind="stable")
        part = int(pieces["part"].iloc[0])
        sequences = Sequences(first_number(level, part), capacity, classes)
        for piece in zip(*(pieces[c].tolist() for c in ("doc_id", "start", "doc_tokens", "ids"))):
            sequences.add(piece)
        if last:
            sequences.lay_out()
        rows = sequences.take_rows() + open_rows(sequences.remainder(), part)
        return pd.DataFrame(rows, columns=COLUMNS).astype({c: "Int64" for c in COLUMNS[:-1]})

    return run


def pack_harmonic(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_of_text: int = END_OF_TEXT,
    classes: int = CLASSES,
    slack: float = SLACK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset``. Null and empty texts are one end-of-text token. Very long texts
    become as many full sequences as they fill. Repeated rows are packed as often
    as they occur. An empty table gives an empty result.
    """
    rows = ids_and_texts(docs, id_col, text_col).withColumn("part", F.spark_partition_id().cast("bigint"))
    fill = _fill(tokenizer_path, end_of_text, capacity, classes, slack)
    level = stored(rows.mapInArrow(fill, PIECE_SCHEMA), "harmonic-packing")
    parts = (level.agg(F.max("part")).first()[0] or 0) + 1
    packed, number = level.where("part IS NULL"), 0
    while parts:
        number, last = number + 1, parts <= FAN_IN
        parts = 1 if last else -(-parts // FAN_IN)
        rest = level.where("part IS NOT NULL").withColumn("part", F.pmod("part", F.lit(parts)))
        merged = rest.groupBy("part").applyInPandas(_merge(number, capacity, classes, last), PIECE_SCHEMA)
        level = stored(merged, "harmonic-packing")
        packed = packed.unionByName(level.where("part IS NULL"))
        if last:
            break
    return packed.drop("part", "ids")
