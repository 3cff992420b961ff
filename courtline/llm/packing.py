"""Packing of tokenized documents into sequences of fixed length by a grouping genetic algorithm.

Documents are tokenized where they lie; only piece lengths move. Pieces are
dealt over islands of bounded size. On every island a population of packings
evolves: a child takes over whole well-filled sequences of one parent, drops
the other parent's sequences that hold any of the same pieces, and puts the
displaced pieces by best fit. Between epochs sequences migrate as whole groups:
those filled to the last token are final, all others move to another island,
where the packing that they bring along joins the population. An island keeps the
best packing it has seen, so no epoch ends with more sequences than it began with.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import ids_and_texts, stored
from courtline.llm.token_ids import TokenBytes

CAPACITY = 2048
END_OF_TEXT = 0
ISLAND_PIECES = 4096
POPULATION = 6
GENERATIONS = 12
EPOCHS = 2
# The share of a sequence from which it is handed on whole by crossover.
WELL_FILLED = 0.98

PIECE_SCHEMA = "doc_id bigint, row bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED_SCHEMA = PIECE_SCHEMA + ", island int, bin int, offset bigint, full boolean"


def pieces_of(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """Cut little-endian 32-bit ids into (piece, start, length, crc32).

    Only documents longer than ``capacity`` are cut; the first piece takes the
    remainder, so that all others are full.
    """
    n = len(ids) // 4
    first = n % capacity or min(n, capacity)
    ends = range(first, n + 1, capacity)
    out, start = [], 0
    for piece, end in enumerate(ends):
        out.append((piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
        start = end
    return out


def tokenized_pieces(rows: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """The pieces of every document, each document ended by the end-of-text id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(tokenizer_path)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                ids, row = part.column("doc_id").to_pylist(), part.column("row").to_pylist()
                found = map(tokens.encode, part.column("text").to_pylist())
                made = [
                    (d, r, *p) for d, r, t in zip(ids, row, found) for p in pieces_of(t + end, capacity)
                ]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(made, columns=["doc_id", "row", "piece", "start", "length", "ids_crc32"])
                    .astype({"piece": "int32"}),
                    schema=pa.schema(
                        [("doc_id", pa.int64()), ("row", pa.int64()), ("piece", pa.int32()),
                         ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
                    ),
                    preserve_index=False,
                )

    return rows.mapInArrow(run, PIECE_SCHEMA)


class OpenBins:
    """Bins with room left, ordered by room, for best fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bins: list[list[int]] = []
        self.room: list[tuple[int, int]] = []

    def add(self, members: list[int], length: int) -> None:
        self.bins.append(members)
        if length < self.capacity:
            insort(self.room, (self.capacity - length, len(self.bins) - 1))

    def best_fit(self, item: int, length: int) -> None:
        at = bisect_left(self.room, (length, -1))
        if at == len(self.room):
            self.add([item], length)
            return
        room, k = self.room.pop(at)
        self.bins[k].append(item)
        if room > length:
            insort(self.room, (room - length, k))


def best_fit_all(items: np.ndarray, lengths: np.ndarray, into: OpenBins) -> list[list[int]]:
    """Best fit, longest first."""
    order = items[np.argsort(-lengths[items], kind="stable")]
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        into.best_fit(item, length)
    return into.bins


def fitness(bins: list[list[int]], fill: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first; of equally many, the ones filled most unevenly leave the best gaps."""
    return len(bins), -float(np.square(fill / capacity).sum())


def crossover(
    giver: list[list[int]], taker: list[list[int]], lengths: np.ndarray, capacity: int, rng: np.random.Generator
) -> list[list[int]]:
    """Inject well-filled bins of ``giver`` into ``taker`` and best-fit what that displaces."""
    fill = np.array([lengths[b].sum() for b in giver])
    chosen = np.flatnonzero((fill >= WELL_FILLED * capacity) & (rng.random(len(giver)) < 0.5))
    injected = np.zeros(len(lengths), bool)
    child = OpenBins(capacity)
    for k in chosen.tolist():
        injected[giver[k]] = True
        child.add(list(giver[k]), int(fill[k]))
    displaced: list[int] = []
    for b in taker:
        taken = injected[b]
        total = int(lengths[b].sum())
        if taken.any() or total < WELL_FILLED * capacity:
            displaced.extend(i for i, t in zip(b, taken) if not t)
        else:
            child.add(list(b), total)
    return best_fit_all(np.array(displaced, np.int64), lengths, child)


def evolve(lengths: np.ndarray, capacity: int, seed: int, brought: list[list[int]] | None = None) -> list[list[int]]:
    """The best packing found for one island's pieces: lists of positions in ``lengths``.

    ``brought`` is the packing that the pieces arrived in, if any. All generations
    run even when no fewer sequences are possible, as fitness then gathers the
    room that is left in few sequences, which the next epoch can fill.
    """
    every = np.arange(len(lengths))
    rng = np.random.default_rng(seed)
    population = [best_fit_all(every, lengths, OpenBins(capacity))]
    if brought is not None:
        population.append(brought)
    while len(population) < POPULATION:
        shuffled = OpenBins(capacity)
        late = rng.random(len(lengths)) < 0.1
        best_fit_all(every[~late], lengths, shuffled)
        population.append(best_fit_all(every[late], lengths, shuffled))

    def rank(bins):
        return fitness(bins, np.array([lengths[b].sum() for b in bins]), capacity)

    ranked = sorted(((rank(p), i, p) for i, p in enumerate(population)), key=lambda x: x[:2])
    for generation in range(GENERATIONS):
        a, b = rng.choice(len(ranked), 2, replace=False)
        child = crossover(ranked[min(a, b)][2], ranked[max(a, b)][2], lengths, capacity, rng)
        ranked.append((rank(child), POPULATION + generation, child))
        ranked = sorted(ranked, key=lambda x: x[:2])[:POPULATION]
    return ranked[0][2]


def _pack_island(capacity: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "row", "piece"]).reset_index(drop=True)
        lengths = pieces["length"].to_numpy()
        came_in = pieces["came_in"]
        brought = None if came_in.isna().any() else [x.tolist() for x in came_in.groupby(came_in).indices.values()]
        bins = evolve(lengths, capacity, len(pieces), brought)
        order = np.concatenate([np.array(b, np.int64) for b in bins])
        sizes = np.array([len(b) for b in bins])
        number = np.repeat(np.arange(len(bins)), sizes)
        out = pieces.iloc[order].copy()
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        first = np.cumsum(sizes) - sizes
        out["bin"] = number.astype("int32")
        out["offset"] = starts - np.repeat(starts[first], sizes)
        fill = np.add.reduceat(lengths[order], first)
        out["full"] = np.repeat(fill == capacity, sizes)
        return out[["doc_id", "row", "piece", "start", "length", "ids_crc32", "island", "bin", "offset", "full"]]

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    Pieces as long as a sequence are packed already. The rest is dealt over
    islands of about ``island_pieces`` pieces by a hash, so a hot document or
    source never fills one island.
    """
    whole = pieces.where(F.col("length") == capacity).select(
        "*",
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    island_bins = 2**31
    alone = F.xxhash64("doc_id", "row", "piece")
    still_open = pieces.where(F.col("length") < capacity).withColumn("came_in", F.lit(None).cast("bigint"))
    done = []
    for epoch in range(EPOCHS):
        islands = max(1, round(still_open.count() / island_pieces))
        group = F.coalesce(F.xxhash64(F.col("came_in") + epoch) if epoch else F.lit(None), alone)
        dealt = still_open.withColumn("island", F.pmod(group, F.lit(islands)).cast("int"))
        packed = stored(dealt.groupBy("island").applyInPandas(_pack_island(capacity), PLACED_SCHEMA), "packing")
        number = (F.col("island").cast("bigint") * EPOCHS + epoch) * island_bins + F.col("bin")
        ready = packed if epoch == EPOCHS - 1 else packed.where("full")
        done.append(ready.select(*pieces.columns, number.alias("sequence_id"), "offset"))
        still_open = packed.where("NOT full").select(*pieces.columns, number.alias("came_in"))
    out = whole
    for part in done:
        out = out.unionByName(part)
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Null and empty texts are one
    end-of-text token. Repeated rows are packed as often as they occur. An empty
    table gives an empty result.
    """
    rows = ids_and_texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    pieces = stored(tokenized_pieces(rows, tokenizer_path, capacity), "packing-pieces")
    return pack(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
