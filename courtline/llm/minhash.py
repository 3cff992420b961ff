"""Near-duplicate detection by many universal hash minima.

1. Each document's set of word shingles is hashed by ``BANDS * ROWS`` universal
   hash functions. The minima of ``ROWS`` functions make one band key; one bit
   of every minimum makes a signature.
2. Documents with equal shingle sets form a class; its smallest id stands for
   it. Copies are never compared with each other.
3. Representatives that share a band key are candidates. Each is first compared
   with the smallest ids of its buckets, never with all of them; components come
   from the confirmed links by alternating large-star and small-star steps.
4. What is left are buckets that hold several components. Only documents of
   different components are compared there, inside the join: by signature, then
   on their full shingle sets. The join returns links alone, not candidates.

A pair at the similarity threshold of 0.8 shares no band with a probability of
3e-5; at 0.85 it is 2e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import ids_and_texts, stored, whole_rows
from courtline.llm.components import connected_components

BANDS = 56
ROWS = 8
# Bits of the signature that may differ: at similarity 0.8, 45 of 448 differ on
# average with a standard deviation of 6.3, so this lies six deviations above.
MAX_DIFFERING_BITS = 83
SHINGLES_AT_ONCE = 2048
# Documents of a shared bucket that one slice of it compares with the whole bucket.
SLICE_DOCS = 256

SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_id binary, signature array<bigint>, bands array<bigint>"
)
SET_SCHEMA = "doc_id bigint, shingles array<bigint>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread bijection of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are lower-cased in A-Z only and split at ASCII white space, which is
    what ``bytes`` methods do. A text with fewer than ``width`` words has its
    whole word sequence as one shingle; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    out = h[:n]
    for i in range(1, width):
        out = _mixed(out) + h[i : i + n]
    return np.unique(_mixed(out))


class Sketcher:
    """Hash functions with fixed coefficients, so every task computes the same minima."""

    def __init__(self, width: int):
        self.width = width
        rng = np.random.default_rng(20_240_229)
        n = BANDS * ROWS
        self.a = rng.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.b = rng.integers(0, 2**32, n, dtype=np.uint32)
        self.band = _mixed(np.arange(1, BANDS + 1, dtype=np.uint64))

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        low = np.full(len(self.a), 0xFFFFFFFF, np.uint32)
        for i in range(0, len(x), SHINGLES_AT_ONCE):
            part = x[i : i + SHINGLES_AT_ONCE, None] * self.a
            part += self.b
            np.minimum(low, part.min(axis=0), out=low)
        return low

    def sketch(self, text: str) -> tuple[int, bytes, np.ndarray, np.ndarray]:
        s = shingle_hashes(text, self.width)
        if not len(s):
            return 0, b"", np.empty(0, np.int64), np.empty(0, np.int64)
        low = self.minima(s)
        spread = _mixed(low.astype(np.uint64))
        bits = np.packbits((spread & np.uint64(1)).astype(np.uint8)).view(np.int64)
        key = self.band.copy()
        for row in spread.reshape(BANDS, ROWS).T:
            key = _mixed(key + row)
        return len(s), xxhash.xxh3_128_digest(s.tobytes()), bits, key.view(np.int64)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    values = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))


def sketches(rows: DataFrame, width: int) -> DataFrame:
    """Set size, set fingerprint, signature and band keys of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(width)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                made = [sketcher.sketch(t.as_py()) for t in part.column("text")]
                sizes, ids, bits, keys = map(list, zip(*made))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(ids, pa.binary()),
                        _lists(bits),
                        _lists(keys),
                    ],
                    ["doc_id", "n_shingles", "set_id", "signature", "bands"],
                )

    return rows.mapInArrow(run, SKETCH_SCHEMA)


def shingle_sets(rows: DataFrame, width: int) -> DataFrame:
    """The full set of shingle hashes of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [shingle_hashes(t.as_py(), width).view(np.int64) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists(sets)], ["doc_id", "shingles"]
                )

    return rows.mapInArrow(run, SET_SCHEMA)


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two shingle sets have a Jaccard similarity of ``percent`` or more, exactly."""
    # The union is the sum of both sizes less the common part, which this form names, and so computes, once.
    return (100 + percent) * F.size(F.array_intersect(a, b)) >= percent * (F.size(a) + F.size(b))


def alike(a: Column, b: Column) -> Column:
    """Whether two signatures differ in few enough bits to belong to similar sets."""
    words = range(BANDS * ROWS // 64)
    differing = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in words), F.lit(0))
    return differing <= MAX_DIFFERING_BITS


def confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those edges (``a``, ``b``) whose full sets are similar enough."""
    with_a = edges.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    of_b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = with_a.join(of_b, (with_a["b"] == of_b["b"]) & similar(F.col("of_a"), F.col("of_b"), percent))
    return both.select("a", with_a["b"])


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """The component of near duplicates that each document belongs to.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` hundredths (80 or more) or higher. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over
    links) and ``kept`` (whether that is the document itself). Null, empty and
    wordless texts have no shingles and are linked with nothing. Repeated ids
    share one component. An empty table gives an empty result.
    """
    rows = ids_and_texts(docs, id_col, text_col).where("doc_id IS NOT NULL")
    sketch = stored(sketches(rows, width), "near-dedup-sketches")
    classes = stored(
        sketch.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("class_id")),
        "near-dedup-classes",
    )
    keys = (
        sketch.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .where("n_shingles > 0")
        .select("doc_id", F.explode("bands").alias("bucket"))
    )
    buckets = keys.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    members = stored(
        keys.join(buckets.where("low < high").select("bucket", "low"), "bucket"), "near-dedup-buckets"
    )
    compared = members.select("doc_id").distinct()
    sets = stored(
        shingle_sets(rows.join(compared, "doc_id", "left_semi").dropDuplicates(["doc_id"]), width),
        "near-dedup-sets",
    )

    first = members.where("doc_id > low").groupBy("doc_id").agg(F.min("low").alias("b"))
    links = stored(confirmed(first.withColumnRenamed("doc_id", "a"), sets, percent), "near-dedup-links")
    found = connected_components(links)
    for step in (_other_pivots, _across_components):
        grouped = _with_component(compared, found)
        more = stored(step(members, grouped, sets, sketch, percent), "near-dedup-links")
        if not more.isEmpty():
            links = links.unionByName(more)
            found = connected_components(links)

    whole = classes.join(found.withColumnRenamed("doc_id", "class_id"), "class_id", "left").select(
        "set_id", F.coalesce("component_id", "class_id").alias("component_id")
    )
    return (
        sketch.select("doc_id", "n_shingles", "set_id")
        .join(whole, "set_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
        )
    )


def _with_component(compared: DataFrame, found: DataFrame) -> DataFrame:
    """Component of every compared document; those without a link are their own."""
    return stored(
        compared.join(found, "doc_id", "left").select(
            "doc_id", F.coalesce("component_id", "doc_id").alias("component")
        ),
        "near-dedup-components",
    )


def _other_pivots(members, grouped, sets, sketch, percent) -> DataFrame:
    """Links of documents to the smallest ids of all their buckets that lie in another component."""
    lows = grouped.select(F.col("doc_id").alias("b"), F.col("component").alias("of_b"))
    edges = members.where("doc_id > low").select(F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct()
    apart = (
        edges.join(grouped.withColumnRenamed("doc_id", "a"), "a").join(lows, "b").where("component <> of_b")
    )
    return confirmed(apart.select("a", "b"), sets, percent)


def _across_components(members, grouped, sets, sketch, percent) -> DataFrame:
    """All links between different components that still share a bucket.

    In each such bucket every document outside the bucket's first component is
    compared with the whole bucket, two such documents only once. Large buckets
    are cut into slices, so that no bucket is the work of one task.
    """
    placed = members.select("doc_id", "bucket").join(grouped, "doc_id")
    mixed = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("docs"))
        .where("least < most")
        .select("bucket", "least", F.ceil(F.col("docs") / SLICE_DOCS).cast("int").alias("slices"))
    )
    open_rows = stored(placed.join(mixed, "bucket"), "near-dedup-open")
    known = (
        open_rows.join(sketch.select("doc_id", "signature").dropDuplicates(["doc_id"]), "doc_id")
        .join(sets, "doc_id")
    )
    outer = known.where("component <> least").select(
        "bucket", F.pmod(F.hash("doc_id"), F.col("slices")).alias("slice"),
        F.col("doc_id").alias("a"), F.col("component").alias("of_a"),
        F.col("signature").alias("bits_a"), F.col("shingles").alias("set_a"),
    )
    every = known.select(
        F.col("bucket").alias("bucket_b"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice_b"),
        F.col("doc_id").alias("b"), F.col("component").alias("of_b"), (F.col("component") == F.col("least")).alias("first"),
        F.col("signature").alias("bits_b"), F.col("shingles").alias("set_b"),
    )
    # Comparing takes far longer than reading, so small tables too are spread over the tasks of a shuffle.
    linked = outer.join(
        every.hint("merge"),
        (F.col("bucket") == F.col("bucket_b"))
        & (F.col("slice") == F.col("slice_b"))
        & (F.col("first") | (F.col("a") < F.col("b")))
        & (F.col("of_a") != F.col("of_b"))
        & alike(F.col("bits_a"), F.col("bits_b"))
        & similar(F.col("set_a"), F.col("set_b"), percent),
    )
    return linked.select("a", "b").distinct()


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate component, the smallest id.

    Rows without an id can't be told apart and all stay.
    """
    found = near_duplicates(docs, id_col, text_col, width, percent)
    dropped = stored(found.where("NOT kept").select(F.col("doc_id").alias("dropped")), "near-dedup-dropped")
    rows = whole_rows(docs, id_col, text_col)
    return rows.join(dropped, F.col("doc_id") == F.col("dropped"), "left_anti").select("row.*")
