"""Alignment of two tokenizers over a corpus: which tokens end where the other's end.

Both tokenizers split the same bytes. A link joins the two tokens that end at the
same byte. The links of the corpus are kept as an inverted index: for every pair of
token ids, compressed bitmaps of the documents that hold it. Documents are numbered
within blocks. One bitmap is kept for each binary digit of the number of times that
a document holds the pair, so the bitmaps give both counts of a pair: documents are
the bits set in any of them, links are the bits of each, times the digit's worth.
Read the other way, the same bitmaps return the pairs' counts to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtline.llm.common import ids_and_texts, stored
from courtline.llm.token_ids import TokenBytes

# Documents of a block, at most; a block also ends after about so many links.
BLOCK_DOCS = 8192
BLOCK_LINKS = 1 << 22
BITMAP_BYTES = BLOCK_DOCS // 8
# Documents that are aligned at once.
BATCH_DOCS = 128

INDEX_SCHEMA = pa.schema(
    [
        ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
        ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.int32()),
        ("b", pa.int32()), ("documents", pa.int64()), ("links", pa.int64()), ("digits", pa.list_(pa.binary())),
    ]
)
INDEX_DDL = (
    "block bigint, place int, doc_id bigint, n_a bigint, n_b bigint, n_links bigint, groups_sha256 string, "
    "a int, b int, documents bigint, links bigint, digits array<binary>"
)


def to_bitmap(places: np.ndarray) -> bytes:
    """A set of places in a block, rising: two bytes for each, or one bit for every place if that is shorter."""
    if 2 * len(places) < BITMAP_BYTES:
        return places.astype("<u2").tobytes()
    bits = np.zeros(BLOCK_DOCS, np.uint8)
    bits[places] = 1
    return np.packbits(bits).tobytes()


def from_bitmap(bitmap: bytes) -> np.ndarray:
    if len(bitmap) < BITMAP_BYTES:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def bits_set(bitmap: bytes) -> int:
    return len(bitmap) // 2 if len(bitmap) < BITMAP_BYTES else int.from_bytes(bitmap, "big").bit_count()


def merged(bitmaps: list[bytes]) -> bytes:
    """All places that are in any of the bitmaps."""
    if len(bitmaps) == 1:
        return bitmaps[0]
    return to_bitmap(np.unique(np.concatenate([from_bitmap(b) for b in bitmaps])))


def by_digit(places: np.ndarray, times: np.ndarray) -> list[bytes]:
    """One bitmap for each binary digit of ``times``: the places where it is set."""
    return [to_bitmap(places[(times >> d) & 1 == 1]) for d in range(int(times.max()).bit_length())]


class Aligned(NamedTuple):
    """Links of some texts, and what is known of each text by itself."""

    tokens: np.ndarray  # per text: tokens A, tokens B, links
    digests: list[str]
    text: np.ndarray  # per link: the text's number, and the pair of linked ids
    pair: np.ndarray


class Aligner:
    """Links between the tokens of a byte-level BPE vocabulary and of a piece model.

    The texts of a batch are laid end to end, so that two sorted lists of byte
    offsets, one per tokenizer, give all links and groups at once.
    """

    def __init__(self, byte_path: str, piece_path: str):
        self.tokens = TokenBytes(byte_path)
        self.tokens.tokenizer.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = [self.tokens.bytes_of(i) for i in range(self.tokens.tokenizer.get_vocab_size())]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_size, self.b_size = np.array([*map(len, self.a_bytes)]), np.array([*map(len, self.b_bytes)])
        n_a, n_b = len(self.a_bytes), len(self.b_bytes)
        # Every id as text, with what follows it inside a group and at the end of its side of the group.
        self.written = np.array([f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)], "S")

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids by both tokenizers; none where the tokens of either side don't spell a space and the text."""
        merger, tokenizer = self.tokens.merger, self.tokens.tokenizer
        first = [
            merger.encode_ordinary(" " + t) if merger else tokenizer.encode(" " + t, add_special_tokens=False).ids
            for t in texts
        ]
        second = self.pieces.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            want = (" " + text).encode()
            sides = ((first[k], self.a_bytes), (second[k], self.b_bytes))
            if not text or any(b"".join(map(spelled.__getitem__, ids)) != want for ids, spelled in sides):
                first[k] = second[k] = []
        return first, second

    def align(self, texts: list[str]) -> Aligned:
        first, second = self._encode(texts)
        n_a, n_b = np.array([*map(len, first)], np.int64), np.array([*map(len, second)], np.int64)
        a = np.fromiter(chain.from_iterable(first), np.int64, n_a.sum())
        b = np.fromiter(chain.from_iterable(second), np.int64, n_b.sum())
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        i = np.flatnonzero(np.isin(a_ends, b_ends, assume_unique=True))
        j = np.searchsorted(b_ends, a_ends[i])
        text = np.searchsorted(np.cumsum(n_a), i, side="right")

        # A group's tokens B come after its tokens A and before the next group.
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[i] = b_last[j] = 1
        entries = np.empty(len(a) + len(b), np.int64)
        b_before = np.append(0, j + 1)[np.cumsum(a_last) - a_last]
        a_before = (i + 1)[np.cumsum(b_last) - b_last]
        entries[np.arange(len(a)) + b_before] = a + a_last * len(self.a_bytes)
        entries[np.arange(len(b)) + a_before] = 2 * len(self.a_bytes) + b + b_last * len(self.b_bytes)
        ends = np.cumsum(n_a + n_b).tolist()
        digests = [
            hashlib.sha256(self.written[entries[s:e]].tobytes().translate(None, b"\0")[:-1]).hexdigest() if s < e else ""
            for s, e in zip([0, *ends], ends)
        ]
        links = np.bincount(text, minlength=len(texts))
        return Aligned(np.column_stack([n_a, n_b, links]), digests, text, a[i] * len(self.b_bytes) + b[j])


def document_rows(block: int, place: int, ids: list[int], found: Aligned) -> pa.RecordBatch:
    """What is known of every document by itself; the first has the given place in its block."""
    return as_batch(
        block, len(ids), place=np.arange(place, place + len(ids)), doc_id=ids, n_a=found.tokens[:, 0],
        n_b=found.tokens[:, 1], n_links=found.tokens[:, 2], groups_sha256=found.digests,
    )


def posting_rows(block: int, keys: np.ndarray, pieces: int) -> pa.RecordBatch:
    """The bitmaps of every pair of ids in a block, from one key per link: the pair, then the document's place."""
    keys, times = np.unique(keys, return_counts=True)
    pair, place = keys // BLOCK_DOCS, keys % BLOCK_DOCS
    begins = np.flatnonzero(np.diff(pair, prepend=-1))
    digits = [by_digit(place[s:e], times[s:e]) for s, e in zip(begins.tolist(), [*begins[1:].tolist(), len(pair)])]
    return as_batch(
        block, len(begins), a=pair[begins] // pieces, b=pair[begins] % pieces, digits=digits,
        documents=[bits_set(merged(d)) for d in digits],
        links=[sum(bits_set(m) << d for d, m in enumerate(ds)) for ds in digits],
    )


def as_batch(block: int, size: int, **columns) -> pa.RecordBatch:
    columns["block"] = np.full(size, block)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in INDEX_SCHEMA],
        schema=INDEX_SCHEMA,
    )


def link_index(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align all documents and index their links.

    The written table has a row for every document (``a`` is null) and one for
    every pair of ids in every block of documents (``doc_id`` is null).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_path, piece_path)
        pieces = len(aligner.b_bytes)
        keys, place, links, block = [], 0, 0, None
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(first, BATCH_DOCS).to_pydict()
                block = part["part"][0] << 32 if block is None else block
                found = aligner.align(part["text"])
                yield document_rows(block, place, part["doc_id"], found)
                keys.append(found.pair * BLOCK_DOCS + found.text + place)
                place, links = place + len(part["text"]), links + len(found.pair)
                if place > BLOCK_DOCS - BATCH_DOCS or links >= BLOCK_LINKS:
                    yield posting_rows(block, np.concatenate(keys), pieces)
                    keys, place, links, block = [], 0, 0, block + 1
        if keys:
            yield posting_rows(block, np.concatenate(keys), pieces)

    rows = ids_and_texts(docs, id_col, text_col).withColumn("part", F.spark_partition_id().cast("bigint"))
    return stored(rows.mapInArrow(run, INDEX_DDL), "token-links")


def pair_counts(index: DataFrame) -> DataFrame:
    """Per pair of linked ids: ``documents`` that hold it, ``links``, and whether no other ``a`` has more with this ``b``.

    Blocks hold different documents, so their counts add up.
    """
    pairs = index.where("a IS NOT NULL").groupBy("a", "b").agg(
        F.sum("documents").alias("documents"), F.sum("links").alias("links")
    )
    most = F.max("links").over(Window.partitionBy("b"))
    return pairs.withColumn("best", F.col("links") == most)


def _scores(postings: pd.DataFrame) -> pd.DataFrame:
    """Return the counts of a block's pairs to the documents in their bitmaps."""
    count_sum, n_best = np.zeros(BLOCK_DOCS, np.int64), np.zeros(BLOCK_DOCS, np.int64)
    for digits, links, best in zip(postings["digits"], postings["links"].tolist(), postings["best"].tolist()):
        for digit, bitmap in enumerate(digits):
            places = from_bitmap(bitmap)
            count_sum[places] += links << digit
            if best:
                n_best[places] += 1 << digit
    places = np.flatnonzero(count_sum)
    return pd.DataFrame(
        {"block": postings["block"].iloc[0], "place": places.astype("int32"), "n_best": n_best[places],
         "count_sum": count_sum[places]}
    )


def align_documents(
    docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How well two tokenizers agree on every document.

    Returns per document: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    ``n_groups`` (parts between two places where tokens of both end), ``n_links``,
    ``n_best`` (links between ids that are linked most often, seen from B),
    ``count_sum`` (corpus-wide links of the ids of each link, summed) and
    ``groups_sha256``.

    Null and empty texts, and texts that the tokens of either side don't spell,
    have zeros and an empty digest. Repeated rows each get a row and count as often
    as they occur. An empty table gives an empty result.
    """
    index = link_index(docs, byte_path, piece_path, id_col, text_col)
    pairs = pair_counts(index).select("a", "b", "links", "best")
    postings = index.where("a IS NOT NULL").select("a", "b", "block", "digits").join(pairs, ["a", "b"])
    scores = postings.groupBy("block").applyInPandas(_scores, "block bigint, place int, n_best bigint, count_sum bigint")
    rows = index.where("a IS NULL").select("block", "place", "doc_id", "n_a", "n_b", "n_links", "groups_sha256")
    return rows.join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
