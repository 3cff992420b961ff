"""Byte-level BPE encoding and decoding by recursive SQL inside each task.

DuckDB runs in the task's own process. To encode, the distinct words of a batch
become rows of (word, position, token); a recursive query joins neighbouring
tokens with the merge table and contracts every word's leftmost pair of lowest
rank until no pair is left. Long words are encoded in pieces, and only the tokens
around each seam are encoded again, until the seam's outer tokens stay as they were:
a sequence is right when each two neighbours are what their joined bytes encode to.
The time therefore grows with a word's length, not with its square. To decode, the tokens of every document join the
vocabulary, and an ordered aggregation puts their bytes together.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from courtline.llm.common import ids_and_texts
from courtline.llm.token_ids import SPLIT_PATTERN

# Words whose tokens a task keeps: about 150 MB.
CACHED_WORDS = 500_000
DOCUMENTS_AT_ONCE = 1024
# Characters of a word that are encoded at once. Tokens of one repeated character are
# mostly powers of two long, so they end where the pieces do.
PIECE_LENGTH = 64

# Every pair of tokens whose joined bytes are a token, with that token as rank.
MERGES_SQL = """
CREATE TABLE merges AS
SELECT l.id AS left_id, r.id AS right_id, v.id AS id
FROM vocabulary v, range(1, length(v.bytes) // 2) cut(n)
JOIN vocabulary l ON l.bytes = substr(v.bytes, 1, 2 * n)
JOIN vocabulary r ON r.bytes = substr(v.bytes, 2 * n + 1)
"""

# In every turn each word's pairs get a code of rank and position, and the lowest
# code is contracted: its left token changes and its right one goes. Words without
# a pair that is a token are done and keep their tokens.
ENCODE_SQL = """
WITH RECURSIVE step(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM symbols
    UNION ALL
    SELECT word, pos, token, done FROM (
        WITH neighbours AS (
            SELECT word, pos, token,
                   CASE WHEN lead(word) OVER w = word THEN lead(token) OVER w END AS next_token,
                   CASE WHEN lag(word) OVER w = word THEN lag(pos) OVER w END AS previous
            FROM step WHERE NOT done WINDOW w AS (ORDER BY word, pos)
        ), pairs AS (
            SELECT n.word, n.pos, n.token, n.previous, (m.id::BIGINT << 32) + n.pos AS code
            FROM neighbours n LEFT JOIN merges m ON m.left_id = n.token AND m.right_id = n.next_token
        ), lowest AS (
            SELECT word, min(code) AS code, min(code) & 4294967295 AS at FROM pairs GROUP BY word
        )
        SELECT p.word, p.pos, CASE WHEN p.pos = l.at THEN (l.code >> 32)::INTEGER ELSE p.token END AS token,
               l.code IS NULL AS done
        FROM pairs p JOIN lowest l ON l.word = p.word
        WHERE l.code IS NULL OR p.previous IS NULL OR p.previous <> l.at
    )
)
SELECT word, token FROM step WHERE done ORDER BY word, pos
"""

# The same tokens in fewer turns, each of them dearer: for the long strings around a seam,
# such as ruled lines. All pairs of a string's lowest rank are contracted in one turn;
# where they overlap, every second one, from the left.
SEAM_SQL = """
WITH RECURSIVE step(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM symbols
    UNION ALL
    SELECT word, pos, token, done FROM (
        WITH neighbours AS (
            SELECT word, pos, token, row_number() OVER w AS n,
                   CASE WHEN lead(word) OVER w = word THEN lead(token) OVER w END AS next_token
            FROM step WHERE NOT done WINDOW w AS (ORDER BY word, pos)
        ), pairs AS (
            SELECT n.word, n.pos, n.token, n.n, m.id
            FROM neighbours n LEFT JOIN merges m ON m.left_id = n.token AND m.right_id = n.next_token
        ), lowest AS (
            SELECT word, min(id) AS id FROM pairs GROUP BY word
        ), hits AS (
            SELECT p.n, p.id, p.n - row_number() OVER (ORDER BY p.n) AS run
            FROM pairs p JOIN lowest l ON l.word = p.word AND l.id = p.id
        ), contracted AS (
            SELECT n, id FROM hits QUALIFY (n - min(n) OVER (PARTITION BY run)) % 2 = 0
        )
        SELECT p.word, p.pos, coalesce(c.id, p.token) AS token, l.id IS NULL AS done
        FROM pairs p JOIN lowest l ON l.word = p.word
        LEFT JOIN contracted c ON c.n = p.n
        WHERE p.n - 1 NOT IN (SELECT n FROM contracted)
    )
)
SELECT word, token FROM step WHERE done ORDER BY word, pos
"""

DECODE_SQL = """
SELECT doc, unhex(string_agg(v.bytes, '' ORDER BY pos)) AS bytes
FROM tokens t JOIN vocabulary v ON v.id = t.token
GROUP BY doc ORDER BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class BytePairs:
    """A byte-level BPE vocabulary in an in-process database."""

    def __init__(self, ranks: dict[bytes, int]):
        self.db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "500MB"})
        self.split = regex.compile(SPLIT_PATTERN)
        vocabulary = pa.table({"bytes": [t.hex() for t in ranks], "id": pa.array(ranks.values(), pa.int32())})
        self.db.register("given", vocabulary)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        self.db.complete()
        self.db.execute(MERGES_SQL)
        self.db.complete()
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._forget()

    def _forget(self) -> None:
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, bytes] = {}

    def _contracted(self, data: list[bytes], query: str = ENCODE_SQL) -> list[np.ndarray]:
        """The tokens of every byte string, none of them empty, by a recursive query."""
        sizes = np.array([len(d) for d in data])
        symbols = pa.table(
            {
                "word": np.repeat(np.arange(len(data), dtype=np.int32), sizes),
                "pos": (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32),
                "token": self.byte_ids[np.frombuffer(b"".join(data), np.uint8)],
            }
        )
        self.db.register("symbols", symbols)
        found = self.db.sql(query).to_arrow_table()
        flat = found["token"].to_numpy()
        ends = np.cumsum(np.bincount(found["word"].to_numpy(), minlength=len(data))).tolist()
        return [flat[i:j] for i, j in zip([0, *ends[:-1]], ends)]

    def _sewn(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """The tokens of the joined bytes of every pair of token sequences."""
        whole: list[np.ndarray] = [left for left, _ in pairs]
        waiting, reach = list(range(len(pairs))), 1
        while waiting:
            seams = [np.concatenate([pairs[i][0][-reach:], pairs[i][1][:reach]]) for i in waiting]
            again = self._contracted([b"".join(map(self.token_bytes.__getitem__, s.tolist())) for s in seams], SEAM_SQL)
            moved = []
            for i, seam, new in zip(waiting, seams, again):
                left, right = pairs[i]
                if (reach < len(left) and new[0] != seam[0]) or (reach < len(right) and new[-1] != seam[-1]):
                    moved.append(i)
                else:
                    whole[i] = np.concatenate([left[:-reach], new, right[reach:]])
            waiting, reach = moved, 2 * reach
        return whole

    def _learn(self, words: list[str]) -> None:
        cut = [[w[i : i + PIECE_LENGTH].encode() for i in range(0, len(w), PIECE_LENGTH)] for w in words]
        found = iter(self._contracted([p for word in cut for p in word]))
        parts = [[next(found) for _ in word] for word in cut]
        while any(len(word) > 1 for word in parts):
            sewn = iter(self._sewn([pair for word in parts for pair in zip(word[::2], word[1::2])]))
            parts = [[next(sewn) for _ in word[1::2]] + word[len(word) & ~1 :] for word in parts]
        tokens = [word[0] for word in parts]
        self.ids.update((w, t.tobytes()) for w, t in zip(words, tokens))
        self.decoded.update(zip(words, self.decode(tokens)))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bytes]]:
        """Token ids of every text, and the bytes that they decode to.

        Ids are encoded and decoded once for every distinct word.
        """
        if len(self.ids) > CACHED_WORDS:
            self._forget()
        split = [self.split.findall(t) for t in texts]
        unseen = list(set().union(*split).difference(self.ids))
        if unseen:
            self._learn(unseen)
        return [
            (
                np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32),
                b"".join(map(self.decoded.__getitem__, words)),
            )
            for words in split
        ]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that the ids of every text stand for."""
        sizes = np.array([len(i) for i in ids])
        if not sizes.any():
            return [b""] * len(ids)
        tokens = pa.table(
            {
                "doc": np.repeat(np.arange(len(ids), dtype=np.int32), sizes),
                "pos": np.arange(sizes.sum(), dtype=np.int32),
                "token": np.concatenate(ids),
            }
        )
        self.db.register("tokens", tokens)
        found = self.db.sql(DECODE_SQL).to_arrow_table().to_pydict()
        data = dict(zip(found["doc"], found["bytes"]))
        return [data.get(i, b"") for i in range(len(ids))]


def as_decimals(ids: list[np.ndarray]) -> list[str]:
    """The ids of every text as decimal numbers joined by one space."""
    ends = np.cumsum([0, *map(len, ids)])
    numbers = pa.array(np.concatenate(ids)).cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), numbers), " ").to_pylist()


def round_trips(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by one
    space) and ``decoded_sha256``. Null and empty texts have no tokens. Strings of
    special tokens are ordinary text. One row comes back for each input row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(read_ranks(ranks_path))
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                ids, decoded = zip(*pairs.encode(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(map(len, ids), pa.int64()),
                        pa.array(hashlib.sha256(d.encode()).hexdigest() for d in as_decimals(ids)),
                        pa.array(hashlib.sha256(d).hexdigest() for d in decoded),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return ids_and_texts(docs, id_col, text_col).mapInArrow(run, schema)
