"""Toxicity scoring by a bidirectional gated recurrent network with attention pooling.

A word enters the network by a hashed word vector and by the mean of hashed
vectors of its character trigrams. Two gated recurrent layers read a window of
words in either direction; attention weighs their states, and the weighted sum
gives the window's score. Overlapping windows cover a text from end to end, and
its score is that of its most toxic window. The network is trained in numpy on
a bounded sample of labelled documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import ids_and_texts

WINDOW, STRIDE = 32, 24
UNITS, WORD_SIZE, GRAM_SIZE = 8, 12, 8
WORD_BUCKETS, GRAM_BUCKETS = 8192, 4096
# Labelled documents to learn from, half of each label if there are enough, and
# how many characters of them a batch of the sample may bring to the driver.
SAMPLE_DOCUMENTS = 3_000
EPOCHS = 6
WINDOWS_AT_ONCE = 512
CACHED_WORDS = 300_000
EDGES = b".,;:!?\"'()[]"


def word_inputs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of words, those of all their character trigrams in a row, and trigrams per word."""
    bare = [w.strip(EDGES) or b"-" for w in words]
    buckets = np.fromiter((zlib.crc32(w) % WORD_BUCKETS for w in bare), np.int64, len(bare))
    sizes = np.fromiter(map(len, bare), np.int64, len(bare))
    line = np.frombuffer(b"<" + b"><".join(bare) + b">", np.uint8).astype(np.uint32)
    mixed = (line[:-2] * np.uint32(65_599) + line[1:-1]) * np.uint32(65_599) + line[2:]
    grams = ((mixed * np.uint32(2_654_435_761)) >> np.uint32(16)) % GRAM_BUCKETS
    # Between two words, the trigrams that hold the end of one and the start of the next are left out.
    starts = np.cumsum(sizes + 2) - sizes - 2
    inside = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return buckets, grams[inside].astype(np.int64), sizes


def windows_of(n: int) -> np.ndarray:
    """Word positions of all windows over ``n`` words, -1 behind the end."""
    starts = np.arange(0, max(1, n - WINDOW + STRIDE), STRIDE)
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < n, at, -1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Vocabulary:
    """Numbers the distinct words of some texts."""

    def __init__(self):
        self.ids: dict[bytes, int] = {}

    def of(self, texts: list[str]) -> tuple[list[np.ndarray], list[bytes]]:
        """Word numbers of every text, and the words that are new, in order of their numbers."""
        tokens = [t.encode("utf-8").lower().split() for t in texts]
        fresh = list(dict.fromkeys(w for words in tokens for w in words if w not in self.ids))
        self.ids.update(zip(fresh, range(len(self.ids), len(self.ids) + len(fresh))))
        return [np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words)) for words in tokens], fresh


def initial_weights(seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    size = WORD_SIZE + GRAM_SIZE
    shapes = {
        "word": (WORD_BUCKETS, WORD_SIZE), "gram": (GRAM_BUCKETS, GRAM_SIZE),
        "in_f": (size, 3 * UNITS), "in_b": (size, 3 * UNITS),
        "re_f": (UNITS, 3 * UNITS), "re_b": (UNITS, 3 * UNITS),
        "attend": (2 * UNITS,), "out": (2 * UNITS,),
    }
    weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    return weights | {"bias_f": np.zeros(3 * UNITS, np.float32), "bias_b": np.zeros(3 * UNITS, np.float32),
                      "bias": np.zeros(1, np.float32)}


def embed(weights, words: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Input vector of every word."""
    starts = np.cumsum(sizes) - sizes
    means = np.add.reduceat(weights["gram"][grams], starts) / sizes[:, None]
    return np.concatenate([weights["word"][words], means], axis=1).astype(np.float32)


def recur(gates: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of a gated recurrent layer; ``gates`` is (steps, windows, 3 * units)."""
    h = np.zeros((gates.shape[1], UNITS), np.float32)
    states = np.empty((*gates.shape[:2], UNITS), np.float32)
    for t, x in enumerate(gates):
        past = h @ recurrent
        zr = sigmoid(x[:, : 2 * UNITS] + past[:, : 2 * UNITS])
        z, r = zr[:, :UNITS], zr[:, UNITS:]
        new = np.tanh(x[:, 2 * UNITS :] + r * past[:, 2 * UNITS :])
        if keep is not None:
            keep.append((h, z, r, new, past[:, 2 * UNITS :]))
        h = new + z * (h - new)
        states[t] = h
    return states


def recur_back(grads: np.ndarray, kept: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and of the recurrent weights from those of the states."""
    dh = np.zeros_like(grads[0])
    of_gates = np.empty((*grads.shape[:2], 3 * UNITS), np.float32)
    of_weights = np.zeros_like(recurrent)
    for t in range(len(grads) - 1, -1, -1):
        h, z, r, new, past = kept[t]
        dh = dh + grads[t]
        dn = dh * (1 - z) * (1 - new * new)
        dz = dh * (h - new) * z * (1 - z)
        dr = dn * past * r * (1 - r)
        of_gates[t] = np.concatenate([dz, dr, dn], axis=1)
        inner = np.concatenate([dz, dr, dn * r], axis=1)
        of_weights += h.T @ inner
        dh = dh * z + inner @ recurrent.T
    return of_gates, of_weights


def forward(weights, gates_f, gates_b, windows, keep=None):
    """Logit of every window. ``gates_*`` have a row for every word and a last one for none."""
    at = windows.T
    kept_f, kept_b = ([], []) if keep is not None else (None, None)
    ahead = recur(gates_f[at], weights["re_f"], kept_f)
    back = recur(gates_b[at[::-1]], weights["re_b"], kept_b)[::-1]
    states = np.concatenate([ahead, back], axis=2)
    energy = np.where(at >= 0, states @ weights["attend"], -1e9)
    share = np.exp(energy - energy.max(axis=0))
    share /= share.sum(axis=0)
    pooled = (share[..., None] * states).sum(axis=0)
    if keep is not None:
        keep.update(states=states, share=share, pooled=pooled, f=kept_f, b=kept_b)
    return pooled @ weights["out"] + weights["bias"][0]


def gate_tables(weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What every word adds to the gates of either direction; a last row for no word."""
    inputs = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
    return inputs @ weights["in_f"] + weights["bias_f"], inputs @ weights["in_b"] + weights["bias_b"]


def gradients(weights, words, grams, sizes, windows, labels) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over some windows."""
    inputs = embed(weights, words, grams, sizes)
    keep: dict = {}
    logits = forward(weights, *gate_tables(weights, inputs), windows, keep)
    error = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    states, share = keep["states"], keep["share"]
    pooled = error[:, None] * weights["out"]
    of_share = (states * pooled).sum(axis=2)
    of_energy = share * (of_share - (share * of_share).sum(axis=0))
    of_states = share[..., None] * pooled + of_energy[..., None] * weights["attend"]
    out = {
        "out": keep["pooled"].T @ error,
        "bias": error.sum(keepdims=True),
        "attend": np.einsum("tb,tbu->u", of_energy, states),
    }
    at, none = windows.T, len(inputs)
    of_inputs = np.zeros((none + 1, inputs.shape[1]), np.float32)
    padded = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
    for side, part, order in (("f", of_states[..., :UNITS], at), ("b", of_states[::-1, :, UNITS:], at[::-1])):
        of_gates, out[f"re_{side}"] = recur_back(part, keep[side], weights[f"re_{side}"])
        table = np.zeros((none + 1, 3 * UNITS), np.float32)
        np.add.at(table, order.ravel(), of_gates.reshape(-1, 3 * UNITS))
        out[f"in_{side}"] = padded.T @ table
        out[f"bias_{side}"] = table.sum(axis=0)
        of_inputs += table @ weights[f"in_{side}"].T
    of_inputs = of_inputs[:none]
    out["word"], out["gram"] = np.zeros_like(weights["word"]), np.zeros_like(weights["gram"])
    np.add.at(out["word"], words, of_inputs[:, :WORD_SIZE])
    np.add.at(out["gram"], grams, np.repeat(of_inputs[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
    return out


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS) -> dict[str, np.ndarray]:
    """Fit the network with Adam.

    A document's label holds for its most toxic window. In the first epoch every
    window carries the label; afterwards only the highest-scoring one of each
    document does.
    """
    weights = initial_weights()
    found, distinct = Vocabulary().of(texts)
    parts = [np.where((w := windows_of(len(f))) >= 0, np.append(f, -1)[w], -1) for f in found if len(f)]
    if not parts:
        return weights
    windows = np.concatenate(parts)
    document = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    truth = np.array([y for f, y in zip(found, labels) if len(f)], np.float32)
    words, grams, sizes = word_inputs(distinct)
    starts = np.cumsum(sizes) - sizes
    rng = np.random.default_rng(11)
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    step = 0
    for epoch in range(epochs):
        chosen = np.arange(len(windows))
        if epoch:
            scores = score_windows(weights, gate_tables(weights, embed(weights, words, grams, sizes)), windows)
            order = np.lexsort((-scores, document))
            first = np.unique(document[order], return_index=True)[1]
            # The best window of each document, and others of clean ones that score high.
            wrong = np.flatnonzero((truth[document] == 0) & (scores > 0.2))
            chosen = np.unique(np.concatenate([order[first], wrong]))
            chosen = np.tile(chosen, 1 + 4 * WINDOWS_AT_ONCE // len(chosen))
        rng.shuffle(chosen)
        for i in range(0, len(chosen), WINDOWS_AT_ONCE // 4):
            now = chosen[i : i + WINDOWS_AT_ONCE // 4]
            used, local = np.unique(windows[now], return_inverse=True)
            local = local.reshape(len(now), WINDOW)
            if used[0] < 0:
                used, local = used[1:], local - 1
            flat = np.concatenate([grams[starts[w] : starts[w] + sizes[w]] for w in used])
            grads = gradients(weights, words[used], flat, sizes[used], local, truth[document[now]])
            step += 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                scale = 0.01 / (1 - 0.9**step)
                weights[k] -= scale * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
    return weights


def score_windows(weights, gates: tuple[np.ndarray, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Probability of every window."""
    parts = [
        sigmoid(forward(weights, *gates, windows[i : i + WINDOWS_AT_ONCE]))
        for i in range(0, len(windows), WINDOWS_AT_ONCE)
    ]
    return np.concatenate(parts) if parts else np.empty(0, np.float32)


class Scorer:
    """Scores texts; keeps what known words add to the gates, up to a bounded number of words."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self._forget()

    def _forget(self) -> None:
        self.vocabulary = Vocabulary()
        self.gates = tuple(np.empty((0, 3 * UNITS), np.float32) for _ in "fb")

    def score(self, texts: list[str]) -> np.ndarray:
        """The highest window probability of each text; 0 for texts without words."""
        if len(self.vocabulary.ids) > CACHED_WORDS:
            self._forget()
        found, fresh = self.vocabulary.of(texts)
        if fresh:
            known = len(self.vocabulary.ids) - len(fresh)
            added = gate_tables(self.weights, embed(self.weights, *word_inputs(fresh)))
            self.gates = tuple(np.concatenate([old[:known], new]) for old, new in zip(self.gates, added))
        out = np.zeros(len(texts))
        filled = [i for i, f in enumerate(found) if len(f)]
        if filled:
            parts = [np.append(found[i], -1)[windows_of(len(found[i]))] for i in filled]
            sizes = np.array([len(p) for p in parts])
            scores = score_windows(self.weights, self.gates, np.concatenate(parts))
            out[filled] = np.maximum.reduceat(scores, np.cumsum(sizes) - sizes)
        return out


def fit(
    docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> dict[str, np.ndarray]:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    About ``sample_documents`` labels at most are used, up to half of each value,
    chosen by a hash of the id; they are few enough to broadcast. Rows without
    text or label are skipped.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("toxic") == label, min(1.0, sample_documents / 2 / size)).otherwise(share)
    chosen = F.broadcast(known.where(place < share * 1_000_000))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    sample = sorted(tuple(r) for r in texts.join(chosen, "doc_id").collect())
    return train([text for _, text, _ in sample], [toxic for *_, toxic in sample])


def score_toxicity(
    docs: DataFrame, weights: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5 on).

    Null, empty and wordless texts score 0. One row comes back for each input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                scores = scorer.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"]
                )

    scored = ids_and_texts(docs, id_col, text_col).mapInArrow(run, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
