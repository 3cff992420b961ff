"""Scoring texts by a class-based bigram model.

Every word belongs to a class. The exchange algorithm clusters the most frequent
words, and the endings of all others, on the driver. Tasks then place each other
training word by its own neighbours, in the class that gains most likelihood; only
words that training never showed keep the class of their ending. A word's
probability is that of its class after the class before it, times its own share
of the class. Both are smoothed, so unseen words and transitions have a
probability too.

Counts cover all training documents. Frequent words are broadcast with their
counts and classes; those of all others reach the texts by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import stored

# The end of a text counts as a token; no word is empty.
END = b""
# Bounds of what is broadcast or comes to the driver: frequent words, words and
# endings clustered there (their pairs are at most the square), classes.
FREQUENT_WORDS = 60_000
CLUSTERED_WORDS = 900
CLUSTERED_ENDINGS = 120
CLASSES = 32
COUNTED_AT_ONCE = 400_000
# Words whose neighbours a task counts before it passes them on.
PLACED_AT_ONCE = 50_000


def words_of(text: str) -> list[bytes]:
    """Words in UTF-8 with A to Z in lower case, split at ASCII white space, and the end."""
    words = text.encode("utf-8").lower().split()
    words.append(END)
    return words


def word_counts(texts: DataFrame) -> DataFrame:
    """How often every ``word`` occurs; tasks add up what they hold before anything moves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(words_of(text.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    return texts.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"]
    )


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """Words above the lowest count that at most ``most`` words reach, most frequent first."""
    level = F.floor(F.log2("n") * 8)
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    total, least = 0, None
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    if least is None:
        return []
    rows = counts.where(level >= least).collect()
    return sorted(((bytes(r["word"]), r["n"]) for r in rows), key=lambda x: (-x[1], x[0]))


def _log_sum(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1e-12))


def exchange_gains(
    between: np.ndarray, of: np.ndarray, after: np.ndarray, before: np.ndarray, own: np.ndarray
) -> np.ndarray:
    """Log likelihood that every word (row) gains in every class (column), once taken out of its own.

    ``between`` counts class pairs and holds the words in their classes ``of``.
    ``after`` and ``before`` count each word's neighbours by class, without the
    word itself, which follows itself ``own`` times.
    """
    words = np.arange(len(of))

    def of_side(table: np.ndarray, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        gain = np.zeros(ahead.shape)
        word, near = np.nonzero(ahead)
        if len(word):
            n, old = ahead[word, near], of[word]
            rest = table.T[near]
            rest[np.arange(len(word)), old] -= n
            same = np.flatnonzero(near == old)
            rest[same] -= back[word[same]]
            rest[same, old[same]] -= own[word[same]]
            filled, starts = np.unique(word, return_index=True)
            gain[filled] = np.add.reduceat(_log_sum(rest + n[:, None]) - _log_sum(rest), starts)
        return gain

    n_after, n_before = after.sum(axis=1) + own, before.sum(axis=1) + own
    row, column = (np.tile(between.sum(axis=side), (len(of), 1)) for side in (1, 0))
    row[words, of] -= n_after
    column[words, of] -= n_before
    middle = np.tile(np.diag(between), (len(of), 1))
    middle[words, of] -= after[words, of] + before[words, of] + own
    gain = of_side(between, after, before) + of_side(between.T, before, after)
    gain -= _log_sum(middle + after) + _log_sum(middle + before) - _log_sum(middle)
    gain += _log_sum(middle + after + before + own[:, None])
    gain -= _log_sum(row + n_after[:, None]) - _log_sum(row)
    gain -= _log_sum(column + n_before[:, None]) - _log_sum(column)
    return gain


def exchange_clusters(pairs: np.ndarray, classes: int) -> np.ndarray:
    """Class of every item, from counts of neighbouring items.

    Starting from classes by rank, each item moves to the class that raises the
    likelihood of the class bigram model most, until a sweep moves nothing.
    """
    of = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    between = member.T @ pairs @ member
    # A move must gain more than rounding may feign; so the sweeps come to an end.
    least = 1e-9 + 1e-13 * abs(float(_log_sum(pairs.sum())))
    moved = True
    while moved:
        moved = False
        for item in range(len(pairs)):
            after, before, own = pairs[item] @ member, pairs[:, item] @ member, pairs[item, item]
            old = of[item]
            after[old] -= own
            before[old] -= own
            gain = exchange_gains(between, of[[item]], after[None], before[None], np.array([own]))[0]
            new = int(gain.argmax())
            if gain[new] <= gain[old] + least:
                continue
            for at, sign in ((old, -1), (new, 1)):
                between[at, :] += sign * after
                between[:, at] += sign * before
                between[at, at] += sign * own
            member[item, old], member[item, new], of[item], moved = 0, 1, new, True
    return of


class Items:
    """Number of the clustered word or ending that stands for a word; the last stands for the rest."""

    def __init__(self, words: list[bytes], endings: list[bytes]):
        self.words = {w: i for i, w in enumerate(words)}
        self.endings = {e: len(words) + i for i, e in enumerate(endings)}
        self.size = len(words) + len(endings) + 1

    def of(self, word: bytes) -> int:
        found = self.words.get(word)
        return self.endings.get(word[-2:], self.size - 1) if found is None else found


def item_pairs(texts: DataFrame, items: Items) -> np.ndarray:
    """How often each item follows each other one; a text starts after an end."""
    shared = texts.sparkSession.sparkContext.broadcast((list(items.words), list(items.endings)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Items(*shared.value)
        table: dict[bytes, int] = {}
        total = np.zeros(known.size**2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                words = [END, *words_of(text.as_py())]
                if len(table) > COUNTED_AT_ONCE:
                    table = {}
                for w in words:
                    if w not in table:
                        table[w] = known.of(w)
                at = np.fromiter(map(table.__getitem__, words), np.int64, len(words))
                np.add.at(total, at[:-1] * known.size + at[1:], 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    rows = texts.select("text").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    pairs = np.zeros(items.size**2)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"]
    return pairs.reshape(items.size, items.size)


def placed_words(texts: DataFrame, items: Items, of: np.ndarray, between: np.ndarray) -> DataFrame:
    """``word``, ``class`` and count ``n`` of every word of ``texts`` that is not clustered itself.

    Each word goes to the class with the highest exchange gain, judged by all its
    neighbours; words and neighbours start from the classes that ``of`` gives their items.
    """
    classes = len(between)
    shared = texts.sparkSession.sparkContext.broadcast((list(items.words), list(items.endings), of, between))
    # Per word: classes after it, classes before it, and itself.
    width = 2 * classes + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, endings, of, _ = shared.value
        known = Items(words, endings)
        ids: dict[bytes, int] = {}
        class_of = np.zeros(0, np.int64)
        total = np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            names = pa.array(ids.keys(), pa.binary())
            table = total[: len(ids) * width]
            table.reshape(-1, width)[[i for w, i in ids.items() if w in known.words]] = 0
            seen = np.flatnonzero(table)
            return pa.RecordBatch.from_arrays(
                [names.take(pa.array(seen // width)), pa.array((seen % width).astype(np.int32)), pa.array(table[seen])],
                ["word", "slot", "n"],
            )

        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                line = [END]
                for text in batch.column("text").slice(start, 512).to_pylist():
                    line += words_of(text)
                fresh = [w for w in dict.fromkeys(line) if w not in ids]
                ids.update(zip(fresh, range(len(ids), len(ids) + len(fresh))))
                class_of = np.append(class_of, of[[known.of(w) for w in fresh]])
                if len(total) < len(ids) * width:
                    total = np.append(total, np.zeros(2 * len(ids) * width - len(total), np.int64))
                at = np.fromiter(map(ids.__getitem__, line), np.int64, len(line))
                left, right = at[:-1], at[1:]
                itself = left == right
                np.add.at(total, left * width + np.where(itself, 2 * classes, class_of[right]), 1)
                left, right = left[~itself], right[~itself]
                np.add.at(total, right * width + classes + class_of[left], 1)
                if len(ids) > PLACED_AT_ONCE:
                    yield counted()
                    ids.clear()
                    class_of, total = class_of[:0], np.zeros(0, np.int64)
        if ids:
            yield counted()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, endings, of, between = shared.value
        known = Items(words, endings)
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                seen = part.column("seen")
                row = np.repeat(np.arange(len(part)), seen.value_lengths().to_numpy())
                slot, n = (x.to_numpy() for x in seen.flatten().flatten())
                near = np.zeros((len(part), width))
                near[row, slot] = n
                after, before, own = near[:, :classes], near[:, classes:-1], near[:, -1]
                old = of[[known.of(w) for w in part.column("word").to_pylist()]]
                best = exchange_gains(between, old, after, before, own).argmax(axis=1)
                total = (after.sum(axis=1) + own).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("word"), pa.array(best.astype(np.int32)), pa.array(total)], ["word", "class", "n"]
                )

    return (
        texts.select("text")
        .mapInArrow(count, "word binary, slot int, n bigint")
        .repartition("word")
        .groupBy("word", "slot")
        .agg(F.sum("n").alias("n"))
        .groupBy("word")
        .agg(F.collect_list(F.struct("slot", "n")).alias("seen"))
        .mapInArrow(place, "word binary, class int, n bigint")
    )


def class_pairs(lines: DataFrame, end_class: int) -> np.ndarray:
    """How often each class follows each other one in ``line``, a byte for the class of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**2, np.int64)
        for batch in batches:
            # Every line ends with the end that the next one starts after.
            line = np.frombuffer(bytes([end_class]) + b"".join(batch.column("line").to_pylist()), np.uint8)
            total += np.bincount(line[:-1].astype(np.int64) * CLASSES + line[1:], minlength=CLASSES**2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES**2)), pa.array(total)], ["pair", "n"])

    rows = lines.select("line").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = np.zeros(CLASSES**2)
    for r in rows.collect():
        pairs[r["pair"]] = r["n"]
    return pairs.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, trained: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a unigram and under the class bigram model.

    ``trained`` is a condition over the columns of ``docs`` that picks the
    documents to learn from. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words
    and the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (unigrams with one added to every count) and ``score``. Null and
    empty texts are an end alone. One row comes back for each input row.
    """
    learns = F.coalesce(trained, F.lit(False))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), learns.alias("learns")
    )
    training = rows.where("learns")
    counts = stored(word_counts(training), "language-model-counts")
    sums = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    tokens, types = int(sums["n"] or 0), int(sums["v"])

    frequent = frequent_words(counts, FREQUENT_WORDS)
    clustered = list(dict.fromkeys([END, *(w for w, _ in frequent[:CLUSTERED_WORDS])]))
    top = (
        counts.where(~F.col("word").isin(clustered))
        .groupBy(F.substring("word", -2, 2).alias("ending"))
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "ending")
        .limit(CLUSTERED_ENDINGS)
        .collect()
    )
    items = Items(clustered, [bytes(r["ending"]) for r in top])
    pairs = item_pairs(training, items)
    of = exchange_clusters(pairs, CLASSES)
    member = np.eye(CLASSES)[of]
    placed = stored(placed_words(training, items, of, member.T @ pairs @ member), "language-model-classes")

    # Each frequent word with its count and class; the end is always among them.
    broadcast = {w: (n, int(of[items.of(w)])) for w, n in frequent}
    if frequent:
        broadcast[END] = (int(pairs[:, items.of(END)].sum()), int(of[items.of(END)]))
        for r in placed.where(F.col("n") >= frequent[-1][1]).collect():
            broadcast[bytes(r["word"])] = (r["n"], r["class"])
    end_class = int(of[items.of(END)])
    shared = docs.sparkSession.sparkContext.broadcast((list(items.words), list(items.endings), of, broadcast))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, endings, of, broadcast = shared.value
        known = Items(words, endings)
        place = {w: i for i, w in enumerate(broadcast)}
        base_classes = np.array([*(c for _, c in broadcast.values()), 0], np.uint8)
        base_logs = np.append(np.log10(np.array([n for n, _ in broadcast.values()], np.float64) + 1), 0.0)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                out = []
                for text in part.column("text").to_pylist():
                    tokens = words_of(text)
                    at = np.array([place.get(w, -1) for w in tokens])
                    spots = np.flatnonzero(at < 0)
                    rare = [tokens[i] for i in spots.tolist()]
                    line = base_classes[at]
                    if rare:
                        line[spots] = of[[known.of(w) for w in rare]]
                    out.append((len(tokens), len(tokens) - len(rare), base_logs[at].sum(), line.tobytes(), rare, spots))
                n, n_known, logs_sum, line, rare, spots = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("row"), part.column("learns"),
                        pa.array(n, pa.int64()), pa.array(n_known, pa.int64()),
                        pa.array(logs_sum, pa.float64()), pa.array(line, pa.binary()),
                        pa.array(rare, pa.list_(pa.binary())), pa.array(spots, pa.list_(pa.int32())),
                    ],
                    ["doc_id", "row", "learns", "n_tokens", "n_frequent", "logs", "line", "rare", "spots"],
                )

    schema = (
        "doc_id bigint, row bigint, learns boolean, n_tokens bigint, n_frequent bigint, logs double, "
        "line binary, rare array<binary>, spots array<int>"
    )
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    partly = stored(numbered.mapInArrow(read, schema), "language-model-words")
    rest = (
        partly.select("row", F.explode(F.arrays_zip("rare", "spots")).alias("at"))
        .select("row", F.col("at.rare").alias("word"), F.col("at.spots").alias("spot"))
        .join(placed, "word")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.col("n") + 1)).alias("more"),
            F.collect_list(F.col("spot").cast("bigint") * CLASSES + F.col("class")).alias("learned"),
        )
    )

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for line, learned in zip(batch.column("line").to_pylist(), batch.column("learned")):
                if learned.is_valid:
                    at = learned.values.to_numpy()
                    whole = np.frombuffer(line, np.uint8).copy()
                    whole[at // CLASSES] = at % CLASSES
                    line = whole.tobytes()
                lines.append(line)
            kept = batch.drop_columns(["line", "learned"])
            yield kept.append_column("line", pa.array(lines, pa.binary()))

    joined = partly.drop("rare", "spots").join(rest, "row", "left").select(
        "doc_id",
        "learns",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce(F.size("learned"), F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0))).alias("logs"),
        "line",
        "learned",
    )
    schema = "doc_id bigint, learns boolean, n_tokens bigint, n_known bigint, logs double, line binary"
    lines = stored(joined.mapInArrow(complete, schema), "language-model-lines")

    between = class_pairs(lines.where("learns"), end_class)
    class_types = np.bincount(of[: len(clustered)], minlength=CLASSES).astype(np.float64)
    for r in placed.groupBy("class").count().collect():
        class_types[r["class"]] += r["count"]
    class_sizes = np.log10(between.sum(axis=0) + class_types + 1)
    steps = np.log10((between + 1) / (between + 1).sum(axis=1, keepdims=True)) - class_sizes

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for line in batch.column("line").to_pylist():
                at = np.frombuffer(bytes([end_class]) + line, np.uint8)
                sums.append(steps[at[:-1], at[1:]].sum())
            yield batch.drop_columns(["line"]).append_column("steps", pa.array(sums, pa.float64()))

    scored = lines.mapInArrow(
        score, "doc_id bigint, learns boolean, n_tokens bigint, n_known bigint, logs double, steps double"
    )
    return scored.select(
        "doc_id",
        (~F.col("learns")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("steps") + F.col("logs")).alias("score"),
    )
