"""Token alignment, whitening and length-class packing against plain Python on small made-up rows."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courtline.llm import alignment, harmonic, whitening
from courtline.llm.token_ids import byte_of_char
from courtline.llm.word_ids import WordIds

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BYTE_JSON = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
WORD_JSON = os.path.join(TOKENIZERS, "word_bpe_49k.json")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, part int, block string, a string"


def made_up_texts():
    """Invented sentences and strings of odd characters, special names and white space."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeiouklmnrst", k=rng.randint(1, 9))) for _ in range(200)] + ["Été,", "don't", "4096"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 30, 400]))) for _ in range(30)]
    parts = ["a", "Bc", " ", " ", "\n", "\t", "\r", " ", "\x1c", "é", "é", "漢", "🙂", "▁", "9", "'s", ".", "<s>", "\x00",
             "<|endoftext|>", "İ"]
    odd = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)]
    return texts + odd + [None, "", " ", "\n\n\n", "x ", "z" * 5000, "long text " * 4000] + ["same text twice"] * 2


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, i, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(12).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens_with_bytes(texts):
    """Ids and bytes of every token by both tokenizers, each text encoded as a whole."""
    first, second, byte = Tokenizer.from_file(BYTE_JSON), SentencePieceProcessor(model_file=PIECES), byte_of_char()
    first.encode_special_tokens = True
    for text in texts:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        want = (" " + (text or "")).encode()
        spelled = text and b"".join(x for _, x in a) == want == b"".join(x for _, x in b)
        yield (a, b) if spelled else ([], [])


def test_alignment_counts_every_link(docs, texts, nothing):
    tokens, counts, linked, groups = list(tokens_with_bytes(texts)), Counter(), [], []
    for a, b in tokens:
        a_ends, b_ends = np.cumsum([len(x) for _, x in a]).tolist(), np.cumsum([len(x) for _, x in b]).tolist()
        by_end = dict(zip(b_ends, (i for i, _ in b)))
        linked.append([(i, by_end[e]) for (i, _), e in zip(a, a_ends) if e in by_end])
        counts.update(linked[-1])
        cuts = sorted(set(a_ends) & set(b_ends))
        parts = [
            ",".join(str(i) for (i, _), e in zip(a, a_ends) if low < e <= high) + "|"
            + ",".join(str(i) for (i, _), e in zip(b, b_ends) if low < e <= high)
            for low, high in zip([0, *cuts], cuts)
        ]
        groups.append(hashlib.sha256(";".join(parts).encode()).hexdigest() if a else "")
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = {
        i: (len(a), len(b), len(ls), len(ls), sum(counts[x] == most[x[1]] for x in ls), sum(counts[x] for x in ls), g)
        for i, ((a, b), ls, g) in enumerate(zip(tokens, linked, groups))
    }
    assert {r[0]: tuple(r[1:]) for r in alignment.align_documents(docs, BYTE_JSON, PIECES).collect()} == want
    assert alignment.align_documents(nothing, BYTE_JSON, PIECES).count() == 0


def test_pair_counts_by_bitmaps(docs, texts, spark):
    twice = docs.unionByName(docs)
    pairs = alignment.pair_counts(alignment.link_index(twice, BYTE_JSON, PIECES))
    once = alignment.pair_counts(alignment.link_index(docs, BYTE_JSON, PIECES))
    double = {(r.a, r.b): (r.documents, r.links, r.best) for r in pairs.collect()}
    assert double == {(r.a, r.b): (2 * r.documents, 2 * r.links, r.best) for r in once.collect()}


@pytest.mark.parametrize("share", [0.001, 0.05, 0.3, 1])
def test_bitmaps_keep_places_and_times(share):
    rng = np.random.default_rng(1)
    places = np.flatnonzero(rng.random(alignment.BLOCK_DOCS) < share)
    times = rng.integers(1, 40, len(places))
    digits = alignment.by_digit(places, times)
    back = np.zeros(alignment.BLOCK_DOCS, int)
    for d, bitmap in enumerate(digits):
        back[alignment.from_bitmap(bitmap)] += 1 << d
        assert alignment.bits_set(bitmap) == len(alignment.from_bitmap(bitmap))
    assert (back[places] == times).all() and back.sum() == times.sum()
    assert alignment.bits_set(alignment.merged(digits)) == len(places)


def test_words_give_the_ids_of_whole_texts(texts):
    words, whole = WordIds(WORD_JSON), Tokenizer.from_file(WORD_JSON)
    assert words.merger and not WordIds(BYTE_JSON).merger
    for text in texts:
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text or ""), "<u4").tolist() == want, text


@pytest.mark.parametrize("fan_in", [1000, 2])
def test_length_classes_pack_every_id_once(docs, texts, nothing, monkeypatch, fan_in):
    monkeypatch.setattr(harmonic, "FAN_IN", fan_in)
    whole = Tokenizer.from_file(WORD_JSON)
    rows = harmonic.pack_harmonic(docs, WORD_JSON).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = whole.encode(text or "", add_special_tokens=False).ids + [2], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            part = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    tokens = padding = 0
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= 4096
        tokens += at
        padding += 0 if at & (at - 1) == 0 else 4096 - at
    assert padding <= 0.02 * tokens
    assert harmonic.pack_harmonic(nothing, WORD_JSON).count() == 0


def test_cut_lengths_waste_little():
    for n in range(1, 12_000, 7):
        lengths = harmonic.cut_lengths(n)
        shares = sum(4096 // (4096 // x) if x >= 64 else x for x in lengths)
        assert sum(lengths) == n and shares <= n * 1.01 + 1


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x int, n string, whitened int")


def test_whitening_matches_a_dense_solution(spark):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((300, 12)) * np.linspace(0.2, 2, 12)
    rows = [(i, v.tolist(), 1, "n", None) for i, v in enumerate(base)]
    rows += [(1000 + i, base[5].tolist(), 1, None, 2) for i in range(200)] + [(7, base[7].tolist(), 1, "n", 1)]
    odd = [None, [], [None] * 12, [math.nan] + [0.0] * 11, [math.inf] + [0.0] * 11, [1.0, 2.0]]
    got = whitening.whiten(vectors(spark, rows + [(2000 + i, v, 1, "n", 1) for i, v in enumerate(odd)])).collect()
    x = np.floor(256 * base.astype("float32").astype(float)).astype(int)
    n, s = len(x), x.sum(axis=0)
    assert len(np.unique(x, axis=0)) == n
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    by_id = defaultdict(dict)
    for r in got:
        by_id[r.component].setdefault(r.vec_id, r)
    assert len(got) == 4 * len(rows) and sorted(by_id) == [1, 2, 3, 4]
    for k, found in by_id.items():
        want = (x - s / n) @ axes[:, -k] / math.sqrt(values[-k])
        white = np.array([found[i].whitened for i in range(n)])
        assert min(np.abs(white - want).max(), np.abs(white + want).max()) < 1e-9
        assert all(found[1000 + i].whitened == found[5].whitened for i in range(200))
        assert abs(found[0].explained - values[-k] / values.sum()) < 1e-12 and found[0].identity_error < 1e-9
        assert [found[i].deviation for i in range(n)] == [int(((n * v - s) ** 2).sum()) for v in x] and found[0].n == n


def test_whitening_of_few_vectors(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0], 1, "n", 1)] * 3)).count() == 0
    line = whitening.whiten(vectors(spark, [(i, [float(i), 2.0 * i, 0.0], 1, "n", 1) for i in range(5)])).collect()
    assert {r.component for r in line} == {1} and len(line) == 5 and abs(line[0].explained - 1) < 1e-12


@pytest.mark.parametrize("seed", range(12))
def test_spectrum_slicing_finds_leading_eigenpairs(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 25))
    axes = np.linalg.qr(rng.standard_normal((size, size)))[0]
    # Every other matrix has repeated eigenvalues and zeros.
    values = rng.integers(0, 4, size).astype(float) if seed % 2 else rng.random(size)
    matrix = axes @ np.diag(values) @ axes.T
    want = np.sort(values[values > 0])[::-1][:4]
    found, vectors = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, want, rtol=1e-10) and np.allclose(vectors.T @ vectors, np.eye(len(want)))
    assert np.allclose(matrix @ vectors, vectors * found)
