"""Text operators against plain Python on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courtline.llm import (
    byte_pairs, exact_dedup, language_id, language_model, minhash, packing, personal_data, quality,
    token_lengths, toxicity,
)
from courtline.llm.components import connected_components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BYTE_JSON = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
BYTE_RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, lang string, n int, bucket string"


def made_up_texts():
    """Invented words, near copies, odd white space, special strings and empty texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeiou klmnrst", k=rng.randint(2, 8))).strip() or "o" for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 60, 200]))) for _ in range(25)]
    for base in texts[:8]:
        for changes in (0, 1, 2, 5):
            copy = base.split(" ")
            for _ in range(min(changes, len(copy) // 10)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    odd = [None, "", " ", "\n\n", "  two  spaces ", "a\tb\r\nc", "<|endoftext|> <s>", "▁x ▁", "É é 漢字 🙂", "a" * 3000]
    return texts + odd + ["one line\nand\n\n the next"] * 3


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None if i % 7 == 0 else "xx", i, "b") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda t: (F.crc32(t.cast("binary")) % 3).cast("string")])
def test_exact_duplicates_compare_whole_texts_even_if_digests_clash(docs, rows, nothing, digest):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(t or "", []).append(i)
    got = {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs, digest=digest).collect()}
    assert got == {
        i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    assert exact_dedup.exact_duplicates(nothing, digest=digest).count() == 0


def test_dropping_copies_leaves_one_row_per_text(docs, rows):
    kept = exact_dedup.drop_exact_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({t or "" for _, t, *_ in rows})


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, rows, nothing, width):
    def shingles(text):
        words = (text or "").encode().lower().split()
        runs = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        return set(runs) or ({tuple(words)} if words else set())

    sets, component = {i: shingles(t) for i, t, *_ in rows}, {i: i for i, *_ in rows}
    for _ in rows:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
    got = {r[0]: tuple(r[1:]) for r in minhash.near_duplicates(docs, width=width).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert minhash.near_duplicates(nothing).count() == 0


def test_pages_of_one_template_are_compared_whole_in_slices(spark, monkeypatch):
    """Made-up pages that share most of their words; only every fifth one is a near copy of the page before it."""
    monkeypatch.setattr(minhash, "SLICE_DOCS", 3)
    template, pages = [f"t{i}" for i in range(120)], []
    for i in range(40):
        own = [f"w{i - (i % 5 == 4)}-{j}" for j in range(30)]
        pages.append((i, " ".join(template[:60] + own[: 30 - (i % 5 == 4)] + template[60:])))
    got = minhash.near_duplicates(spark.createDataFrame(pages, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - (i % 5 == 4) for i in range(40)}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (100, 101)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_personal_data_by_pattern_context_and_redaction(spark, nothing):
    # Invented identifiers.
    texts = [f"please Mail: user{i}@host{i}.example.com today" for i in range(12)]
    texts += ["please mail: someone9(at)host now", "the number 9(at)host is not one", None, "",
              "é 10.0.0.1 and 999.1.1.1, +1 (555) 010-9999; 4111 1111 1111 1111 or 4111 1111 1111 1112"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["t"] for r in personal_data.personal_data(docs).select(
        "doc_id", personal_data.as_text(F.col("spans")).alias("t")).collect()}
    assert found[0] == "email:13:36"
    assert found[12] == "email:13:29"
    assert found[13] == found[14] == found[15] == ""
    assert found[16] == "ip:2:10,phone:26:43,card:45:64"
    masked = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert masked[0] == "please Mail: [email] today" and masked[14] is None
    assert masked[16] == "é [ip] and 999.1.1.1, [phone]; [card] or 4111 1111 1111 1112"
    assert personal_data.personal_data(nothing).count() == 0


def redacted(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in personal_data.redact(docs).orderBy("doc_id").collect()]


def test_many_unseen_identifiers_do_not_hide_each_other(spark):
    # Invented numbers; a word that mostly stands before plain words announces none.
    seen = [f"phone: +49 171 555 {1000 + i} and ask +49 172 555 {1000 + i}" for i in range(12)]
    unseen = [f"phone: 0171555{2000 + i} today" for i in range(12)]
    plain = ["ask them"] * 12 + ["ask 7up"]
    assert redacted(spark, seen + unseen + plain)[12:] == ["phone: [phone] today"] * 12 + plain


def test_identifiers_in_groups_and_after_other_white_space_are_whole(spark):
    # Invented numbers.
    seen = [f"phone: +49 171 555 {1000 + i}" for i in range(12)]
    unseen = ["phone: 0171 555 1234 today", "phone:\t0171 555 1235", "phone:\n(0171) 555-1236"]
    assert redacted(spark, seen + unseen)[12:] == ["phone: [phone] today", "phone:\t[phone]", "phone:\n[phone]"]


def test_ordinary_numbers_are_left_alone(spark):
    # Invented parcel and version numbers; about one in ten of the long ones passes the card check.
    rng = random.Random(4)
    texts = [f"parcel: {rng.randrange(10**15, 10**16)} sent" for _ in range(200)] + ["parcel: 7", "parcel: A4"]
    texts += [f"version 1.{i}.3.4 is out" for i in range(8)] + ["version 2b", "version 10.4.1", "version 3"]
    luhn = re.compile(r"\d{16}")

    def passes(number):
        digits = [int(c) for c in reversed(number)]
        return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0

    want = [luhn.sub(lambda m: "[card]" if passes(m[0]) else m[0], t) for t in texts]
    want = [re.sub(r"1\.\d\.3\.4", "[ip]", t) for t in want]
    assert 5 < sum("[card]" in t for t in want) < 50
    assert redacted(spark, texts) == want


def test_contexts_learn_from_strings_that_others_announced(spark):
    # Invented numbers: "phone:" has seeds, "cell:" only shares unseen numbers with it.
    texts = [f"phone: +49 171 555 {1000 + i}" for i in range(12)]
    texts += [f"phone: 0171555{2000 + i} or cell: 0171555{2000 + i}" for i in range(8)] + ["cell: 0171555999", "cell: 5 bars"]
    assert redacted(spark, texts)[-4:] == ["phone: [phone] or cell: [phone]"] * 2 + ["cell: [phone]", "cell: 5 bars"]


def test_texts_full_of_identifiers_are_read_whole(spark):
    # Invented addresses, more than any chunk holds.
    text = "é a@b.example 7x " * 5_000
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    for found in personal_data.personal_data(docs).collect():
        assert [s["start"] for s in found["base"]] == [m.start() for m in re.finditer("a@b.example", text)]
        assert found["spans"] == found["base"]
    assert {r["text"] for r in personal_data.redact(docs).collect()} == {text.replace("a@b.example", "[email]")}


def test_pipeline_steps_accept_columns_of_any_name_and_null_texts(spark):
    names = ["_id", "_key", "_spans", "_keep_id", "_digest", "_dropped", "of_id", "of_text", "spans", "row", "again"]
    rows = [(1, "me@host.example"), (1, None), (1, ""), (2, ""), (None, "x y"), (3, "me@host.example")]
    schema = "doc_id long, text string, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame([(i, t, *names) for i, t in rows], schema)

    def pairs(df):
        assert df.columns == docs.columns and all(tuple(r[2:]) == tuple(names) for r in df.collect())
        return sorted(((r[0], r[1]) for r in df.collect()), key=str)

    assert pairs(personal_data.redact(docs)) == sorted(((i, t and t.replace("me@host.example", "[email]")) for i, t in rows), key=str)
    assert pairs(exact_dedup.drop_exact_duplicates(docs)) == sorted([(2, ""), (3, "me@host.example"), (None, "x y")], key=str)
    once = exact_dedup.drop_exact_duplicates(docs.where("doc_id = 1 AND coalesce(text, '') = ''"))
    assert once.count() == 1
    assert pairs(minhash.drop_near_duplicates(docs)) == sorted([r for r in rows if r[0] != 3], key=str)
    model = language_id.fit(docs.select("doc_id", "text", F.lit("xx").alias("lang")))
    assert pairs(language_id.keep_identified(docs, model)) == sorted([r for r in rows if r[1]], key=str)


def test_evolved_packings_hold_every_piece_and_never_need_more_sequences():
    rng = np.random.default_rng(8)
    for size in (1, 7, 300):
        lengths = np.sort(rng.integers(1, 100, size))
        brought = packing.best_fit_all(rng.permutation(size), lengths, packing.OpenBins(100))
        bins = packing.evolve(lengths, 100, 1, brought)
        assert sorted(i for b in bins for i in b) == list(range(size))
        assert max(lengths[b].sum() for b in bins) <= 100 and len(bins) <= len(brought)
    # The best packing of these three pairs is one that plain best fit does not find.
    lengths = np.array([20, 20, 30, 30, 40, 60])
    assert len(packing.evolve(lengths, 100, 1, [[0, 3, 2], [1, 4], [5]])) <= 3


def test_packing_keeps_every_token_once_and_fills_sequences(docs, rows, nothing):
    tokenizer = Tokenizer.from_file(BYTE_JSON)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t, *_ in rows}
    pieces = packing.pack_documents(docs, BYTE_JSON, capacity=256).toPandas()
    for p in pieces.itertuples():
        assert zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {i: len(x) for i, x in ids.items()}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 256
    assert pieces["sequence_id"].nunique() <= 1.05 * pieces["length"].sum() / 256 + 1
    assert packing.pack_documents(nothing, BYTE_JSON).count() == 0


def test_languages_are_told_apart_and_unseen_words_back_off(spark, nothing):
    # A few made-up sentences per language.
    known = {"en": "the house and the garden with this thing", "de": "der garten und das haus mit diesem ding"}
    docs = spark.createDataFrame([(i, t, l) for i in range(20) for l, t in known.items()], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    asked = [(1, "The thing!"), (2, "gartens dieses"), (3, None), (4, "12 + 3"), (5, ""), (6, "½ ①")]
    got = {r[0]: r[1] for r in language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "und"}
    assert language_id.identify(docs.limit(1), language_id.fit(nothing)).first()["lang_pred"] == "und"


def test_a_rare_language_is_learned_beside_a_large_one(spark):
    # Made-up sentences.
    texts = [(i, f"the house and the garden {'bcdfghklmn'[i % 10] * 3}", "en") for i in range(5000)]
    texts.append((5000, "talo ja puutarha", "fi"))
    model = language_id.fit(spark.createDataFrame(texts, "doc_id long, text string, lang string"), sample_documents=50)
    assert model.languages == ["en", "fi"]
    asked = spark.createDataFrame([(1, "puutarha ja talo"), (2, "bbb ccc ddd fff ggg")], "doc_id long, text string")
    assert {r[0]: r[1] for r in language_id.identify(asked, model).collect()} == {1: "fi", 2: "en"}


def test_token_counts_are_those_of_the_library(docs, rows, nothing):
    model = SentencePieceProcessor(model_file=PIECES)
    got = {r[0]: tuple(r[1:]) for r in token_lengths.count_tokens(docs, PIECES, limit=100).collect()}
    want = {i: (len((t or "").encode()), n := len(model.encode(t or "")), n > 100) for i, t, *_ in rows}
    assert got == want
    assert token_lengths.count_tokens(nothing, PIECES).count() == 0


def test_byte_pairs_match_the_library_and_round_trip():
    ranks = byte_pairs.read_ranks(BYTE_RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs, texts = byte_pairs.BytePairs(ranks), [t or "" for t in made_up_texts()]
    for (ids, decoded), text in zip(pairs.encode(texts), texts):
        assert ids.tolist() == library.encode_ordinary(text)
        assert decoded == text.encode() == pairs.decode([ids])[0]


def test_long_words_are_encoded_whole():
    """Made-up runs without spaces, some of them starting beside the places where pieces end."""
    ranks = byte_pairs.read_ranks(BYTE_RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, texts = random.Random(8), ["b" + "ha" * 700, " " + "─" * 1000, "x" + "a" * 999, "=-" * 500 + "|"]
    for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", "ÀÉéü", "的是了在", "#=-"):
        texts += ["".join(rng.choices(letters, k=rng.randint(50, 400))) for _ in range(40)]
        texts.append("".join(rng.choices(letters, k=20_000)))
    for (ids, decoded), text in zip(byte_pairs.BytePairs(ranks).encode(texts), texts):
        assert ids.tolist() == library.encode_ordinary(text)
        assert decoded == text.encode()


def test_byte_pair_round_trips_give_the_digests_of_the_library(docs, rows, nothing):
    ranks = byte_pairs.read_ranks(BYTE_RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for i, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(d).hexdigest() for d in (" ".join(map(str, ids)).encode(), (text or "").encode())]
        want.append((i, len(ids), *digests))
    assert sorted(map(tuple, byte_pairs.round_trips(docs, BYTE_RANKS).collect())) == sorted(want)
    assert byte_pairs.round_trips(nothing, BYTE_RANKS).count() == 0


def test_language_model_base_score_and_gain_over_it(docs, rows, nothing):
    def tokens(text):
        return [*(text or "").encode().lower().split(), b""]

    counts = Counter(w for i, t, *_ in rows if i % 3 for w in tokens(t))
    total, types = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    for i, t, *_ in rows:
        words, r = tokens(t), got[i]
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (total + types + 1)) for w in words))
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_language_model_places_rare_words_by_their_neighbours(spark):
    # Made-up words with one ending: even ones follow "left", odd ones "right".
    texts = [f"left {i:04d}xe right {i + 1:04d}xe" for i in range(0, 4000, 2)] * 2
    texts += ["left 3996xe right 3997xe", "left 3997xe right 3996xe"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = language_model.score_texts(docs, F.col("doc_id") < 4000).where("held_out").orderBy("doc_id").collect()
    assert scores[0]["score"] > scores[1]["score"] + 1


def test_exchange_gains_are_those_of_the_likelihood_and_end_in_an_optimum():
    rng = np.random.default_rng(2)
    pairs = rng.poisson(rng.gamma(0.3, 4, (40, 40))).astype(float)

    def likelihood(of):
        member = np.eye(4)[of]
        n = member.T @ pairs @ member
        return sum((x * np.log(np.maximum(x, 1e-12))).sum() * f for x, f in ((n, 1), (n.sum(0), -1), (n.sum(1), -1)))

    of = language_model.exchange_clusters(pairs, 4)
    for classes in (np.arange(40) % 4, of):
        member, own = np.eye(4)[classes], np.diag(pairs)
        itself = own[:, None] * member
        gains = language_model.exchange_gains(
            member.T @ pairs @ member, classes, pairs @ member - itself, pairs.T @ member - itself, own
        )
        moved = [[likelihood(np.where(np.arange(40) == i, c, classes)) for c in range(4)] for i in range(40)]
        kept = gains[np.arange(40), classes]
        assert gains - kept[:, None] == pytest.approx(np.array(moved) - likelihood(classes), abs=1e-6)
    assert (gains <= kept[:, None] + 1e-6).all()


def test_quality_counts_match_plain_python(docs, rows, nothing):
    got = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert got[i]["word_chars"] == sum(map(len, words))
        assert got[i]["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert got[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        # Invented words hold no common ones, so there is no reference to fail.
        assert got[i]["kept"] == (not got[i]["base_failed"])
    assert quality.judge(nothing).count() == 0


def test_junk_shapes_no_reference(spark):
    # Made-up texts: French-like ones, and more symbol junk than that.
    rng = random.Random(9)
    common, words = quality.COMMON_WORDS["fr"], ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(300)]
    french = [" ".join(rng.choice(common) if rng.random() < 0.3 else rng.choice(words) for _ in range(250)) for _ in range(60)]
    junk = [" ".join(rng.choice(words).upper() + "$%#&" for _ in range(250)) for _ in range(240)]
    docs = spark.createDataFrame(list(enumerate(french + junk)), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality.judge(docs).where("kept").collect()}
    assert kept == set(range(60))


def test_toxicity_network_learns_words_it_is_shown():
    # Made-up insults among made-up words.
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioklmnrst", k=5)) for _ in range(200)]
    texts, labels = [], []
    for i in range(1200):
        text = rng.choices(words, k=60)
        if i % 2:
            text[rng.randrange(60)] = rng.choice(["zonkhead", "blorgface"])
        texts.append(" ".join(text))
        labels.append(i % 2)
    scorer = toxicity.Scorer(toxicity.train(texts[:1000], labels[:1000]))
    scores = scorer.score(texts[1000:])
    assert ((scores >= 0.5) == np.array(labels[1000:])).mean() > 0.9
    assert scorer.score(["", " "]).tolist() == [0.0, 0.0]
