"""Quality rules by divergence from what a language's text usually looks like.

Two histograms describe a document: its characters by class, and its words by
the common words of a language. References are the same histograms summed over
the corpus, one per language. A document passes when both of its histograms lie
within a Jensen-Shannon distance of one language's references; too short a text
is not held against the word histogram. Simple counts of repetition and length
come first. Only built-in SQL functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import ids_and_texts, stored, words_of

# Frequent function words of each supported language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "auf", "für", "ist", "im", "ein"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "with", "on", "by"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "dans"],
}
# Character classes beside white space and all that is in none of them (mostly small letters).
CHARACTER_CLASSES = [r"\p{Lu}", r"\p{Nd}", r"[.,;:'?\x22()-]", r"[\p{S}!#*%&|@/\\_]"]
SYMBOLS = "#*$%&|<>"

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# The largest distances to a reference (0 to 1), and the words from which the second one counts.
MOST_CHARACTER_DISTANCE = 0.24
MOST_WORD_DISTANCE = 0.25
WORDS_TO_COMPARE = 200
# Common words that a document must have, of each 100, to count for its language's reference.
LEAST_COMMON_PERCENT = 5


def removed(text: Column, pattern: str) -> Column:
    """Number of characters that match ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))


def shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two distributions: 0 for equal ones, 1 for disjoint ones."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0).cast("double"), lambda s, t: s + t)))


def repeated_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside a three-word window that occurs more than once.

    Sorting the windows' hashes brings equal ones together; each repeated window
    then covers the words up to the next one, three at most.
    """
    last = F.size("words") - 2
    window = F.transform(
        F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("w"), i.alias("at")
        ),
    )
    rows = rows.withColumn("_sorted", F.sort_array(window))
    equal = F.zip_with(
        "_sorted", F.slice("_sorted", 2, F.greatest(F.lit(1), F.size("_sorted"))),
        lambda a, b: F.when(a["w"] == b["w"], F.array(a["at"], b["at"])),
    )
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda e: e.isNotNull()))))
    rows = rows.withColumn("_places", places)
    covered = F.zip_with(
        "_places", F.slice("_places", 2, F.greatest(F.lit(1), F.size("_places"))),
        lambda a, b: F.least(F.lit(3), b - a).cast("bigint"),
    )
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda s, n: s + n)
    return rows.withColumn("n_repeat_words", total).drop("_sorted", "_places")


def _occurrences(line: str, word: str) -> Column:
    """How often a word occurs in a line of words that have spaces of their own."""
    without = F.replace(F.col(line), F.lit(f" {word} "), F.lit(""))
    return F.floor((F.length(line) - F.length(without)) / (len(word) + 2)).cast("int")


def measures(rows: DataFrame) -> DataFrame:
    """Counts and histograms of every document."""
    text = F.col("text")
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    rows = repeated_words(rows.withColumn("words", words_of(text)))
    rows = rows.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    # Each common word with a space of its own on either side.
    common = F.array_join(F.filter("words", lambda w: w.isin(every)), "  ")
    rows = rows.withColumn("_common", F.concat(F.lit(" "), common, F.lit(" ")))
    return rows.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.length(text).alias("n_chars"),
        F.array(*[removed(text, c) for c in CHARACTER_CLASSES]).alias("classes"),
        F.array(*[_occurrences("_common", w) for w in every]).alias("common"),
    )


def histograms(measured: DataFrame) -> DataFrame:
    """Adds the character histogram and one word histogram per language."""
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    spaces = F.col("n_chars") - F.col("word_chars")
    total = F.aggregate("classes", F.lit(0), lambda s, n: s + n)
    chars = F.concat(
        F.col("classes").cast("array<bigint>"), F.array(spaces, F.col("word_chars") - total)
    )
    out = measured.withColumn("chars", chars)
    for lang, words in COMMON_WORDS.items():
        known = [F.get("common", F.lit(every.index(w))).cast("bigint") for w in words]
        out = out.withColumn(f"words_{lang}", F.array(*known, F.col("n_words") - sum(known, F.lit(0))))
    return out


def references(counted: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Character and word shares of each language, over all documents that pass the simple rules.

    A document counts for the language whose common words it holds most of; one
    with hardly any counts for none, so junk shapes no reference. Only one row of
    sums per language comes to the driver.
    """
    hits = F.array(
        *[F.struct((-F.element_at(f"words_{lang}", -1)).alias("n"), F.lit(lang).alias("lang")) for lang in COMMON_WORDS]
    )
    best = F.array_max(hits)
    common = 100 * (F.col("n_words") + best["n"]) >= LEAST_COMMON_PERCENT * F.col("n_words")
    used = counted.where(~F.col("base_failed") & common).withColumn("lang", best["lang"])
    out = {}
    for lang, words in COMMON_WORDS.items():
        sums = [F.sum(F.get("chars", F.lit(i))) for i in range(len(CHARACTER_CLASSES) + 2)]
        sums += [F.sum(F.get(f"words_{lang}", F.lit(i))) for i in range(len(words) + 1)]
        row = [int(x or 0) for x in used.where(F.col("lang") == lang).agg(*sums).first()]
        chars, common = row[: len(CHARACTER_CLASSES) + 2], row[len(CHARACTER_CLASSES) + 2 :]
        if sum(common):
            out[lang] = ([n / sum(chars) for n in chars], [n / sum(common) for n in common])
    return out


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and the
    distances to the nearest language. Null and empty texts have no words and
    fail. Without any reference nothing but the simple rules decides. One row
    comes back for each input row.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    measured = stored(measures(ids_and_texts(docs, id_col, text_col)), "quality")
    counted = histograms(measured.withColumn("base_failed", failed))
    found = []
    for lang, (chars, words) in references(counted).items():
        of_chars = distance(shares(F.col("chars"), F.col("n_chars")), F.array(*map(F.lit, chars)))
        of_words = distance(shares(F.col(f"words_{lang}"), F.col("n_words")), F.array(*map(F.lit, words)))
        counts = F.col("n_words") >= WORDS_TO_COMPARE
        excess = F.greatest(
            of_chars / MOST_CHARACTER_DISTANCE, F.when(counts, of_words / MOST_WORD_DISTANCE).otherwise(0.0)
        )
        found.append(F.struct(excess.alias("excess"), of_chars.alias("chars"), of_words.alias("words")))
    nothing = F.struct(F.lit(0.0).alias("excess"), F.lit(0.0).alias("chars"), F.lit(0.0).alias("words"))
    nearest = F.array_min(F.array(*(found or [nothing])))
    return counted.withColumn("nearest", nearest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("nearest.excess") <= 1)).alias("kept"),
        F.col("nearest.chars").alias("character_distance"),
        F.col("nearest.words").alias("word_distance"),
    )
