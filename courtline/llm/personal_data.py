"""Personal identifiers found by pattern and, from there, by context.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
These seeds teach the words that announce an identifier ("mail:", "call"):

* a context is the word in front of an identifier. Its followers speak for it if
  they are identifiers themselves, and against it if they cannot be: plain words,
  strings unlike the identifiers that the context is known for, and numbers that
  fail the check of the kind, such as a card number with a wrong check digit.
  Strings that may be identifiers but are not known as such count neither way;
* an unseen string is as reliable as its most reliable context.

Spark scores this graph of contexts and strings in turns: reliable contexts
announce strings, which in turn speak for further contexts, until no context is
added. Only built-in SQL functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import SPACES, ids_and_texts, stored, whole_rows, words_of

KINDS = ("email", "ip", "card", "phone")

# What each kind looks like. The look-behinds let a match start only where a run
# of its characters starts (or the previous match ended), and the possessive
# quantifiers never give a character back; both keep very long runs linear and
# change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without this have no match at all.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# What an unseen identifier may look like: a run of visible characters with a digit
# or an @, or groups of digits with single spaces between them.
DIGITS = r"[0-9][0-9()/-]*+"
IDENTIFIER_LIKE = (
    rf"(?:\G|(?<![^{SPACES}]))(?:[+(]*+{DIGITS}"
    rf"(?:(?<=[0-9)])\x20[(]?{DIGITS}(?=[.,;:!?)]*+(?:[{SPACES}]|$)))*+"
    rf"|[^{SPACES}0-9@]*+[0-9@])[^{SPACES}]*+"
)

LEAST_RELIABILITY = 0.8
LEAST_SEEDS = 5
# Elements of an array that are worked on together, so that very long ones are not copied for every element.
CHUNK = 64

SPAN = "array<struct<start:int,rank:int,end:int,value:string,context:string>>"


def chunks(items: str) -> Column:
    """An array column cut into arrays of ``CHUNK`` elements."""
    size = F.size(items)
    starts = F.when(size > 0, F.sequence(F.lit(0), F.floor((size - 1) / CHUNK).cast("int")))
    return F.coalesce(
        F.transform(starts, lambda i: F.slice(items, i * CHUNK + 1, F.lit(CHUNK))), F.array()
    )


def before(parts: str, of_part, combine) -> Column:
    """For each chunk what ``combine`` makes of all earlier ones, starting from 0."""
    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
    return F.aggregate(
        F.transform(parts, of_part),
        begun,
        lambda done, n: F.struct(
            combine(done["at"], n).cast("int").alias("at"), F.array_append(done["out"], done["at"]).alias("out")
        ),
        lambda done: done["out"],
    )


def _width(pairs: Column) -> Column:
    return F.aggregate(pairs, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["value"]))


def _placed(rank: int):
    """Makes spans of one chunk of matches, the first gap of which starts at ``first``."""

    def span(at: Column, p: Column) -> Column:
        gap = F.rtrim(F.translate(p["gap"], "\t\n\v\f\r", "     "))
        start = at + F.length(p["gap"])
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(p["value"])).alias("end"),
            p["value"].alias("value"), F.lower(F.substring_index(gap, " ", -1)).alias("context"),
        )

    def placed(pairs: Column, first: Column) -> Column:
        return F.aggregate(
            pairs,
            F.struct(first.alias("at"), F.array().cast(SPAN).alias("out")),
            lambda done, p: F.struct(
                (done["at"] + F.length(p["gap"]) + F.length(p["value"])).alias("at"),
                F.array_append(done["out"], span(done["at"], p)).cast(SPAN).alias("out"),
            ),
            lambda done: done["out"],
        )

    return placed


def located(rows: DataFrame, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """Adds, for every name in ``patterns``, all matches of the pattern where the condition holds.

    Each match has its place in code points and the word in front of it. Every
    step is a column of its own, as Spark would compute it again for each element
    of an array that uses it.
    """
    text = F.col("text")

    def pairs(pattern: str, needed: Column) -> Column:
        values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
        found = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"))
        return F.when(needed, found).otherwise(F.array())

    return (
        rows.withColumns({f"{n}_pairs": pairs(*p) for n, p in patterns.items()})
        .withColumns({f"{n}_parts": chunks(f"{n}_pairs") for n in patterns})
        .withColumns({f"{n}_before": before(f"{n}_parts", _width, lambda a, b: a + b) for n in patterns})
        .withColumns(
            {
                n: F.flatten(F.zip_with(f"{n}_parts", f"{n}_before", _placed(rank)))
                for rank, n in enumerate(patterns)
            }
        )
        .drop(*[f"{n}_{step}" for n in patterns for step in ("pairs", "parts", "before")])
    )


def apart(found: DataFrame) -> DataFrame:
    """``found`` without those of ``others`` that overlap a span in ``base``; both are in order of start."""
    near = F.transform(
        "parts",
        lambda part: F.filter(
            "base",
            lambda b: (b["end"] > F.get(part, F.lit(0))["start"]) & (b["start"] < F.element_at(part, -1)["end"]),
        ),
    )
    free = F.zip_with(
        "parts", "near",
        lambda part, spans: F.filter(
            part, lambda s: ~F.exists(spans, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
        ),
    )
    return (
        found.withColumn("parts", chunks("others"))
        .withColumn("near", near)
        .withColumn("others", F.when(F.size("base") == 0, F.col("others")).otherwise(F.flatten(free)))
        .drop("parts", "near")
    )


def is_valid(kind: str, value: Column) -> Column:
    """What a match must satisfy beyond its pattern."""
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."),
            lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3)
            & (F.coalesce(F.right(part, F.lit(3)).try_cast("int"), F.lit(0)) <= 255),
        )
    if kind == "card":
        digits = F.translate(value, " -", "")
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(9, 15)
    return F.lit(True)


def _valid_spans(kind: str) -> Column:
    return F.filter(kind, lambda s: is_valid(kind, s["value"]))


def pattern_spans(rows: DataFrame) -> DataFrame:
    """Spans of the fixed patterns (``base``) and other identifier-like strings (``others``)."""
    text = F.col("text")
    digit = text.rlike("[0-9]")
    patterns = {
        kind: (PATTERNS[kind], text.contains(NEEDED[kind]) & (F.lit(True) if kind == "email" else digit))
        for kind in KINDS
    }
    found = located(rows.select("doc_id", "text"), patterns | {"others": (IDENTIFIER_LIKE, digit | text.contains("@"))})
    valid = [_valid_spans(kind) for kind in KINDS]
    return apart(
        found.select(
            "doc_id", F.xxhash64("text").alias("text_key"), F.sort_array(F.concat(*valid)).alias("base"), "others"
        )
    )


def fails(rank: Column, value: Column) -> Column:
    """Whether a string is a number of the kind's own form that its check refuses."""
    bare = F.rtrim(value, F.lit(".,;:!?)"))
    dotted, grouped = bare.rlike(r"^[0-9]+(\.[0-9]+)+$"), bare.rlike(r"^[0-9]([\x20-]?[0-9])*$")
    return (
        F.when(rank == KINDS.index("ip"), dotted)
        .when(rank == KINDS.index("card"), grouped)
        .when(rank == KINDS.index("phone"), bare.startswith("+"))
        .otherwise(F.lit(False))
    )


def _form(value: Column) -> list[Column]:
    """What strings are compared by: visible characters, and whether there are letters and digits."""
    return [
        F.length(F.replace(value, F.lit(" "), F.lit(""))).alias("size"),
        value.rlike(r"\p{L}").cast("int").alias("letters"),
        value.rlike("[0-9]").cast("int").alias("digits"),
    ]


def _range() -> list[Column]:
    """The range of forms in a group."""
    return [f(c).alias(f"{c}_{f.__name__}") for c in ("size", "letters", "digits") for f in (F.min, F.max)]


RANGE = ["size_min", "size_max", "letters_min", "letters_max", "digits_min", "digits_max"]


def _resembles() -> Column:
    """At least half and at most twice as long as a known one, with the same kinds of characters."""
    return (
        (2 * F.col("size") >= F.col("size_min"))
        & (F.col("size") <= 2 * F.col("size_max"))
        & F.col("letters").between(F.col("letters_min"), F.col("letters_max"))
        & F.col("digits").between(F.col("digits_min"), F.col("digits_max"))
        & ~fails(F.col("rank"), F.col("value"))
    )


def announcing_contexts(seeds: DataFrame, graph: DataFrame, uses: DataFrame) -> DataFrame:
    """Contexts that announce identifiers: ``context``, ``rank``, ``reliability`` and the range of forms.

    ``seeds`` has one row per context and kind with ``hits``, the number ``known`` of
    distinct seeds and their range of forms; ``graph`` counts (``n``) the other strings
    after each context; ``uses`` counts all words. A context that has been found
    reliable stays so, hence the turns come to an end.
    """

    def reliable(candidates: DataFrame) -> DataFrame:
        # The followers that may be identifiers of this kind, known or not.
        possible = (
            graph.join(candidates.select("context", "rank", *RANGE), "context")
            .where(_resembles())
            .groupBy("context", "rank")
            .agg(F.sum("n").alias("possible"))
        )
        against = F.greatest(F.lit(0), F.col("uses") - F.col("hits") - F.coalesce("possible", F.lit(0)))
        return (
            candidates.where(F.col("known") >= LEAST_SEEDS)
            .join(uses, "context")
            .join(possible, ["context", "rank"], "left")
            .withColumn(
                "reliability", (F.col("hits") + F.col("gained")) / (F.col("hits") + F.col("learned") + against)
            )
            .where(F.col("reliability") >= LEAST_RELIABILITY)
            .select("context", "rank", "reliability", *RANGE)
        )

    nothing = [F.lit(0.0).alias("gained"), F.lit(0).cast("bigint").alias("learned")]
    found = stored(reliable(seeds.select("*", *nothing)), "personal-data-contexts")
    fresh = found
    while not fresh.isEmpty():
        strings = (
            graph.join(found, "context")
            .where(_resembles())
            .groupBy("value", "rank")
            .agg(
                F.max("reliability").alias("score"),
                *[F.min(c).alias(c) if c.endswith("min") else F.max(c).alias(c) for c in RANGE],
            )
        )
        # A context that has no seeds of its own takes over the forms of those it shares strings with.
        learned = (
            graph.select("context", "value", "n")
            .join(strings, "value")
            .join(found.select("context", "rank"), ["context", "rank"], "left_anti")
            .groupBy("context", "rank")
            .agg(
                F.sum(F.col("n") * F.col("score")).alias("gained"),
                F.sum("n").alias("learned"),
                F.count(F.lit(1)).alias("strings"),
                *[F.min(c).alias(f"l_{c}") if c.endswith("min") else F.max(c).alias(f"l_{c}") for c in RANGE],
            )
        )
        candidates = learned.join(seeds, ["context", "rank"], "left").select(
            "context", "rank", "gained", "learned",
            F.coalesce("hits", F.lit(0)).alias("hits"),
            (F.coalesce("known", F.lit(0)) + F.col("strings")).alias("known"),
            *[F.coalesce(c, f"l_{c}").alias(c) for c in RANGE],
        )
        fresh = stored(reliable(candidates), "personal-data-contexts")
        found = found.unionByName(fresh)
    return found


def context_spans(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Identifiers that only their context gives away: ``doc_id``, ``text_key``, ``more``."""
    others = (
        found.select("doc_id", "text_key", F.explode("others").alias("s"))
        .select("doc_id", "text_key", "s.start", "s.end", "s.value", "s.context")
        .where("context <> ''")
    )
    seeds = stored(
        found.select(F.explode("base").alias("s"))
        .where("s.context <> ''")
        .select("s.context", "s.rank", "s.value", *_form(F.col("s.value")))
        .groupBy("context", "rank")
        .agg(F.count(F.lit(1)).alias("hits"), F.approx_count_distinct("value").alias("known"), *_range()),
        "personal-data-seeds",
    )
    graph = stored(
        others.groupBy("context", "value").agg(F.count(F.lit(1)).alias("n")).select("*", *_form(F.col("value"))),
        "personal-data-graph",
    )
    # A context matters only if seeds or other identifier-like strings follow it.
    contexts = seeds.select("context").unionByName(graph.select("context")).distinct()
    uses = stored(
        rows.select(F.explode(words_of(F.col("text"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.lower("word").alias("context"))
        .agg(F.sum("n").alias("uses"))
        .join(contexts, "context", "left_semi"),
        "personal-data-uses",
    )
    announcing = announcing_contexts(seeds, graph, uses)
    return (
        others.select("*", *_form(F.col("value")))
        .join(announcing, "context")
        .where(_resembles())
        .groupBy("doc_id", "text_key", "start", "end", "value", "context")
        .agg(F.max_by("rank", F.struct("reliability", -F.col("rank"))).alias("rank"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start", "rank", "end", "value", "context")).cast(SPAN).alias("more"))
    )


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All identifiers of every document, in code points with the end exclusive.

    Returns ``doc_id``, ``text_key``, ``base`` (spans of the fixed patterns) and
    ``spans`` (those and the ones found by context), each in order of start and
    kind. Null and empty texts have none; very long ones are read whole, in time
    that grows with their length. Repeated rows each come back. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = ids_and_texts(docs, id_col, text_col)
    found = stored(pattern_spans(rows), "personal-data")
    more = context_spans(rows, found).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "more"
    )
    joined = found.join(more, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select(
        "doc_id",
        "text_key",
        "base",
        F.sort_array(F.concat("base", F.coalesce("more", F.array().cast(SPAN)))).alias("spans"),
    )


def kind_name(rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, KINDS)), rank + 1)


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("bigint")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", kind_name(s["rank"]), s["start"], s["end"])), ","
    )


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every identifier replaced by its kind in brackets, such as ``[email]``.

    Where identifiers overlap, the first one's kind stands for all of them. Texts
    without identifiers, null ones included, and all other columns stay as they are.
    """
    found = personal_data(docs, id_col, text_col).where(F.size("spans") > 0)
    marks = stored(
        found.select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text"), "spans")
        .dropDuplicates(["of_id", "of_text"]),
        "personal-data-marks",
    )
    rows = whole_rows(docs, id_col, text_col)
    joined = rows.join(
        marks, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_text")), "left"
    )
    # Finding a place in a long text takes time, so the part that belongs to a chunk is cut out once.
    joined = joined.withColumn("parts", chunks("spans")).withColumn(
        "first", before("parts", lambda part: F.array_max(F.transform(part, lambda s: s["end"])), F.greatest)
    )
    cut = F.zip_with(
        "parts", "first",
        lambda part, at: F.substr("text", at + 1, F.greatest(F.element_at(part, -1)["start"] - at, F.lit(0))),
    )
    masked = F.transform(F.arrays_zip("parts", "first", "cut"), _masked)
    rest = F.substr("text", F.array_max(F.transform("spans", lambda s: s["end"])) + 1)
    new_text = F.when(F.col("spans").isNull(), F.col("row")[text_col]).otherwise(F.concat(F.array_join(masked, ""), rest))
    return joined.withColumn("cut", cut).select(
        *[(new_text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    )


def _masked(chunk: Column) -> Column:
    """The text of a chunk of spans up to the end of its last one, with each span's kind in its place."""
    begun = F.struct(chunk["first"].alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        chunk["parts"],
        begun,
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= done["at"],
                F.concat(
                    done["out"],
                    F.substr(chunk["cut"], done["at"] - chunk["first"] + 1, s["start"] - done["at"]),
                    F.lit("["), kind_name(s["rank"]), F.lit("]"),
                ),
            ).otherwise(done["out"]).alias("out"),
        ),
        lambda done: done["out"],
    )
