"""Exact deduplication of texts with skew-safe combining.

Texts are equal only when every character is; a digest decides where rows go,
never whether they are equal.

1. Every task combines the equal texts it holds (the partial aggregation), so
   a text leaves a task once however often it occurs there.
2. Groups meet by digest, text and a salt taken from the task, so the copies
   of one hot text from all tasks are spread over ``SALTS`` reducers.
3. The salts' winners of each text meet and give the final winner and count.
4. Every row looks up its group by digest. Should two different texts share a
   digest, the rows of just those digests are looked up by full text.

Only built-in SQL functions run here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import ids_and_texts, stored, whole_rows

SALTS = 16


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def text_groups(rows: DataFrame, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per distinct text: ``digest``, ``text``, ``keep_id`` (largest id), ``group_size``."""
    salted = (
        rows.select("doc_id", "text", digest(F.col("text")).alias("digest"))
        .withColumn("salt", F.spark_partition_id() % SALTS)
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """Which document stands for each document's text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id among
    equal texts), ``group_size``, ``kept`` (this row's id is ``keep_id``) and
    ``text_sha256``. Null texts count as empty ones. Rows repeated with the same
    id and text are all marked as kept; :func:`drop_exact_duplicates` leaves one.
    A null id never wins over another; a group with null ids only keeps them.
    An empty table gives an empty result. Other columns are ignored.
    """
    rows = ids_and_texts(docs, id_col, text_col)
    groups = stored(
        text_groups(rows, digest).select("digest", "keep_id", "group_size"), "exact-dedup"
    )
    keyed = rows.select(
        "doc_id", "text", F.sha2("text", 256).alias("text_sha256"), digest(F.col("text")).alias("digest")
    )
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    if shared.isEmpty():
        found = keyed.drop("text").join(groups, "digest")
    else:
        found = _found_by_text(keyed, groups, shared, rows, digest)
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _found_by_text(keyed, groups, shared, rows, digest) -> DataFrame:
    """The look-up when some digests stand for several texts: those go by full text."""
    plain = keyed.drop("text").join(shared, "digest", "left_anti").join(groups, "digest")
    in_doubt = keyed.join(shared, "digest", "left_semi")
    texts = text_groups(rows, digest).join(shared, "digest", "left_semi")
    return plain.unionByName(in_doubt.join(texts, ["digest", "text"]).drop("text"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row per distinct text, all columns unchanged.

    The row with the largest id stays; of rows repeated with that id and text, any one.
    """
    rows = whole_rows(docs, id_col, text_col)
    groups = stored(
        text_groups(rows).select(F.col("keep_id").alias("of_id"), F.col("digest").alias("of_text")), "exact-dedup"
    )
    kept = rows.join(
        groups,
        F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.sha2("text", 256) == F.col("of_text")),
        "left_semi",
    )
    repeated = rows.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("again"))
    if repeated.isEmpty():
        return kept.select("row.*")
    again = F.col("doc_id").eqNullSafe(F.col("again"))
    once = kept.join(repeated, again, "left_anti")
    return once.unionByName(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"])).select("row.*")
