"""Helpers shared by the text operators: reading documents, writing intermediate tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import courtline.llm
from courtline.config import run_dir
from courtline.functions.shipping import ship_by_value

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return. It is also what bytes.split() splits at.
SPACES = "\\x20\\x09-\\x0D"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Functions of this package run on executors that may not have it installed.
ship_by_value(courtline.llm)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``labels`` table of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, "labels.parquet"))


def ids_and_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``; a null text becomes an empty one."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def whole_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` as :func:`ids_and_texts` gives them, and the whole ``row``.

    Joins can then add columns of any name without a clash with those of ``docs``.
    """
    return docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The copy cuts the lineage, survives the loss of executors, and gives Spark
    the true size of the table, which decides whether a join may broadcast it.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_number(id_col: Column | str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to: crc32 of its id as text, modulo ``folds``."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(c.cast("string"), F.lit("")).cast("binary")) % folds


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def words_of(text: Column) -> Column:
    """Words of a text: the longest runs without white space. No words: an empty array."""
    return F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")
