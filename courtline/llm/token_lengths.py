"""Token counts of documents from a two-tier look-up of word lengths.

The first tier is a small table of the corpus's most frequent words and their
token counts, broadcast to every task. The second is each task's own cache,
filled by the tokenizer as unseen words turn up. Words never move: frequent ones
are found by sketches of fixed size, which tasks build where the texts lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import ids_and_texts
from courtline.llm.token_counts import LONGEST_CACHED, PieceCounts

# Words in the broadcast table (under 1 MB), and items that a sketch tracks to find them.
FREQUENT_WORDS = 4096
TRACKED_WORDS = 16384
SKETCH_GROUPS = 32


def frequent_words(rows: DataFrame) -> list[str]:
    """The words that occur most over all texts, by mergeable frequent-item sketches."""
    words = rows.select(F.explode(F.split("text", "[ \n]")).alias("word"), F.spark_partition_id().alias("task"))
    words = words.where((F.col("word") != "") & (F.length("word") <= LONGEST_CACHED))
    tracked = F.lit(TRACKED_WORDS)
    sketches = words.groupBy((F.col("task") % SKETCH_GROUPS).alias("part")).agg(
        F.call_function("approx_top_k_accumulate", F.col("word"), tracked).alias("sketch")
    )
    whole = sketches.groupBy(F.lit("all")).agg(F.call_function("approx_top_k_combine", F.col("sketch"), tracked).alias("sketch"))
    top = whole.select(F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(FREQUENT_WORDS)).alias("top"))
    found = top.first()
    return [item["item"] for item in found["top"]] if found else []


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Number of tokens of every whole text, without begin, end or other special tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens). Null and empty texts have 0 bytes and tokens. One row
    comes back for each input row.
    """
    rows = ids_and_texts(docs, id_col, text_col)
    words = frequent_words(rows)
    lengths = dict(zip(words, PieceCounts(model_path).count_words(words)))
    shared = docs.sparkSession.sparkContext.broadcast(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(model_path, shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found = counts.count(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(found, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    sized = rows.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    counted = sized.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
