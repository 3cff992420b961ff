"""The text operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one DataFrame. Tokenizer
files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import (
    alignment, byte_pairs, exact_dedup, harmonic, language_id, language_model, minhash, packing, personal_data,
    quality, token_lengths, toxicity, whitening,
)
from courtline.llm.common import read_documents, read_labels, split_number

BYTE_BPE_JSON = "byte_bpe_50k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_BPE_JSON = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers per document: counts and places, with a digest of the pattern matches."""
    found = personal_data.personal_data(read_documents(spark, data_dir))
    return found.select(
        "doc_id",
        *[personal_data.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(personal_data.as_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.as_text(F.col("spans")).alias("spans"),
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they are more than 4096."""
    return token_lengths.count_tokens(read_documents(spark, data_dir), tokenizer_file(PIECE_MODEL))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over two-word shingles."""
    return minhash.near_duplicates(read_documents(spark, data_dir), width=2)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), tokenizer_file(BYTE_BPE_JSON))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = read_documents(spark, data_dir)
    model = language_id.fit(docs.where(split_number("doc_id", 4) != 2))
    return language_id.identify(docs, model).select(
        "doc_id", (split_number("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"
    )


def byte_pair_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return byte_pairs.round_trips(read_documents(spark, data_dir), tokenizer_file(BYTE_BPE_RANKS))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances to the languages' usual text, and verdict for every document."""
    return quality.judge(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document; a seventh of the documents is held out from training."""
    docs = read_documents(spark, data_dir)
    return language_model.score_texts(docs, split_number("doc_id", 7) != 2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    docs = read_documents(spark, data_dir)
    weights = toxicity.fit(docs, read_labels(spark, data_dir).where(split_number("doc_id", 5) != 0))
    return toxicity.score_toxicity(docs, weights).select(
        "doc_id", (split_number("doc_id", 5) == 0).alias("held_out"), "score", "predicted"
    )


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the byte-level and the piece tokenizer on every document."""
    return alignment.align_documents(
        read_documents(spark, data_dir), tokenizer_file(BYTE_BPE_JSON), tokenizer_file(PIECE_MODEL)
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their four leading principal components, scaled to variance one."""
    return whitening.whiten(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))


def pack_by_length_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens by length class."""
    return harmonic.pack_harmonic(read_documents(spark, data_dir), tokenizer_file(WORD_BPE_JSON))
