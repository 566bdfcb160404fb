"""The text operators applied to whole corpus tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.decontamination import benchmark_overlap
from buyerlens.llm.exact_dedup import exact_duplicates
from buyerlens.llm.language_id import identify_languages, train_language_model
from buyerlens.llm.language_model import score_documents
from buyerlens.llm.licences import scan_licences
from buyerlens.llm.mixing import mix_sources
from buyerlens.llm.ranked_search import search_documents
from buyerlens.llm.simhash import near_duplicates
from buyerlens.llm.storage import hand_over_few_texts
from buyerlens.llm.token_alignment import align_tokens
from buyerlens.llm.token_shards import read_index, write_training_order
from buyerlens.llm.toxicity import score_toxicity, train_toxicity_model
from buyerlens.sources.tables import new_run_dir, raw_path

#: Vocabulary files within the tokenizer folder.
BYTE_VOCABULARY = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    hand_over_few_texts(spark)
    return spark.read.parquet(raw_path(data_dir, name))


def _in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the checksum of a key's text leaves this remainder; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = _in_fold("doc_id", 3, 1)
    model = train_language_model(docs.where(~held_out))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in training order: the slot, shard, byte offset and documents of every sequence written."""
    path = new_run_dir(spark, "training-order")
    write_training_order(_table(spark, data_dir, "documents"), path, tokenizer_file(TOKEN_RANKS))
    return read_index(spark, path)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document that close fingerprints lead to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(_table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by target weight takes from every document."""
    return mix_sources(_table(spark, data_dir, "documents"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    scored = score_documents(docs.withColumn("training", ~_in_fold("doc_id", 5, 1)), "training", tokenizer_file(WORD_PIECES))
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = _in_fold("doc_id", 5, 0)
    model = train_toxicity_model(docs, _table(spark, data_dir, "labels").where(~held_out))
    score = F.col("score")
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (score >= 0.5).cast("int").alias("predicted"))


def document_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document's text, and how many share it."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary correspond in every document."""
    return align_tokens(_table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY), tokenizer_file(WORD_PIECES))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
