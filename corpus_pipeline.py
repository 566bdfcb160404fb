"""From raw documents to a tokenised training mix, one operator a stage.

Every stage takes ``(spark, docs, data_dir)``, works on all documents that the one
before kept and returns documents with the same columns; the last returns the
sequences it wrote. ``run`` applies them to a data folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.decontamination import benchmark_overlap
from buyerlens.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from buyerlens.llm.mixing import mixed_documents
from buyerlens.llm.queries import TOKEN_RANKS, tokenizer_file
from buyerlens.llm.simhash import near_duplicates
from buyerlens.llm.storage import hand_over_few_texts, stored
from buyerlens.llm.token_shards import read_index, write_training_order
from buyerlens.sources.tables import new_run_dir, raw_path

#: Tells rows apart that have no key of their own; rows equal in key and text are one document.
ROW = "corpus_row_hash"


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is more likely another than the predicted one.

    The model learns from the documents that carry a language. If none does, all that
    have a letter stay.
    """
    hand_over_few_texts(spark)
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = identify_languages(rows, model, key="row")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; exact repeats of a row count as copies."""
    hand_over_few_texts(spark)
    rows = _with_row(docs)
    found = near_duplicates(rows, key=ROW)
    stay = stored(found.where(F.col(ROW) == F.col("component_id")).select(ROW).distinct(), "near-duplicates-kept")
    return rows.join(stay, ROW, "left_semi").dropDuplicates([ROW]).drop(ROW)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a window of a benchmark item."""
    hand_over_few_texts(spark)
    rows = _with_row(docs)
    found = benchmark_overlap(rows, spark.read.parquet(raw_path(data_dir, "benchmark")), key=ROW)
    hit = stored(found.where("contaminated").select(ROW).distinct(), "contaminated")
    return rows.join(hit, ROW, "left_anti").drop(ROW)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents until the sources meet their target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids in training order and list the written sequences with the documents in each."""
    hand_over_few_texts(spark)
    path = new_run_dir(spark, "training-order")
    write_training_order(docs, path, tokenizer_file(TOKEN_RANKS))
    return read_index(spark, path)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read by the next."""
    docs = spark.read.parquet(raw_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
