"""Turn raw documents into a clean, deduplicated and tokenised training corpus.

Each stage takes what the one before kept, as ``(spark, docs, data_dir)``, and is written
and read again before the next begins, so a stage that fails can be run again alone. All
stages but the last return the columns of ``documents``. Rows that repeat an id stand for
one document and stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import encode_documents
from tidemark.llm.contamination import find_contamination, stored_index
from tidemark.llm.corpus import fold
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.quality_cnn import GOOD_SCORE, score_column, train
from tidemark.llm.similar_texts import join_similar
from tidemark.session import scratch_path, table

#: Documents that share this much of their text are copies of each other.
SIMILAR = 0.8


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; a quarter of the labels stays unseen for evaluation."""
    network = train(docs, table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2))
    return docs.where(score_column(network) >= GOOD_SCORE)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold. If less than a fifth of a text is left, the document was a near copy and goes."""
    enough = F.length("__lines.text") > F.length("text") * (1 - SIMILAR)
    cut = remove_repeated_lines(docs, result="__lines").where((F.col("__lines.n_removed") == 0) | enough)
    new = {"text": F.col("__lines.text"), "n_chars": F.when(F.col("__lines.n_removed") > 0, F.length("__lines.text")).otherwise(F.col("n_chars"))}
    return cut.select(*(new[c].cast(docs.schema[c].dataType).alias(c) if c in new else c for c in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id. A document without an id stays."""
    others = join_similar(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item. Documents without an id are told apart by their text."""
    keyed = docs.withColumn("__key", F.coalesce(F.concat(F.lit("id "), F.col("doc_id").cast("string")), F.concat(F.lit("text "), F.sha2("text", 256))))
    found = find_contamination(stored_index(keyed, "__key"), table(spark, data_dir, "benchmark")).where(F.size("hit_words") > 0)
    return keyed.join(found.select(F.col("id").alias("__key")).distinct(), "__key", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", cut_repeated_lines),
    ("similar_texts", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is kept under the session's shared folder."""
    docs, path = table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{k}-{name}")
        docs = spark.read.parquet(f"{path}/{k}-{name}")
    return docs
