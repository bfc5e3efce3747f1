"""Documents to tokens: the stages that turn a raw corpus into training data, each run on all that the last one kept."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import bpe, circulant_minhash, edit_matching, line_alignment, toxicity
from pedalcast.session import checkpoint_root
from pedalcast.sources.tables import read_table

#: Toxicity from which a document goes.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels table does not find toxic."""
    model = toxicity.train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, name="_toxicity").where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def cut_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines they share with earlier ones; those left without any text go.

    n_chars, if there, is set to the new length.
    """
    cut = line_alignment.without_common_lines(docs).where("n_removed = 0 OR trim(text) <> ''").drop("n_lines", "n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else cut


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates; rows without an id stay.

    Documents are told apart by id and text, so a repeated id does not take other texts along. Of rows that are equal
    in both, one stays.
    """
    this = F.xxhash64("doc_id", "text")
    found = circulant_minhash.near_duplicates(docs.where("doc_id IS NOT NULL").select(this.alias("this"), "text"), id="this")
    known = docs.where("doc_id IS NOT NULL").select("doc_id", this.alias("this")).groupBy("this").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    groups = found.select("this", "component").distinct().join(known, "this")
    first = groups.groupBy("component").agg(F.min(F.struct("doc_id", "this")).alias("first"))
    judged = groups.join(first, "component").select(F.col("this").alias("_this"), (F.col("first.this") != F.col("this")).alias("copy"), "rows")
    unique = docs.join(judged.where("copy OR rows > 1"), this == F.col("_this"), "left_anti")
    repeated = docs.join(judged.where("NOT copy AND rows > 1"), this == F.col("_this"), "left_semi")
    return unique.unionByName(repeated.dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return edit_matching.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids and the text they decode to."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode(docs, vocabulary, decoded="decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("common_lines", cut_common_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's rows are stored in the shared folder before the next reads them."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
