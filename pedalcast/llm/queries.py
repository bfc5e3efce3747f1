"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import (
    bpe,
    circulant_minhash,
    edit_matching,
    fill_in_middle,
    filter_audit,
    html_blocks,
    line_alignment,
    permutation_index,
    radix_dedup,
    stratified_shards,
    suffix_trees,
    toxicity,
    warc,
)
from pedalcast.session import checkpoint_root
from pedalcast.sources.tables import read_table


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.read_vocabulary(os.path.join(folder, "word_bpe_49k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, vocabulary, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as an archive gives it back: its payload's size and digest, and whether it revisits another."""
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archive(read_table(spark, data_dir, "pages"), folder)
    records, stored = warc.read_archive(spark, folder), F.col("payload").isNotNull()
    return records.select(
        "page_id",
        F.when(stored, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_blocks.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates (similarity 0.85 or more), and whether it is the one to keep."""
    found = circulant_minhash.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
    return found.withColumnRenamed("component", "component_id").withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return permutation_index.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity score; a third of the ids never serves for training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.train_on_labels(docs, labels)
    return toxicity.score(docs, model, name="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 35 words that occur again: words, removed words, digest of the rest."""
    found = suffix_trees.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without 50-byte strings of earlier documents: bytes, removed bytes and runs, digest of the rest."""
    found = radix_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it shares, in order, with earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_alignment.without_common_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, whole or slightly edited."""
    found = edit_matching.matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), "item_id", "distance")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among eight of equal row counts, each with the mixture of sources of the whole."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
    )
    return stratified_shards.assign_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, in every order they can run in.

    A: fewer than 100 words; B: under 80 % of the words distinct; C: more than 10 % capital letters; D: holds one of
    the symbols #$%&*|; E: a copy of a document with a smaller id.
    """
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("words", F.array_remove(F.split("text", r"[ \t-\r]+"), ""))
    checked = docs.select(
        "doc_id", "lang", F.unhex(F.md5(F.col("text").cast("binary"))).alias("content"),
        (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    folder = f"{checkpoint_root(spark)}/checked-documents-{uuid.uuid4().hex}"
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.hex("content"))  # ids may repeat in odd tables
    checked.join(labels, "doc_id", "left").withColumn("key", F.unhex(F.md5(key.cast("binary")))).write.parquet(folder)
    docs = spark.read.parquet(folder)
    fails = {name: docs.where(name) for name in "ABCD"} | {"E": filter_audit.later_copies(docs, "doc_id", "content")}
    return filter_audit.audit(docs, fails, key="key", part="lang", lost={"good_lost": "good", "toxic_lost": "toxic"})


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example or as it is: form, cuts, digests of the result and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("example").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("example"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
