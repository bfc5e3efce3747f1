"""Stratified shards: even sizes, gapless slots and the same mixture in each; the rows are made up for the test."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from pedalcast.llm import queries, stratified_shards


def check(rows, shards, n):
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == n and max(sizes.values()) - min(sizes.values()) <= 1 and (n < shards or set(sizes) == set(range(shards)))
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_mixture_and_hot_source(spark, monkeypatch):
    monkeypatch.setattr(stratified_shards, "BUCKET_ROWS", 100)
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), (F.col("id") % 5).cast("string")))
    df = spark.range(5003).select("id", source.alias("source"), F.lit("x").alias("slot"))
    rows = stratified_shards.assign_shards(df, 8).collect()
    check(rows, 8, 5003)
    whole, per_shard = Counter(r.source for r in rows), Counter((r.shard, r.source) for r in rows)
    for name, n in whole.items():
        assert all(abs(per_shard[s, name] - n / 8) <= 2 for s in range(8)), name
    again = stratified_shards.assign_shards(df.repartition(7, "source").orderBy(F.desc("id")), 8).collect()
    assert {r.id: (r.shard, r.slot) for r in rows} == {r.id: (r.shard, r.slot) for r in again}


def test_repeated_null_and_missing_rows(spark):
    df = spark.createDataFrame([(None, None)] * 5 + [(1, "a")] * 6, "doc_id long, source string")
    check(stratified_shards.assign_shards(df, 4).collect(), 4, 11)
    check(stratified_shards.assign_shards(df.limit(2), 4).collect(), 4, 2)
    assert stratified_shards.assign_shards(df.limit(0), 4).count() == 0


def test_written_shards_keep_slot_order(spark, tmp_path):
    assigned = stratified_shards.assign_shards(spark.range(500).withColumn("source", F.lit("a")), 4)
    stratified_shards.write_shards(assigned, str(tmp_path / "out"))
    slots = [r.slot for r in spark.read.parquet(str(tmp_path / "out" / "shard=2")).orderBy(F.col("_metadata.file_name"), "slot").collect()]
    assert slots == list(range(125))


def test_documents(spark, sf0001):
    docs = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = queries.shard_assignments(spark, sf0001).collect()
    check(rows, 8, len(docs))
    assert all((r.size, r.text_crc32) == (len(docs[r.doc_id]) + 1, zlib.crc32(docs[r.doc_id])) for r in rows)
