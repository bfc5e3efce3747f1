"""Shards of equal row counts that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank over its source's size says how far
through the source it comes; sorting all rows by that fraction interleaves the sources in proportion, so that any
stretch of the order, and thus each shard, holds the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are numbered together in one task, about.
BUCKET_ROWS = 20_000


def _with_rank(rows: DataFrame, groups: list[str], order: list[str], rank: str, size: str) -> DataFrame:
    """rows with each one's 0-based rank in its group, by `order`, and the group's size.

    No task sees a whole group: rows are numbered within buckets of neighbouring order values (column bucket), and
    each bucket starts behind the counts of those before it.
    """
    counts = rows.groupBy(*groups, "bucket").agg(F.count("*").alias("_rows"))
    group = Window.partitionBy(*groups)
    starts = counts.select(*groups, "bucket", (F.sum("_rows").over(group.orderBy("bucket")) - F.col("_rows")).alias("_start"),
                           F.sum("_rows").over(group).alias(size))
    inside = F.row_number().over(Window.partitionBy(*groups, "bucket").orderBy(*order)) - 1
    return rows.join(starts, [*groups, "bucket"]).withColumn(rank, F.col("_start") + inside).drop("_start")


def assign_shards(rows: DataFrame, shards: int = 8, source: str = "source", seed: int = 42) -> DataFrame:
    """rows with their shard, from 0, and their slot in it, gapless from 0; shard sizes differ by one row at most.

    Each source is spread over the shards in proportion; rows without a source count as one source. The result
    depends on the rows and the seed alone, not on their order; equal rows are interchangeable. Columns already named
    shard or slot are replaced. Rows travel with all their columns, so leave long texts out and join them later where
    only the assignment is wanted. An empty table gives no rows.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    hashed = [c for c in kept if "map<" not in rows.schema[c].dataType.simpleString()]
    total = rows.count()
    buckets = total // BUCKET_ROWS + 1
    held = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("stratum"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in hashed]), 1).alias("draw"),
        F.hash(*[F.col(f"`{c}`") for c in hashed]).alias("tie"),
    )
    held = held.withColumn("bucket", F.floor(F.col("draw") / F.lit(2.0**63) * buckets))
    held = _with_rank(held, ["stratum"], ["draw", "tie"], "rank", "size")
    held = held.withColumn("fraction", (F.col("rank") + 0.5) / F.col("size"))
    held = held.withColumn("bucket", F.floor(F.col("fraction") * buckets)).withColumn("all", F.lit(0))
    held = _with_rank(held, ["all"], ["fraction", "draw", "tie"], "position", "total")
    held = held.withColumn("shard", F.expr(f"position * {shards} div total"))
    return held.select("row.*", F.col("shard").cast("int").alias("shard"),
                       F.expr(f"position - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def write_shards(assigned: DataFrame, folder: str) -> None:
    """One folder of Parquet files for each shard; the files, in order of their names, hold its rows in slot order."""
    (assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
