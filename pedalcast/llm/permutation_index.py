"""Nearest neighbours from a permutation index.

A vector is represented by its nearest pivots in order. Each block of vectors keeps an inverted file for every
pivot: which vectors have it among their nearest, and at which place. A query's own order of pivots is compared with
theirs by the footrule distance, summed over the inverted files of its pivots alone; the vectors whose orders are
nearest are then ranked by their true distance.

Blocks have a bounded number of vectors of one length, and queries stream past each of them, so memory does not grow
with the table. Every vector is indexed; each block takes some of its own as pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS, PLACES = 256, 64
#: Share of a block that is ranked by true distance, and the least number of its vectors.
SHARE, LEAST = 0.15, 200
#: Vectors of a block at most, about.
BLOCK = 100_000

FOUND = "query_id long, vec_id long, score double"


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first."""
    distance = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :places]


class Block:
    """Vectors with the inverted files of their pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Blocks are dealt by hash and sorted by it, so their first vectors are a random sample.
        pivots = np.unique(vectors[:2 * PIVOTS].astype(float), axis=0)
        pivots = pivots[np.random.default_rng(0).permutation(len(pivots))[:PIVOTS]]
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        self.places = min(PLACES, len(pivots))
        order = np.concatenate([nearest_pivots(vectors[i:i + 5000].astype(float), pivots, self.places) for i in range(0, len(ids), 5000)])
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.members, self.place = by_pivot // self.places, (by_pivot % self.places).astype(np.int32)
        self.starts = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Footrule distance of every vector's order to `order`, but for a constant; absent pivots count as last."""
        total = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(order):
            at = slice(self.starts[pivot], self.starts[pivot + 1])
            theirs = self.place[at]
            total[self.members[at]] += np.abs(theirs - place) - (self.places - theirs) - (self.places - place)
        return total

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the block's vectors nearest to the query, which is not among them; ties by id."""
        total, wanted = self.footrule(order), max(LEAST, int(SHARE * len(self.ids)))
        near = np.arange(len(total)) if wanted >= len(total) else np.flatnonzero(total <= np.partition(total, wanted)[wanted])
        near = near[self.ids[near] != query_id]
        distance = np.sqrt(((self.vectors[near].astype(float) - query) ** 2).sum(1))
        best = np.lexsort((self.ids[near], distance))[:k]
        return self.ids[near][best], distance[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest vectors found for each query by Euclidean distance: query_id, rank (from 1), vec_id, score.

    A query finds no row with its own id. Ties go to the smaller id. Rows without an id, and vectors that are null,
    zero or hold a null or non-finite component, take no part. Vectors are compared with those of equal length only.
    Repeated rows count once. With no more than k candidates all are returned; an empty table gives an empty result.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        return df.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("v")).where(
            F.col("id").isNotNull() & v.isNotNull() & F.exists(v, lambda x: x != 0)
            & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    rows = usable(vectors)
    blocks = max(-(-rows.count() // BLOCK), spark.sparkContext.defaultParallelism)
    hashed = F.xxhash64("id")
    both = rows.select("*", F.pmod(hashed, F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks")).unionByName(
        usable(queries).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks")))
    both = both.distinct().withColumns({"width": F.size("v"), "shuffled": hashed})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, gathered, index = None, [], None
        for batch in batches:
            width, block, ids = (batch.column(c).to_numpy() for c in ("width", "block", "id"))
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(width) != 0) | (np.diff(block) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(ids)]):
                if lo == hi:
                    continue
                if (width[lo], block[lo]) != number:
                    number, gathered, index = (width[lo], block[lo]), [], None
                values = batch.column("v").slice(lo, hi - lo).flatten().to_numpy().reshape(-1, width[lo])
                if not asks[lo]:
                    gathered.append((ids[lo:hi], values))
                elif gathered:
                    index = index or Block(*map(np.concatenate, zip(*gathered)))
                    orders = nearest_pivots(values.astype(float), index.pivots, index.places)
                    for query_id, query, order in zip(ids[lo:hi], values.astype(float), orders):
                        found, distance = index.search(query_id, query, order, k)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(distance)],
                                                         names=["query_id", "vec_id", "score"])

    found = both.repartition("width", "block").sortWithinPartitions("width", "block", "asks", "shuffled", "id").mapInArrow(search, FOUND).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
