"""Near-duplicate documents by circulant MinHash.

Two permutations stand in for the usual hundred: the first scatters a document's shingles over the places of a ring,
the second gives each place a rank. Turning the second by one place at a time yields every coordinate of the
signature. Coordinates form bands; documents that agree in a band may be near duplicates, and are confirmed on their
full shingle sets.

Documents with equal sets are one text from the start. Texts that share bands, directly or through others, form a
candidate group. Only ids and band keys move until then; each text of a small group then moves once to the task that
compares the group. A large group is split into levels by the size of the sets, so wide that sets can only be similar
enough within a level or between neighbouring ones, and levels into blocks that fit memory; pairs of such blocks are
compared. A task returns a spanning forest of the links it confirmed, never pairs, so groups of any size keep all links
that matter for who belongs together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.operators.components import connected_components
from pedalcast.llm.text_hashing import parts, shingles, shingles_of, slices, words_of

RING = 1 << 20
#: A pair with similarity 0.8 is missed with probability (1 - 0.8**4)**32, below one in ten million.
BANDS, ROWS = 32, 4
#: Shingles of a candidate group that are compared in one block, about; a short text counts as LEAST of them.
BLOCK, LEAST = 500_000, 500

_rng = np.random.default_rng(7)
SCATTER = _rng.permutation(RING).astype(np.int32)
RANKS = _rng.permutation(RING).astype(np.int32)
RANKS = np.concatenate([RANKS, RANKS[:BANDS * ROWS]])
MIXERS = _rng.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)

SIGNED = "id long, n_shingles long, set_a long, set_b long, bands array<long>"


def signatures(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Coordinates (text, coordinate) of the shingle sets between consecutive bounds, none of them empty."""
    places = SCATTER[found & np.uint64(RING - 1)]
    return np.stack([np.minimum.reduceat(RANKS[turn:turn + RING][places], bounds[:-1]) for turn in range(BANDS * ROWS)], axis=1)


def sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        for lo, hi in slices(texts, 1 << 20):
            found, bounds = shingles(words_of(texts[lo:hi], fold_case=True), size)
            n = np.diff(bounds)
            some = np.flatnonzero(n)
            if not len(some):
                keys = np.zeros((0, BANDS), np.uint64)
                set_a = set_b = np.zeros(0, np.uint64)
            else:
                coordinates = signatures(found, np.append(bounds[some], bounds[-1])).astype(np.uint64)
                keys = ((coordinates.reshape(-1, BANDS, ROWS) + np.uint64(1)) * MIXERS).sum(2, dtype=np.uint64)
                set_a = np.add.reduceat(found, bounds[some])
                set_b = np.bitwise_xor.reduceat(found * found, bounds[some])
            whole = np.zeros((len(n), 2), np.uint64)
            whole[some, 0], whole[some, 1] = set_a, set_b
            offsets = np.zeros(len(n) + 1, np.int32)
            offsets[1:] = np.cumsum(np.where(n > 0, BANDS, 0))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(lo, hi - lo), pa.array(n.astype(np.int64)), pa.array(whole[:, 0].view(np.int64)), pa.array(whole[:, 1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))],
                names=["id", "n_shingles", "set_a", "set_b", "bands"])


def links_within(ids: np.ndarray, texts: list[str], blocks: np.ndarray, size: int, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among the texts; if there are two blocks, of the links between them.

    An inverted index of the shingles counts what a text shares with all others. Once texts are known to belong
    together, links among them are not followed further, and once all do, the rest need no look.
    """
    found, bounds = shingles_of(texts, size, fold_case=True)
    n, sets = np.diff(bounds), len(texts)
    _, names = np.unique(found, return_inverse=True)
    owner = np.repeat(np.arange(sets), n)
    order = np.argsort(names, kind="stable")
    holders, starts = owner[order], np.concatenate([[0], np.cumsum(np.bincount(names))])
    two = blocks.min() != blocks.max()
    root, forest = np.arange(sets), []
    for i in range(sets):
        if len(forest) == sets - 1:
            break
        if not n[i] or two and blocks[i] != blocks.min():
            continue
        mine = names[bounds[i]:bounds[i + 1]]
        shared = np.zeros(sets, np.int64)
        sharers = np.concatenate([holders[starts[k]:starts[k + 1]] for k in mine])
        shared += np.bincount(sharers, minlength=sets)
        linked = 100 * shared >= percent * (n[i] + n - shared)
        if two:
            linked &= blocks != blocks[i]
        for j in np.unique(root[linked & (root != root[i])]):
            forest.append((ids[i], ids[j]))
            root[root == j] = root[i]
    return forest


def dealt_out(members: DataFrame, percent: int) -> DataFrame:
    """Block of each member (id, component, load, n_shingles) of the candidate groups, and the blocks to compare it with.

    Sets whose sizes differ by more than the asked similarity allows are at least two levels apart. A group that fits
    one block has one level.
    """
    width = math.log(100 / percent) + 1e-6
    whole = members.groupBy("component").agg((F.sum("load") > BLOCK).alias("large"))
    members = members.join(whole, "component").select(
        "id", "component", "load", F.when(F.col("large"), F.floor(F.log("n_shingles") / width)).otherwise(0).alias("level"))
    sizes = members.groupBy("component", "level").agg(F.ceil(F.sum("load") / BLOCK).alias("blocks"))

    def numbered(level: str, block: Column) -> Column:
        return F.col(level) * (1 << 32) + block

    near = sizes.select("component", F.explode(F.array(*(F.col("level") + step for step in (-1, 0, 1)))).alias("level"),
                        F.col("level").alias("other"), F.col("blocks").alias("there"))
    return members.join(sizes, ["component", "level"]).join(near, ["component", "level"]).select(
        "id", "component", numbered("level", F.pmod(F.xxhash64("id"), "blocks")).alias("block"),
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("there") - 1), lambda other: numbered("other", other)).alias("others")).distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: id, n_shingles (size of its set) and component (smallest id linked with it, itself included).

    Sets hold the distinct runs of `size` words, ASCII letters lower-cased; fewer words count as one run. Texts are
    linked if 100 * |intersection| >= percent * |union|. Null, empty and blank texts have no shingles and are alone.
    Rows that share an id are one node of the graph with several texts. A null id has a null component and links
    nothing. Columns besides id and text are ignored.
    """
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = rows.mapInArrow(lambda batches: sign(batches, size), SIGNED).checkpoint()
    some = signed.where("n_shingles > 0 AND id IS NOT NULL")
    sets = some.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    keys = sets.select("first", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    groups = connected_components(keys.join(shared, ["band", "key"]).select(F.col("first").alias("a"), F.col("least").alias("b")))

    members = sets.select(F.col("first").alias("id"), F.greatest("n_shingles", F.lit(LEAST)).alias("load"), "n_shingles").join(groups, "id")
    texts = rows.join(dealt_out(members, percent), "id").withColumn("other", F.explode("others")).select(
        "id", "text", "component", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = links_within(group["id"].to_numpy(), group["text"].tolist(), group["block"].to_numpy(), size, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    confirmed = texts.where(F.length("text") > 0).groupBy("component", "x", "y").applyInPandas(compare, "a long, b long")
    copies = some.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    same = some.join(copies, ["set_a", "set_b"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    components = connected_components(confirmed.unionByName(same))
    return signed.select("id", "n_shingles").join(components, "id", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("component", "id").alias("component"))
