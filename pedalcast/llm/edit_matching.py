"""Benchmark items inside documents, whole or slightly edited.

An item with an error budget of k edits is split into k + 1 pieces. However k edits fall, one piece stays as it is,
so exact hits of pieces, found by one automaton for all items, miss no match. Around each hit Myers' bit-parallel
algorithm measures the edit distance of the whole item, one step for a character.

Benchmarks are small beside a corpus. They are searched in groups of a bounded size, each of which is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed for each character of an item, and characters below which an item is sought as whole words only.
ERROR_RATE, SHORTEST = 0.05, 20
#: Characters of the items that are searched at once.
GROUP = 8 << 20

MATCHES = "doc long, ref long, item_id long, distance int"


def folded(text: str | None) -> str:
    """Lower case, with any white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> Iterator[tuple[int, str]]:
    """The item in errors + 1 pieces of nearly equal length, with their places."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:]))


def least_distance(item: str, text: str) -> int:
    """Smallest edit distance between the item and any stretch of the text."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        equal = masks.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal
        right, left = down | ~(across | up) & full, up & across
        distance += bool(right & top) - bool(left & top)
        best = min(best, distance)
        right = right << 1 & full
        up, down = (left << 1 & full) | ~(equal | down | right) & full, right & (equal | down)
    return best


def joined(pair: str) -> bool:
    """Whether two characters belong to one word; the text's edge leaves one alone."""
    return len(pair) == 2 and pair[0].isalnum() and pair[1].isalnum()


class Matcher:
    def __init__(self, items: tuple[tuple[int, str], ...], rate: float):
        import ahocorasick

        self.items = [(item_id, text, int(rate * len(text)) if len(text) >= SHORTEST else 0) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, errors) in enumerate(self.items):
            for at, piece in pieces(text, errors):
                places.setdefault(piece, []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Distance of each item that the folded text holds within its budget."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self.automaton.iter(text):
            for number, at in places:
                item_id, item, errors = self.items[number]
                start = end + 1 - length - at
                if found.get(item_id) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                if len(item) < SHORTEST and (joined(text[max(0, start - 1):start + 1]) or joined(text[end:end + 2])):
                    continue
                exact = start >= 0 and text.startswith(item, start)
                distance = 0 if exact else least_distance(item, text[max(0, start - errors):start + len(item) + errors])
                if distance <= errors:
                    found[item_id] = min(distance, found.get(item_id, distance))
        return found


@lru_cache(maxsize=2)
def matcher_of(items: tuple[tuple[int, str], ...], rate: float) -> Matcher:
    return Matcher(items, rate)


def matches(docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE, id: str = "doc_id", text: str = "text", shortest: int = 1) -> DataFrame:
    """Items found in documents: doc (the id), ref (hash of id and text), item_id and distance, a row for each pair.

    An item is found if some stretch of the text is at most rate * length edits away, letter case and kinds of white
    space aside. Items below SHORTEST characters must stand there unchanged, as whole words. Items that are null, empty
    or below `shortest` characters match nothing, as do null texts. Of repeated rows each is reported.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long").alias("doc"), F.xxhash64(F.col(id).cast("long"), text).alias("ref"), F.col(text).alias("text"))
    group, size, found = [], 0, []

    def search(group: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(tuple(group))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = matcher_of(shared.value, rate) if shared.value else None
            for batch in batches:
                hits = [(row, *hit) for row, t in enumerate(batch.column(2).to_pylist()) if t and matcher for hit in matcher.search(folded(t)).items()]
                at = pa.array([h[0] for h in hits], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array([h[1] for h in hits], pa.int64()),
                                                  pa.array([h[2] for h in hits], pa.int32())], names=["doc", "ref", "item_id", "distance"])

        return rows.mapInArrow(run, MATCHES)

    for item in items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")).distinct().orderBy("item_id", "text").toLocalIterator():
        if len(fold := folded(item.text)) >= shortest:
            group.append((item.item_id, fold))
            size += len(fold)
        if size >= GROUP:
            found.append(search(group))
            group, size = [], 0
    found.append(search(group))
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    return union


def without_items(docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of docs, all columns, whose texts hold none of the items; those below SHORTEST characters don't tell a leak."""
    hit = matches(docs, items, rate, id, text, SHORTEST).select(F.col("ref").alias("_hit")).distinct()
    return docs.join(hit, F.xxhash64(docs[id].cast("long"), docs[text]) == F.col("_hit"), "left_anti")
