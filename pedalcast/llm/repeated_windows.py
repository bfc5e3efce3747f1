"""What the exact-repeat operators share: where a window of symbols may occur again, and removing what they find.

Symbols are words or bytes. Every window has an anchor, the short run inside it with the smallest hash, so equal
windows have equal anchors, and neighbouring windows mostly share one. The windows of one anchor form a segment.

1. `settle` compares segments by hash. A segment that occurs again as a whole is repeated in all its windows; one whose
   anchor occurs nowhere else in none. Copies are settled where they are read, so a text with many copies sends one
   segment from each task, and large parts of a corpus need no further look.
2. What remains are segments that share an anchor but differ, as at the edges of a repeated passage. Only they are cut
   from the texts and sent, by anchor, to the operator's own comparison.
3. `remove` unites the repeated windows of each text and cuts them out.

A document is known by a hash of its id and text, so rows that repeat an id with another text stay apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.text_hashing import BYTE_VALUES, mix, powers, slices, words_of
from pedalcast.session import checkpoint_root

#: Characters of the texts that share a range of anchors, about; a range is settled in one piece.
RANGE = 8 << 20
#: Characters whose windows are hashed at once; some fifteen arrays of eight bytes for each are alive then.
SLICE = 1 << 18
#: Characters whose segments are settled and sent together; Arrow's batches count rows, and may hold any amount of text.
TOGETHER = 4 << 20
PLACE = np.uint64((1 << 28) - 1)
LISTS = ["anchor", "whole", "doc", "ref", "start", "windows"]
SEGMENTS = "part int, " + ", ".join(f"{c} array<{'int' if c in ('start', 'windows') else 'long'}>" for c in LISTS)
SETTLED = "anchor long, doc long, ref long, start int, windows int, removed boolean"


@dataclass(frozen=True)
class Rule:
    """Which repeated windows go: those that occur anywhere else, or those that occur in a smaller document."""

    words: bool
    window: int
    anchor: int  # symbols of an anchor
    earlier: bool


def symbols(texts: list[str | None], words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Symbol values, and the texts' bounds among them."""
    if words:
        found = words_of(texts)
        return found.hashes, found.bounds
    parts = [encoded(t) for t in texts]
    return BYTE_VALUES[np.frombuffer(b"".join(parts), np.uint8)], np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def segments(values: np.ndarray, bounds: np.ndarray, rule: Rule) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash and hash of the whole, for each segment."""
    n, size = len(values), rule.window
    if n < size:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers("up", n), out=sums[1:])
    down = powers("down", n + 1)
    runs = mix((sums[rule.anchor:] - sums[:-rule.anchor]) * down[:n - rule.anchor + 1])
    least, reach, across = (runs & ~PLACE) | np.arange(len(runs), dtype=np.uint64), 1, size - rule.anchor + 1
    while reach < across:
        step = min(reach, across - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = np.zeros(n + 1, np.int32)
    whole = np.flatnonzero(np.diff(bounds) >= size)
    np.add.at(inside, bounds[whole], 1)
    np.add.at(inside, bounds[whole + 1] - size + 1, -1)
    at = np.flatnonzero(np.cumsum(inside)[:n - size + 1])
    if not len(at):
        return segments(values[:0], bounds, rule)
    place = (least[at] & PLACE).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (np.diff(at) > 1)]))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    whole = mix((sums[last + size] - sums[first]) * down[first] + (place[new] - first + 1).astype(np.uint64))
    return first, last - first + 1, runs[place[new]], whole


def groups_of(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows by the keys, the last one first; each ordered row's group, and the groups' starts."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return order, np.cumsum(new) - 1, np.flatnonzero(new)


def repeated(doc: np.ndarray, starts: np.ndarray, earlier: bool) -> np.ndarray:
    """Which rows the rule removes as members of their groups, which begin at `starts`."""
    if not len(doc):
        return np.zeros(0, bool)
    sizes = np.diff(starts, append=len(doc))
    return doc > np.repeat(np.minimum.reduceat(doc, starts), sizes) if earlier else np.repeat(sizes > 1, sizes)


def cut(batches: Iterator[pa.RecordBatch], rule: Rule, parts: int) -> Iterator[pa.RecordBatch]:
    """Segments by range of their anchors. Those settled among the texts at hand have the anchor 0."""
    for batch in batches:
        for lo, hi in slices(batch.column(2).to_pylist(), TOGETHER):
            yield cut_texts(batch.slice(lo, hi - lo), rule, parts)


def cut_texts(batch: pa.RecordBatch, rule: Rule, parts: int) -> pa.RecordBatch:
    docs, refs, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
    found = []
    for lo, hi in slices(texts, SLICE):
        values, bounds = symbols(texts[lo:hi], rule.words)
        first, count, anchor, whole = segments(values, bounds, rule)
        text = np.searchsorted(bounds, first, side="right") - 1
        found.append((anchor | np.uint64(1), whole, docs[lo:hi][text], refs[lo:hi][text], (first - bounds[text]).astype(np.int32), count.astype(np.int32)))
    anchor, whole, doc, ref, start, count = map(np.concatenate, zip(*found))
    order, _, starts = groups_of(whole)
    gone = repeated(doc[order], starts, rule.earlier)
    sent = ~gone
    if not rule.earlier:
        sent[starts] = True  # one of each goes on, for others to meet
    rows = np.concatenate([order[sent], order[gone]])
    anchor, whole = anchor[rows], whole[rows]
    anchor[sent.sum():] = whole[sent.sum():] = 0
    part = (np.where(anchor > 0, anchor, ref[rows].view(np.uint64)) >> np.uint64(33)) % np.uint64(parts)
    by_part = np.argsort(part, kind="stable")
    offsets = pa.array(np.searchsorted(part[by_part], np.arange(parts + 1)).astype(np.int32))
    rows = rows[by_part]
    columns = [anchor[by_part].view(np.int64), whole[by_part].view(np.int64), doc[rows], ref[rows], start[rows], count[rows]]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), *(pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns)],
                                      names=["part", *LISTS])


def by_key(batches: Iterator[pa.RecordBatch], key: str, each: bool = False) -> Iterator[pa.Table]:
    """The rows of sorted batches in tables that hold all rows of their keys; with `each`, a table for each key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        changes = (np.flatnonzero(np.diff(keys)) + 1).tolist()
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            changes.insert(0, 0)
        start = 0
        for end in changes if each else changes[-1:]:
            if end > start:
                held.append(batch.slice(start, end - start))
            yield pa.Table.from_batches(held)
            held, start = [], end
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def settle_part(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """Segments that are removed as a whole, and those to compare with others of their anchor."""
    for table in by_key(batches, "part", each=True):
        anchor, whole, doc, ref, start, count = (pa.concat_arrays([c.flatten() for c in table.column(n).chunks]).to_numpy() for n in LISTS)
        order, group, starts = groups_of(whole, anchor)
        if not len(order):
            continue
        anchor, doc, ref, start, count = (c[order] for c in (anchor, doc, ref, start, count))
        gone = repeated(doc, starts, rule.earlier)
        kinds = np.cumsum(np.diff(anchor[starts], prepend=anchor[0]) != 0)  # the anchor of each group, by number
        compared = (np.bincount(kinds)[kinds] > 1)[group] & (anchor != 0)
        if rule.earlier:
            compared &= ~gone
        else:
            first = np.zeros(len(order), bool)
            first[starts] = True
            compared &= first
        gone |= anchor == 0
        keep = np.flatnonzero(gone | compared)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[keep], mask=~compared[keep]), *(pa.array(c[keep]) for c in (doc, ref, start, count, gone))],
            names=["anchor", "doc", "ref", "start", "windows", "removed"])


def extract(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """The text of each segment to compare, from documents with lists of them."""
    for batch in batches:
        lists = batch.column("segments")
        anchor, start, windows = (c.to_numpy() for c in lists.flatten().flatten())
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        at, pieces = 0, []
        for text, count in zip(batch.column("text").to_pylist(), lists.value_lengths().to_pylist()):
            data = encoded(text).split() if rule.words else encoded(text)
            found = [data[a:a + n + rule.window - 1] for a, n in zip(start[at:at + count].tolist(), windows[at:at + count].tolist())]
            pieces += [b" ".join(p) for p in found] if rule.words else found
            at += count
        yield pa.RecordBatch.from_arrays([pa.array(anchor), *(pa.array(batch.column(c).to_numpy()[row]) for c in ("doc", "ref")), pa.array(start),
                                          pa.array(pieces, pa.binary())], names=["anchor", "doc", "ref", "start", "segment"])


def runs_of(table: pa.Table, row: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
    """Windows at offsets of the table's segments, neighbours as one run."""
    order = np.lexsort((offset, row))
    row, offset = row[order], offset[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(offset) != 1)])[:len(row)])
    row, offset, count = row[new], offset[new], np.diff(new, append=len(row))
    start = table.column("start").to_numpy()[row] + offset
    return pa.RecordBatch.from_arrays([pa.array(table.column("ref").to_numpy()[row]), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                                      names=["ref", "start", "windows"])


def clean(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """Each document without the symbols that its removed windows cover."""
    for batch in batches:
        n, removed, spans, kept = [], [], [], []
        columns = (batch.column(c).to_pylist() for c in ("text", "starts", "counts"))
        for text, starts, counts in zip(*columns):
            data = encoded(text).split() if rule.words else encoded(text)
            rest, gone, runs = [data], 0, 0
            if starts:
                rest, end = [], 0
                for a, count in sorted(zip(starts, counts)):
                    b = a + count + rule.window - 1
                    if a > end or not runs:
                        rest.append(data[end:a])
                        gone, runs, end = gone + b - a, runs + 1, b
                    elif b > end:
                        gone, end = gone + b - end, b
                rest.append(data[end:])
            n.append(len(data))
            removed.append(gone)
            spans.append(runs)
            kept.append(b" ".join([w for part in rest for w in part]) if rule.words else b"".join(rest))
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in (n, removed, spans)), pa.array(kept, pa.binary())],
                                         names=["id", "n", "n_removed", "n_spans", "kept"])


def remove(docs: DataFrame, id: str, text: str, rule: Rule, compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Per row of docs: id, n, n_removed and n_spans (symbols, removed ones, runs of them), and the bytes kept.

    `compare` takes segments (anchor, doc, ref, start, segment), all those of an anchor together, and returns the
    windows to remove as numbers of segments and offsets in them.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).withColumns(
        {"doc": F.coalesce("id", F.lit(-(1 << 63))), "ref": F.xxhash64("id", "text")})
    parts = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // RANGE
    folder = f"{checkpoint_root(spark)}/segments-{uuid.uuid4().hex}"
    # A range to a task: Arrow hands a task's lists over at once, however many ranges they come from.
    (rows.select("doc", "ref", "text").mapInArrow(lambda b: cut(b, rule, parts), SEGMENTS).repartitionById(parts, F.col("part"))
     .mapInArrow(lambda b: settle_part(b, rule), SETTLED).write.parquet(folder))
    settled = spark.read.schema(SETTLED).parquet(folder)
    texts = rows.select("id", "doc", "ref", "text")  # the same columns in both joins below, so that texts are shuffled once
    wanted = settled.where("anchor IS NOT NULL").groupBy("ref").agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("segments"))
    pieces = texts.join(wanted, "ref").mapInArrow(
        lambda b: extract(b, rule), "anchor long, doc long, ref long, start int, segment binary")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_key(batches, "anchor"):
            yield runs_of(table, *compare(table))

    found = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compared, "ref long, start int, windows int")
    gone = settled.where("removed").select("ref", "start", "windows").unionByName(found).groupBy("ref").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts"))
    return texts.join(gone, "ref", "left").mapInArrow(
        lambda b: clean(b, rule), "id long, n long, n_removed long, n_spans long, kept binary")
