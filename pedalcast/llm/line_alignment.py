"""Lines that documents share in the same order, found by pairwise alignment.

A line that is rare in its document, standing there once, or a run of neighbouring lines that hardly recurs by chance
leads from each document to the first one that holds it, however many do. Only such pairs are aligned, so a line in many documents costs a row for each of them, never a row for each
pair. The alignment is a
patience diff: lines that are unique on both sides and keep their order pin it down, equal lines next to them extend
it, and the stretches between are aligned in the same way. A stretch without unique lines is aligned by a longest common
subsequence. Common blocks are deleted from the later document, and so are its further copies of the same passages,
unless all that two documents have in common is a few words that any text may hold.

Alignment works on line hashes; texts are read once to hash them and once to cut them.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.session import checkpoint_root

#: Lines of so many characters, alone or together, are repeated only by copying; documents that share less keep it.
LONG_LINE = 40


def long_runs(lines: np.ndarray, sizes: np.ndarray, rows: np.ndarray, long: int) -> tuple[np.ndarray, np.ndarray]:
    """From each line on, the shortest run of lines of the same row that has `long` characters: its row and hash.

    The hash of a run of one line is that of the line. Lines from which the row's rest is shorter have no run.
    """
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    ends = np.searchsorted(total, total[:-1] + long)
    starts = np.flatnonzero(ends <= len(lines))
    starts = starts[rows[ends[starts] - 1] == rows[starts]]
    keys, ends = lines[starts].astype(np.uint64), ends[starts]
    more, step = np.flatnonzero(starts + 1 < ends), 1
    while len(more):
        keys[more] = (keys[more] ^ keys[more] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + lines[starts[more] + step].astype(np.uint64)
        step += 1
        more = more[starts[more] + step < ends[more]]
    return rows[starts], keys.astype(np.int64)


def standing_once(lines: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each line occurs once only in its row."""
    order = np.lexsort((lines, rows))
    same = (np.diff(lines[order]) == 0) & (np.diff(rows[order]) == 0)
    once = np.empty(len(lines), bool)
    once[order] = ~(np.append(same, False) | np.insert(same, 0, False)) if len(lines) else True
    return once


def common_lengths(ours: list[int], theirs: list[int]) -> list[int]:
    """Length of the longest common subsequence of our lines and each prefix of theirs, all prefixes in one number's bits."""
    masks: dict[int, int] = {}
    for j, x in enumerate(theirs):
        masks[x] = masks.get(x, 0) | 1 << j
    full = rest = (1 << len(theirs)) - 1
    for x in ours:
        equal = rest & masks.get(x, 0)
        rest = (rest + equal | rest - equal) & full
    return list(accumulate((bit == "0" for bit in reversed(f"{rest:0{len(theirs)}b}")), initial=0))


def longest_common(ours: list[int], theirs: list[int]) -> list[int]:
    """Numbers of our lines in a longest common subsequence, found in linear memory by halving ours."""
    found: list[int] = []
    waiting = [(0, len(ours), 0, len(theirs))] if set(ours) & set(theirs) else []
    while waiting:  # each stretch that waits has a common line
        a, b, c, d = waiting.pop()
        if b - a == 1:
            found.append(a)
            continue
        middle = (a + b) // 2
        heads = common_lengths(ours[a:middle], theirs[c:d])
        tails = common_lengths(ours[middle:b][::-1], theirs[c:d][::-1])[::-1]
        cut = max(range(d - c + 1), key=lambda j: heads[j] + tails[j])
        if heads[cut]:
            waiting.append((a, middle, c, c + cut))
        if tails[cut]:
            waiting.append((middle, b, c + cut, d))
    return found


def common_lines(ours: list[int], theirs: list[int]) -> list[int]:
    """Numbers of our lines that a patience diff aligns with theirs."""
    found: list[int] = []
    waiting = [(0, len(ours), 0, len(theirs))]
    while waiting:
        a, b, c, d = waiting.pop()
        while a < b and c < d and ours[a] == theirs[c]:
            found.append(a)
            a, c = a + 1, c + 1
        while a < b and c < d and ours[b - 1] == theirs[d - 1]:
            b, d = b - 1, d - 1
            found.append(b)
        if a == b or c == d:
            continue
        our_counts, their_counts = Counter(ours[a:b]), Counter(theirs[c:d])
        once = {x for x, n in our_counts.items() if n == 1 == their_counts[x]}
        if not once:
            places = [i for i in range(a, b) if ours[i] in their_counts]
            found += [places[i] for i in longest_common([ours[i] for i in places], [x for x in theirs[c:d] if x in our_counts])]
            continue
        place = {x: j for j, x in enumerate(theirs[c:d], c) if x in once}
        # The longest run of unique lines that rises on both sides.
        ends: list[int] = []
        heads: list[tuple[int, int, tuple | None]] = []
        for i in range(a, b):
            if ours[i] in once:
                j = place[ours[i]]
                k = bisect_left(ends, j)
                head = (i, j, heads[k - 1] if k else None)
                ends[k:k + 1], heads[k:k + 1] = [j], [head]
        pin: tuple | None = heads[-1]
        while pin:
            i, j, pin = pin
            waiting.append((i, b, j, d))
            b, d = i, j
        waiting.append((a, b, c, d))
    return found


def passages(lines: list[int], sizes: dict[int, int], long: int) -> Iterator[tuple[int, int]]:
    """Bounds of the shortest runs of lines in `sizes` that have `long` characters, from each line on and up to each line."""
    total = list(accumulate((sizes.get(x, 0) for x in lines), initial=0))
    bounds = {(a, bisect_left(total, total[a] + long)) for a in range(len(lines))}
    bounds |= {(bisect_right(total, total[b] - long) - 1, b) for b in range(1, len(total))}
    return ((a, b) for a, b in bounds if a >= 0 and b < len(total) and b - a <= long and all(x in sizes for x in lines[a:b]))


def shared_lines(ours: list[int], sizes: list[int], theirs: list[int], long: int) -> list[int]:
    """Numbers of our lines that are aligned with theirs, or lie in a further copy of a passage that is.

    Such a passage has `long` characters or more, so a short line that is aligned once stays elsewhere. Blank lines, 0,
    are passed over.
    """
    places, theirs = [i for i, x in enumerate(ours) if x], [x for x in theirs if x]
    lines = [ours[i] for i in places]
    found = set(common_lines(lines, theirs))
    known = {lines[i]: sizes[places[i]] for i in found}
    if any(x in known and i not in found for i, x in enumerate(lines)):
        aligned = {tuple(theirs[a:b]) for a, b in passages(theirs, known, long)}
        found.update(i for a, b in passages(lines, known, long) if tuple(lines[a:b]) in aligned for i in range(a, b))
    return [places[i] for i in found]


def without_common_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", long: int = LONG_LINE) -> DataFrame:
    """docs, all columns, with `text` cut, and n_lines and n_removed added, which replace columns of those names.

    Lines end at a line feed; white space around them does not matter, and blank lines are never removed. The later
    document is that with the larger id; a null id counts as the smallest, and rows that share an id keep their lines.
    Two documents that share fewer than `long` characters in order keep them, however many others hold them too.
    Lines are judged on the input. Null texts stay null.
    """
    spark = docs.sparkSession
    doc = F.coalesce(docs[id].cast("long"), F.lit(-(1 << 63)))
    ref = F.xxhash64(docs[id].cast("long"), docs[text])
    trimmed = F.transform(F.split(docs[text], "\n"), lambda x: F.trim(F.regexp_replace(x, "[\t\r\f\x0b]", " ")))
    folder = f"{checkpoint_root(spark)}/lines-{uuid.uuid4().hex}"

    names = ["doc", "ref", "hashes", "sizes", "keys"]

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = batch.column("hashes"), batch.column("sizes").flatten().to_numpy()
            lines, rows = hashes.flatten().to_numpy(), np.repeat(np.arange(len(batch)), hashes.value_lengths().to_numpy())
            full = sizes > 0
            lines, sizes, rows = lines[full], sizes[full], rows[full]
            once = standing_once(lines, rows)
            in_runs, runs = long_runs(lines, sizes, rows, long)
            rows, keys = np.concatenate([rows[once], in_runs]), np.concatenate([lines[once], runs])
            order = np.argsort(rows, kind="stable")
            bounds = pa.array(np.searchsorted(rows[order], np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:4]), pa.ListArray.from_arrays(bounds, pa.array(keys[order]))], names=names)

    (docs.where(docs[text].isNotNull()).select(doc.alias("doc"), ref.alias("ref"), trimmed.alias("lines"))
     .select("doc", "ref", F.transform("lines", lambda x: F.when(x != "", F.xxhash64(x)).otherwise(F.lit(0))).alias("hashes"),
             F.transform("lines", F.length).alias("sizes"))
     .mapInArrow(add_keys, "doc long, ref long, hashes array<long>, sizes array<int>, keys array<long>").write.parquet(folder))
    lines = spark.read.parquet(folder)

    each = lines.select("doc", "ref", F.explode(F.array_distinct("keys")).alias("line"))
    firsts = each.groupBy("line").agg(F.min(F.struct("doc", "ref")).alias("first"), F.max("doc").alias("last")).where(F.col("last") > F.col("first.doc"))
    pairs = each.join(firsts.select("line", "first"), "line").where(F.col("doc") > F.col("first.doc")).select(
        "ref", F.col("first.ref").alias("earlier")).distinct()
    texts = lines.select("ref", "hashes", "sizes").dropDuplicates(["ref"])
    both = pairs.join(texts, "ref").join(texts.select(F.col("ref").alias("earlier"), F.col("hashes").alias("theirs")), "earlier")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = list(zip(*(part.column(c).to_pylist() for c in ("hashes", "sizes", "theirs"))))
                found = [shared_lines(*row, long) for row in rows]
                found = [common if sum(sizes[i] for i in common) >= long else [] for common, (_, sizes, _) in zip(found, rows)]
                yield pa.RecordBatch.from_arrays([part.column("ref"), pa.array(found, pa.list_(pa.int32()))], names=["ref", "common"])

    common = both.select("ref", "hashes", "sizes", "theirs").mapInArrow(align, "ref long, common array<int>").where(F.size("common") > 0)
    gone = common.groupBy("ref").agg(F.array_distinct(F.flatten(F.collect_list("common"))).alias("_gone")).withColumnRenamed("ref", "_ref")
    split = F.split(docs[text], "\n")
    marks = F.map_from_arrays("_gone", F.transform("_gone", lambda _: F.lit(True)))
    blank = r"^[ \t\r\f\x0b]*$"
    removed = F.filter(F.col("_gone"), lambda i: ~F.get(split, i).rlike(blank))
    kept = F.filter(split, lambda x, i: ~F.coalesce(F.element_at(marks, i), F.lit(False)) | x.rlike(blank))
    cut = {text: F.when(F.col("_gone").isNull(), docs[text]).otherwise(F.array_join(kept, "\n")),
           "n_lines": F.coalesce(F.size(split), F.lit(0)).cast("long"), "n_removed": F.coalesce(F.size(removed), F.lit(0)).cast("long")}
    rest = [docs[c] for c in docs.columns if c not in ("n_lines", "n_removed", text)]
    order = [c for c in docs.columns if c not in ("n_lines", "n_removed")] + ["n_lines", "n_removed"]
    return docs.join(gone, ref == F.col("_ref"), "left").select(*rest, *(v.alias(k) for k, v in cut.items())).select(order)
