"""Texts turned into fill-in-the-middle examples: a stretch from the middle moves to the end, behind its surroundings.

Two random ranks cut a text's units (a word with the white space before it) into prefix, middle and suffix. An
indexable skip list finds the places: each express lane links over several links of the lane below and carries their
widths, in units and in code points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcast.llm.text_hashing import slices

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
#: Links of one lane that a link of the next lane passes over.
FANOUT = 16


def unit_lengths(text: str) -> np.ndarray:
    """Code points of each unit: white space and the word after it, or white space that ends the text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (points == 32) | ((points >= 9) & (points <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.diff(ends, prepend=0, append=len(points)) if len(points) else ends


class SkipList:
    """The units of one text in order, below lanes that leap over ever more of them."""

    def __init__(self, lengths: np.ndarray):
        self.lanes = [(np.ones(len(lengths), np.int64), lengths)]
        while len(self.lanes[-1][0]) > FANOUT:
            units, points = self.lanes[-1]
            towers = np.arange(0, len(units), FANOUT)
            self.lanes.append((np.add.reduceat(units, towers), np.add.reduceat(points, towers)))

    def code_points_before(self, rank: int) -> int:
        """Code points ahead of the unit of this rank, from 0; of all units if the rank is their number."""
        link = passed = offset = 0
        for units, points in reversed(self.lanes):
            link *= FANOUT  # down to the link that starts at the same unit
            while link < len(units) and passed + units[link] <= rank:
                passed, offset, link = passed + units[link], offset + points[link], link + 1
        return int(offset)


def transform(text: str | None, doc_id: object, seed: int, percent: int, spm_percent: int) -> tuple:
    """(text or example, its form, units, code points of prefix and of middle) of one document."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    lengths = unit_lengths(text)
    n = len(lengths)
    if not text or chosen % 100 >= percent or any(mark in text for mark in MARKS):
        return text, "plain", n, None, None
    units = SkipList(lengths)
    start, end = sorted(units.code_points_before(draw % (n + 1)) for draw in (first, second))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < spm_percent:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", n, start, end - start
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", n, start, end - start


ADDED = T.StructType([T.StructField("example", T.StringType()), T.StructField("form", T.StringType()), T.StructField("n_units", T.LongType()),
                      T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType())])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """docs with `text` replaced by columns example, form, n_units, prefix_chars and middle_chars.

    `percent` of the texts become examples, `spm_percent` of these with the suffix first (form spm), the others with
    the prefix first (psm). The rest stay as they are (plain), as do empty texts and those that hold a mark already;
    a null text counts as empty. Seed and id decide alone, so equal ids are cut at equal draws, and a null id draws
    like an empty one. Rows keep their places and other columns; columns already named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in [text.lower(), *ADDED.names]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = dict(zip(batch.schema.names, batch.columns))
            texts, ids = values["_text"].to_pylist(), values["_id"].to_pylist()
            for start, end in slices(texts):
                made = zip(*[transform(*row, seed, percent, spm_percent) for row in zip(texts[start:end], ids[start:end])])
                added = [pa.array(column, kind) for column, kind in zip(made, [pa.string()] * 2 + [pa.int64()] * 3)]
                yield pa.RecordBatch.from_arrays([*[values[c].slice(start, end - start) for c in kept], *added], names=[*kept, *ADDED.names])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("_text"), F.col(doc_id).alias("_id"))
    return rows.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), *ADDED.fields]))


def restored(example: Column, form: Column) -> Column:
    """The text that an example was made from."""
    pieces = F.split(example, "|".join(MARKS))
    before = F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2])).when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1]))
    return F.coalesce(before, example)
