"""Repeated byte strings by a depth-limited radix sort of suffixes.

Suffixes are ordered by most-significant-digit passes, eight bytes to a digit, and no further than the length that
matters. A suffix left alone in its group is dropped at once. The groups that remain after the last pass are exactly
the repeated windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pedalcast.llm.repeated_windows import Rule, groups_of, remove, repeated


def equal_windows(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the starts whose windows of `length` bytes occur more than once, in order of their groups, and the groups."""
    padded = data + bytes(16)
    count = len(padded) // 8 - 1
    digits = np.stack([np.frombuffer(padded, "<u8", count, shift) for shift in range(8)], axis=1).ravel()
    alive, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, length, 8):
        digit = digits[starts[alive] + depth]
        if length - depth < 8:
            digit = digit & np.uint64((1 << 8 * (length - depth)) - 1)
        order, new, _ = groups_of(digit, group)
        several = np.bincount(new, minlength=1)[new] > 1
        alive, group = alive[order][several], new[several]
    return alive, group


def remove_repeated_bytes(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Texts without the bytes of `length`-byte strings that also start in a document with a smaller id.

    Returns id, n, n_removed, n_spans (bytes, removed bytes, runs of them) and kept (binary, as a cut may split a
    character) for every row. Strings are judged on the input, may overlap and never cross documents. A null text is
    empty. A null id counts as the smallest. Rows that share an id do not remove each other's text.
    """
    def compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        parts = table.column("segment").to_pylist()
        sizes = np.array([len(p) for p in parts])
        windows = sizes - length + 1
        row = np.repeat(np.arange(len(parts)), windows)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        alive, group = equal_windows(b"".join(parts), (np.cumsum(sizes) - sizes)[row] + offset, length)
        doc = table.column("doc").to_numpy()[row[alive]]
        found = alive[repeated(doc, np.flatnonzero(np.diff(group, prepend=-1)), True)]
        return row[found], offset[found]

    return remove(docs, id, text, Rule(words=False, window=length, anchor=min(16, length), earlier=True), compare).withColumnRenamed("id", id)
