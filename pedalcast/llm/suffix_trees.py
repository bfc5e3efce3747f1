"""Repeated passages from prefix-partitioned suffix trees.

Suffixes are dealt out by their prefixes; a prefix with more suffixes than memory allows is lengthened word by word
until its groups fit. Each group's subtree grows from its root downwards: a node's suffixes part by their next word,
and a suffix alone in its branch is a leaf, of no further interest. Internal nodes as deep as the shortest passage
that counts give the repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pedalcast.llm.repeated_windows import Rule, groups_of, remove
from pedalcast.llm.text_hashing import words_of

#: Suffixes whose subtrees grow together.
GROUP = 500_000


def branch(words: np.ndarray, suffixes: np.ndarray, node: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share a child of their node with others, and those children."""
    order, child, _ = groups_of(words[suffixes + depth], node)
    several = np.bincount(child, minlength=1)[child] > 1
    return suffixes[order][several], child[several]


def deep_suffixes(words: np.ndarray, suffixes: np.ndarray, length: int, group: int = GROUP) -> np.ndarray:
    """The suffixes below internal nodes of depth `length`: those whose first `length` words occur again."""
    found, waiting = [suffixes[:0]], [(suffixes, np.zeros(len(suffixes), np.int64), 0)]
    while waiting:
        suffixes, node, depth = waiting.pop()
        while depth < length and len(suffixes):
            suffixes, node = branch(words, suffixes, node, depth)
            depth += 1
            if len(suffixes) > group and node[0] != node[-1]:
                # Prefixes with few suffixes share a group; one with many has its own, and grows longer there.
                ends = np.flatnonzero(np.diff(node)) + 1
                cuts = ends[np.flatnonzero(np.diff(ends // group, prepend=0))]
                if len(cuts):
                    waiting += [(s, n, depth) for s, n in zip(np.split(suffixes, cuts), np.split(node, cuts))]
                    break
        else:
            found.append(suffixes)
    return np.concatenate(found)


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """Texts without the words of passages of `length` words that also start anywhere else, in the same text included.

    Returns id, n, n_removed, n_spans (words, removed words, runs of them) and kept (UTF-8, words joined by one space)
    for every row. Words lie between ASCII white space. Passages are judged on the input; all their occurrences go. A
    null text has no words. Repeated rows are repeats of each other.
    """
    def compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(table.column("segment").to_pylist())
        windows = np.diff(words.bounds) - length + 1
        row = np.repeat(np.arange(len(windows)), windows)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = deep_suffixes(words.hashes, words.bounds[row] + offset, length)
        at = np.searchsorted(words.bounds, found, side="right") - 1
        return at, found - words.bounds[at]

    return remove(docs, id, text, Rule(words=True, window=length, anchor=min(12, length), earlier=False), compare).withColumnRenamed("id", id)
