"""Word hashes of many texts at once, in numpy.

A text's bytes are summed under rising powers of an odd base, so the hash of any stretch is a difference of two
prefix sums divided by the base's power at its start. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: A random value for each byte; with `fold_case`, capital ASCII letters have those of small ones.
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
#: Space, and the controls from tab to carriage return, part words.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of several texts, one after another."""

    data: np.ndarray  # the texts' bytes, each text followed by a space
    hashes: np.ndarray
    start: np.ndarray  # byte where each word starts in data
    end: np.ndarray
    bounds: np.ndarray  # words bounds[i] to bounds[i + 1] belong to text i


_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(kind: str, n: int) -> np.ndarray:
    """The first n powers of the base ("up") or of its inverse ("down")."""
    if len(_powers[kind]) < n:
        steps = np.full(n + n // 4, BASE if kind == "up" else INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def words_of(texts: list[str | bytes | None], fold_case: bool = False) -> Words:
    """Words `[^\\x20\\x09-\\x0D]+` of the texts' UTF-8 bytes; a null text has none."""
    parts = [t if isinstance(t, bytes) else (t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    sizes = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
    space = IS_SPACE[data]
    inside = np.concatenate([[False], ~space, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((FOLDED_VALUES if fold_case else BYTE_VALUES)[data] * powers("up", len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers("down", len(data) + 1)[start])
    bounds = np.searchsorted(start, np.concatenate([[0], np.cumsum(sizes)]))
    return Words(data, hashes, start, end, bounds)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's distinct runs of `size` words, and where each text's begin and end among them.

    A text with fewer words has one: its whole sequence. A text without words has none.
    """
    n = np.diff(words.bounds)
    counts = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(n)), counts)
    first = np.arange(bounds[-1]) - bounds[text] + words.bounds[text]
    last = words.bounds[text + 1]
    found = np.zeros(bounds[-1], np.uint64)
    for i in range(size):
        at = first + i
        ok = at < last
        found = found * BASE + np.where(ok, words.hashes[np.where(ok, at, 0)], np.uint64(i + 1)) if len(found) else found
    found = mix(found)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def shingles_of(texts: list[str | None], size: int, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """`shingles` of the texts' words, with no more than a megabyte of text hashed at once."""
    found, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for lo, hi in slices(texts, 1 << 20):
        some, ends = shingles(words_of(texts[lo:hi], fold_case), size)
        found.append(some)
        bounds.append(ends[1:] + bounds[-1][-1])
    return np.concatenate(found), np.concatenate(bounds)


def parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that few texts at a time become Python strings."""
    return (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows))


def slices(texts: list[str | None], limit: int = 8 << 20) -> list[tuple[int, int]]:
    """Consecutive ranges of the texts with about `limit` characters each, or one longer text."""
    found, start, size = [], 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= limit:
            found.append((start, i + 1))
            start, size = i + 1, 0
    return found + [(start, len(texts))] if start < len(texts) else found
