"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

A word is a doubly linked list of symbols. A priority queue holds the merge rank of every adjacent pair; the
lowest rank, then the leftmost pair, is merged first. Entries whose symbols have changed since they were queued
are stale and skipped, so a word of n symbols takes O(n log n) steps. Decoding concatenates vocabulary strings.

The vocabulary is a few megabytes whatever the corpus size, so the driver reads it once and broadcasts it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Words, and pieces of words, whose tokens a worker remembers.
REMEMBERED = 500_000

#: Rows whose tokens are in memory at once.
SLICE = 200

#: Control characters that Python counts as white space and Unicode does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class Memo(dict):
    """Results of a function of a string. When full, only those used since it was last full stay."""

    def __init__(self, make: Callable[[str], list[int]]):
        self.make, self.older = make, {}

    def __missing__(self, key: str) -> list[int]:
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        if len(key) <= 64:
            if len(self) >= REMEMBERED // 2:
                self.older = self.copy()
                self.clear()
            self[key] = found
        return found



class BpeModel:
    """A lower-casing BPE vocabulary with an end-of-word mark, as stored in a tokenizer JSON file."""

    def __init__(self, spec: str):
        import regex

        data = json.loads(spec)
        model = data["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.strings = {i: s for s, i in self.vocab.items()} | {i: s for s, i in self.special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        split = next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.bytes = printable_bytes()
        self.by_piece, self.by_word = Memo(self.merge), Memo(self.word)

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece of a word."""
        symbols = [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.word_end
        n, rank_of = len(symbols), self.ranks.get
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []
        for i, pair in enumerate(pairwise(symbols)):
            if (rank := rank_of(pair)) is not None:
                queue.append((rank, i, pair))
        heapify(queue)
        while queue:
            _, i, (a, b) = heappop(queue)
            j = right[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # stale: one of the two symbols has been merged meanwhile
            symbols[i], symbols[j] = merged, _ = a + b, None
            after, before = right[j], left[i]
            right[i] = after
            if after < n:
                left[after] = i
                if (rank := rank_of(pair := (merged, symbols[after]))) is not None:
                    heappush(queue, (rank, i, pair))
            if before >= 0 and (rank := rank_of(pair := (symbols[before], merged))) is not None:
                heappush(queue, (rank, before, pair))
        return [self.vocab[s] for s in symbols if s is not None and s in self.vocab]

    def word(self, word: str) -> list[int]:
        """Token ids of a text without white space."""
        ids: list[int] = []
        for part in self.marks.split(word) if self.marks else [word]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                # Letters are lowered one by one: a sigma that ends a word is lowered like any other.
                for piece in self.pieces.findall(normalize("NFC", part).replace("Σ", "σ").lower()):
                    ids += self.by_piece[piece]
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; none for a null or empty one."""
        ids: list[int] = []
        text = text or ""
        for word in WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split():
            ids += self.by_word[word]
        return ids

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings in order, one space between them; unknown ids are left out."""
        return " ".join([self.strings[i] for i in ids if i in self.strings])


def printable_bytes() -> list[str]:
    """The printable character that stands for each byte: itself if visible, else the next from U+0100 on."""
    visible = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer JSON file on the driver."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def model_of(vocabulary: str) -> BpeModel:
    """The worker's model; its memory of pieces serves all tasks that the worker runs."""
    return BpeModel(vocabulary)


def _with_columns(df: DataFrame, vocabulary: str, source: str, added: dict[str, T.DataType], fill) -> DataFrame:
    """df with the columns `fill(model, values of source)` gives; existing columns of their names are replaced."""
    spec = df.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in df.columns if c.lower() not in [a.lower() for a in added]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of(spec.value)
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
                made = fill(model, batch.column(batch.schema.get_field_index(source)).to_pylist())
                yield pa.RecordBatch.from_arrays([*columns, *made], names=[*kept, *added])

    return df.mapInArrow(run, T.StructType([*(df.schema[c] for c in kept), *(T.StructField(*a) for a in added.items())]))


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """df with the token ids of each whole text in column `ids` and, if named, the text they decode to in `decoded`.

    A null or empty text has an empty list. Rows, repeated ones included, stay as they are and in place; columns
    already so named are replaced. `vocabulary` is the text of a tokenizer JSON file.
    """
    added = {ids: T.ArrayType(T.IntegerType())} | ({decoded: T.StringType()} if decoded else {})

    def fill(model: BpeModel, texts: list[str | None]) -> list[pa.Array]:
        tokens = [model.encode(t) for t in texts]
        found = [pa.array(tokens, pa.list_(pa.int32()))]
        return found + [pa.array([model.decode(t) for t in tokens], pa.string())] if decoded else found

    return _with_columns(df, vocabulary, text, added, fill)


def decode(df: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """df with the vocabulary strings of each row's `ids` joined in column `text`; null ids give an empty text."""
    return _with_columns(df, vocabulary, ids, {text: T.StringType()},
                         lambda model, rows: [pa.array([model.decode(i or []) for i in rows], pa.string())])
