"""Toxicity of texts from a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

Training takes a bounded sample of labelled texts. How many toxic and clean texts hold an n-gram gives its log-count
ratio; n-grams whose shares do not differ clearly are dropped. A logistic regression over the presence of the others,
scaled by their ratios, gives their weights. The model is one table of weights, so scoring is a lookup per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcast.llm.text_hashing import FOLDED_VALUES, IS_SPACE, mix, parts, slices

#: Labelled texts that training takes at most: those with the smallest hashes of their ids.
TRAINING_TEXTS = 20_000
SIZES = (3, 4, 5, 6)
BITS = 20
#: Standard errors by which an n-gram's shares in toxic and clean texts must differ.
CLEAR = 6.0
#: Characters whose n-grams are in memory at once.
SLICE = 1 << 18
STEPS, PENALTY = 300, 1e-4


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by n-gram number, 0 for those dropped
    bias: float


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and n-gram number at every place of every text, ASCII case folded, any white space as one kind."""
    parts = [b" " + (t or "").encode("utf-8", "surrogatepass") + b" " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    text = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    values = FOLDED_VALUES[np.where(IS_SPACE[data], np.uint8(32), data)]
    owners, numbers, run = [], [], values
    for n in range(2, SIZES[-1] + 1):
        run = run[:-1] * np.uint64(0x9E3779B97F4A7C15) + values[n - 1:]
        if n in SIZES:
            whole = text[:len(run)] == text[n - 1:]
            owners.append(text[:len(run)][whole])
            numbers.append((mix(run[whole] + np.uint64(n)) >> np.uint64(64 - BITS)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(numbers)


def held_by(texts: list[str | None], chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, n-gram) pairs; with a mask `chosen`, of those n-grams only."""
    owner, number = ngrams(texts)
    if chosen is not None:
        at = np.flatnonzero(chosen[number])
        owner, number = owner[at], number[at]
    pairs = np.unique((owner.astype(np.int64) << BITS) | number)
    return (pairs >> BITS).astype(np.int32), (pairs & ((1 << BITS) - 1)).astype(np.int32)


def regress(rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, labels: np.ndarray, n_columns: int) -> tuple[np.ndarray, float]:
    """Logistic regression over sparse presences, each column with its scale, by accelerated gradient descent."""
    count = max(1, len(labels))
    weights, bias = np.zeros(n_columns), float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
    point, point_bias = weights, bias
    # The curvature is at most a quarter of the rows' mean squared length.
    step = 4 / (1 + np.bincount(columns, minlength=n_columns) @ scale**2 / count)
    for i in range(STEPS):
        score = point_bias + np.bincount(rows, (scale * point)[columns], minlength=count)
        error = (1 / (1 + np.exp(-np.clip(score, -40, 40))) - labels) / count
        new = point - step * (scale * np.bincount(columns, error[rows], minlength=n_columns) + PENALTY * point)
        new_bias = point_bias - step * error.sum()
        ahead = i / (i + 3)
        point, point_bias = new + ahead * (new - weights), new_bias + ahead * (new_bias - bias)
        weights, bias = new, new_bias
    return weights * scale, bias


def train(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on rows with a 0/1 label, at most TRAINING_TEXTS of them; the caller bounds the sample.

    Rows with a null label are left out; a null text is an empty one. Without rows of both labels every text scores
    the share of toxic rows, or a half if there are none.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), np.int64)
        for batch in parts(batches):
            texts, labels = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for lo, hi in slices(texts, SLICE):
                owner, number = held_by(texts[lo:hi])
                for k in (0, 1):
                    total[k] += np.bincount(number[labels[lo:hi][owner] == k], minlength=1 << BITS)
        seen = np.flatnonzero(total.any(0))
        for part in np.array_split(seen, 1 + len(seen) // 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, total[:, part])], names=["ngram", "clean", "toxic"])

    n = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(n) < 2:
        share = min(max(n.get(1, 0) / sum(n.values()), 1e-3), 1 - 1e-3) if n else 0.5
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    share = (F.col("clean") + F.col("toxic")) / sum(n.values())
    error = F.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1])) + 1e-9
    clear = rows.mapInArrow(count, "ngram long, clean long, toxic long").groupBy("ngram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(
        F.abs(F.col("toxic") / n[1] - F.col("clean") / n[0]) > CLEAR * error).orderBy("ngram").toPandas()  # at most 2**BITS rows
    ratio = np.zeros(1 << BITS)
    ratio[clear["ngram"]] = np.log((clear["toxic"] + 1) / (n[1] + 2)) - np.log((clear["clean"] + 1) / (n[0] + 2))
    chosen = ratio != 0

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            texts = batch.column(0).to_pylist()
            for lo, hi in slices(texts, SLICE):
                owner, number = held_by(texts[lo:hi], chosen)
                starts = np.searchsorted(owner, np.arange(hi - lo + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(lo, hi - lo), pa.ListArray.from_arrays(pa.array(starts), pa.array(number))],
                                                 names=["label", "ngrams"])

    table = rows.mapInArrow(present, "label int, ngrams array<int>").toArrow()
    lists = table.column("ngrams").combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    columns = np.flatnonzero(chosen)
    weights, bias = regress(np.repeat(np.arange(len(lengths)), lengths), np.searchsorted(columns, lists.flatten().to_numpy()), ratio[columns],
                            table.column("label").to_numpy().astype(float), len(columns))
    full = np.zeros(1 << BITS, np.float32)
    full[columns] = weights
    return ToxicityModel(full, float(bias))


def score_texts(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Probability that each text is toxic; an empty text's depends on the share of toxic texts alone."""
    found = np.full(len(texts), model.bias)
    chosen = model.weights != 0
    for lo, hi in slices(texts, SLICE):
        owner, number = held_by(texts[lo:hi], chosen)
        found[lo:hi] += np.bincount(owner, model.weights[number], minlength=hi - lo)
    return 1 / (1 + np.exp(-np.clip(found, -40, 40)))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """docs with the score of each whole text in column `name`, which replaces one already there; no row is lost."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() != name.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            scores = score_texts(shared.value, batch.column(batch.schema.get_field_index(text)).to_pylist())
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores)], names=[*kept, name])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField(name, T.DoubleType())]))


def labelled_sample(docs: DataFrame, labels: DataFrame, id: str = "doc_id", limit: int = TRAINING_TEXTS) -> DataFrame:
    """Texts with labels, at most `limit` of them: those whose ids have the smallest hashes, the same in every run."""
    chosen = labels.where(F.col(id).isNotNull() & F.col("toxic").isNotNull()).groupBy(id).agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64(id), id).limit(limit)
    return docs.select(id, "text").join(F.broadcast(chosen), id).select("text", "toxic").repartition(8)


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled sample, which is kept in memory only as long as that takes."""
    sample = labelled_sample(docs, labels).persist()
    model = train(sample)
    sample.unpersist()
    return model
