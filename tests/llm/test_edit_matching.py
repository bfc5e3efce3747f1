"""Benchmark items in documents, against a plain edit-distance table, on texts made up for the test."""

import random
import re

from pedalcast.llm import edit_matching as em
from pedalcast.llm import queries


def table_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def edited(rng, item, edits):
    for _ in range(edits):
        i = rng.randrange(len(item))
        item = rng.choice([item[:i] + item[i + 1:], item[:i] + "z" + item[i:], item[:i] + "z" + item[i + 1:]])
    return item


def corpus():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcde ") for _ in range(n))
    items = [(i, text(rng.randint(60, 150))) for i in range(12)]
    docs = [(i, text(200) + edited(rng, rng.choice(items)[1], rng.randint(0, 12)).upper() + "\n" + text(100)) for i in range(120)]
    return docs, items


def test_least_distance():
    docs, items = corpus()
    for _, d in docs[:20]:
        for _, i in items[:5]:
            assert em.least_distance(i, d.lower()) == table_distance(i, d.lower())


def test_matches_equal_all_pairs(spark):
    docs, items = corpus()
    want = sorted((d, i, n) for d, t in docs for i, x in items
                  if (n := table_distance(em.folded(x), em.folded(t))) <= int(em.ERROR_RATE * len(em.folded(x))))
    short = sorted((d, 92, 0) for d, t in docs if re.search(r"(?<!\w)a b(?!\w)", em.folded(t)))
    frame = spark.createDataFrame([*docs, (500, None), (501, ""), (None, items[0][1])], "doc_id long, text string").selectExpr("*", "1 AS ref")
    tests = spark.createDataFrame([*items, (90, None), (91, ""), (92, "a b")], "item_id long, text string")
    got = em.matches(frame, tests).where("doc IS NOT NULL").select("doc", "item_id", "distance").collect()
    assert sorted(map(tuple, got)) == sorted(want + short) and len(want) > 30 and 0 < len(short) < len(docs)
    kept = em.without_items(frame, tests)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _, _ in want} | {500, 501}
    assert em.without_items(frame, tests.limit(0)).count() == frame.count() and em.matches(frame.limit(0), tests).count() == 0


def test_documents_that_hold_items(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    items = [(r.item_id, em.folded(r.text)) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    whole = {(d.doc_id, i) for d in docs for i, t in items if t in em.folded(d.text)}
    got = {(r.doc_id, r.item_id): r.distance for r in queries.benchmark_matches(spark, sf0001).collect()}
    assert {k for k, n in got.items() if n == 0} == whole and whole


def test_short_items_are_whole_words():
    matcher = em.Matcher(((1, "who was king lear?"), (2, "lear"), (3, "?")), em.ERROR_RATE)
    assert matcher.search("q: who was king lear? an old man") == {1: 0, 2: 0, 3: 0}
    assert matcher.search("who was king lear") == {2: 0} and matcher.search("they learn") == {}
