"""Near duplicates against a brute-force comparison of all pairs, on texts made up for the test."""

import random
import re

import numpy as np

from pedalcast.llm import circulant_minhash as cm
from pedalcast.llm import queries
from pedalcast.operators.components import connected_components
from pedalcast.llm.text_hashing import words_of


def brute(rows, size=5, percent=80):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.setdefault(i, []).append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    nodes = [(i, s) for i, many in sets.items() for s in many if s]
    for k, (i, a) in enumerate(nodes):
        for j, b in nodes[:k]:
            if 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return sorted((i, len(s), find(i)) for i, many in sets.items() for s in many)


def corpus(seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    rows = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 8, 40, 90, 300]))]
        for _ in range(rng.choice([1, 1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append("\n".join(copy) if rng.random() < 0.3 else " ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    rng.shuffle(rows)
    return [*enumerate(rows), (900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE"), (0, rows[0]), (5, "another text of its own here")]


def test_equals_brute_force(spark, monkeypatch):
    rows = corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS component", "1 AS id")
    want = brute(rows)
    got = cm.near_duplicates(df).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component) for r in got) == want
    assert len({c for _, _, c in want}) < len(want) - 20


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Every group is split, one of texts that grow word by word and one whose id also has a blank text included."""
    monkeypatch.setattr(cm, "BLOCK", 120)
    monkeypatch.setattr(cm, "LEAST", 20)
    words = [f"w{i}" for i in range(160)]
    rows = corpus(8) + [(1000 + n, " ".join(words[:n])) for n in range(40, 160, 6)] + [(1000 + 40, " ")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (80, 100):
        got = cm.near_duplicates(df, percent=percent).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component) for r in got) == brute(rows, percent=percent)


def test_sets_of_similar_size_meet(spark):
    members = spark.createDataFrame([(i, 7, 500, 50 + i) for i in range(3000)], "id long, component long, load long, n_shingles long")
    dealt = cm.dealt_out(members, 85).collect()
    block = {r.id: r.block for r in dealt}
    others = {}
    for r in dealt:
        others.setdefault(r.id, set()).update(r.others)
    for i in range(0, 3000, 7):
        for j in range(i, 3000, 13):
            if 100 * (50 + i) >= 85 * (50 + j):
                assert block[j] in others[i] and block[i] in others[j]
    assert len(others[0]) < len(set(block.values())) / 2


def test_blocks_of_a_large_group_keep_its_links():
    rows = [(i, t) for i, t in corpus(5) if t and t.strip()]
    ids, texts = np.array([i for i, _ in rows]), [t for _, t in rows]
    block = ids % 3
    forest = []
    for x in range(3):
        for y in range(x, 3):
            at = np.flatnonzero((block == x) | (block == y))
            forest += cm.links_within(ids[at], [texts[i] for i in at], block[at], 5, 80)
    root = {int(i): int(i) for i in ids}
    for _ in root:
        for a, b in forest:
            root[int(a)] = root[int(b)] = min(root[int(a)], root[int(b)])
    assert {i: c for i, _, c in brute(rows)} == root


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(100, 400)] + [(7, 7), (None, 3), (2, 1), (1, 2)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in [*range(100, 400), 500]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table_and_null_id(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    assert [tuple(r) for r in cm.near_duplicates(df).collect()] == [(None, 2, None)] * 2
    assert cm.near_duplicates(df.limit(0)).count() == 0


def test_words():
    words = words_of(["a  bb\ta", None, "", "Bb a"])
    assert words.bounds.tolist() == [0, 3, 3, 3, 5]
    assert words.hashes[0] == words.hashes[2] == words.hashes[4] != words.hashes[1] != words.hashes[3]
    folded = words_of(["a  bb\ta", None, "", "Bb a"], fold_case=True).hashes
    assert folded[1] == folded[3]


def test_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in queries.near_duplicate_groups(spark, sf0001).collect())
    assert got == brute(rows, percent=85)
