"""Lines that documents share, on small texts made up for the test."""

from random import Random

import numpy as np

from pedalcast.llm import line_alignment, queries
from pedalcast.llm.line_alignment import common_lines, longest_common, shared_lines


def test_patience_diff():
    assert sorted(common_lines([1, 2, 3, 9, 4, 5], [1, 2, 3, 4, 5])) == [0, 1, 2, 4, 5]
    assert sorted(common_lines([7, 1, 2, 8, 3], [1, 2, 6, 3, 7])) == [1, 2, 4]
    assert common_lines([1, 1, 1], [2, 2]) == [] == common_lines([], [1])
    assert len(common_lines([1] * 50_000, [1] * 40_000)) == 40_000
    assert sorted(common_lines(list(range(5000)), [i for i in range(5000) if i % 7])) == [i for i in range(5000) if i % 7]


def test_stretches_without_unique_lines():
    assert sorted(common_lines([8, 1, 2, 1, 2, 9], [7, 1, 2, 1, 2, 6])) == [1, 2, 3, 4]
    assert len(common_lines([8, 1, 2, 3, 7, 1, 2, 3, 9], [5, 1, 2, 3, 6])) == 3
    random = Random(0)
    for _ in range(300):
        a, b = ([random.randrange(4) for _ in range(random.randrange(12))] for _ in range(2))
        lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                lengths[i + 1][j + 1] = lengths[i][j] + 1 if x == y else max(lengths[i][j + 1], lengths[i + 1][j])
        found, rest = sorted(longest_common(a, b)), iter(b)
        assert len(set(found)) == lengths[-1][-1] and all(a[i] in rest for i in found)


def test_passage_held_twice():
    assert sorted(shared_lines([3, 8, 1, 2, 0, 3, 7, 1, 2, 3, 9], [5, 5, 20, 15, 0, 5, 5, 20, 15, 5, 5], [5, 1, 0, 2, 3, 6], 40)) == [2, 3, 5, 7, 8, 9]
    assert sorted(shared_lines([8, 1, 7, 1, 9], [5, 50, 5, 50, 5], [5, 1, 6], 40)) == [1, 3]
    assert len(shared_lines([8, 1, 7, 1, 9], [5] * 5, [5, 1, 6], 40)) == 1


def test_later_document_loses_common_blocks(spark):
    a, b, c = "The first line of a passage that is long enough.", "A second line, which follows it in each copy.", "Of."
    rows = [(1, f"x one\n{a}\n{b}\n\n{c}\nend one"), (2, f"x two\n  {a}\r\n{b}\n\n{c}\nend two"), (3, f"{c}\nnothing else is shared"), (4, None),
            (5, ""), (6, f"{b}\n{a}"), (7, f"{a}\n{b}"), (7, f"{a}\n{b}"), (None, "a text without an id")]
    df = spark.createDataFrame([(*r, "n", 3) for r in rows], "doc_id long, text string, n_lines string, ref int")
    out = line_alignment.without_common_lines(df)
    assert out.columns == ["doc_id", "text", "ref", "n_lines", "n_removed"]
    got = sorted(((r.doc_id, r.text, r.n_lines, r.n_removed) for r in out.collect()), key=str)
    assert got == sorted([(1, rows[0][1], 6, 0), (2, "x two\n\nend two", 6, 3), (3, rows[2][1], 2, 0), (4, None, 0, 0), (5, "", 1, 0), (6, b, 2, 1),
                          (7, "", 2, 2), (7, "", 2, 2), (None, "a text without an id", 1, 0)], key=str)
    assert line_alignment.without_common_lines(df.limit(0)).count() == 0


def test_passage_of_short_lines_in_many_documents(spark):
    notice, lone = "Mind the step here.\n\n Keep the door shut.\nThank you.", "Yes."
    rows = [(i, f"own {i} a\n{notice}\nown {i} b\n{lone}\nown {i} c" if i % 2 else f"{lone}\nother {i}") for i in range(60)]
    got = line_alignment.without_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if "Mind" in r.text or "Keep" in r.text or "Thank" in r.text} == {1}
    assert all(r.n_removed == 0 for r in got if r.doc_id % 2 == 0)


def test_the_number_of_holders_changes_nothing(spark):
    """Two separate short lines are cut if they are long enough together, whether 20 documents hold them or 21."""
    for n in (2, 20, 21, 50):
        rows = [(i, f"own {i}\nMind the step, please.\nown {i} too\nKeep the door shut.\nend {i}\n\nYes.\nthis {i}\nNo.") for i in range(n)]
        rows += [(i + 100, f"other {i}\nShut the gate.\nYes.") for i in range(n)]
        got = line_alignment.without_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id: r.n_removed for r in got} == {i: 4 if 0 < i < 100 else 0 for i, _ in rows}, n


def test_lines_that_stand_once():
    lines, rows = [5, 7, 5, 5, 8, 8, 9], [0, 0, 0, 1, 1, 1, 2]
    assert line_alignment.standing_once(np.array(lines), np.array(rows)).tolist() == [False, True, False, True, False, False, True]
    assert len(line_alignment.standing_once(np.array([], int), np.array([], int))) == 0


def against_all_pairs(texts):
    """Text left of each document when it is aligned with every earlier one."""
    left = []
    for i, text in enumerate(texts):
        ours, gone = text.split("\n"), set()
        for earlier in texts[:i]:
            theirs = earlier.split("\n")
            names = {x: n for n, x in enumerate({*ours, *theirs} - {""}, 1)} | {"": 0}
            common = shared_lines([names[x] for x in ours], [len(x) for x in ours], [names[x] for x in theirs], 40)
            gone |= set(common) if sum(len(ours[j]) for j in common) >= 40 else set()
        left.append("\n".join(x for j, x in enumerate(ours) if j not in gone))
    return left


def test_equals_alignment_with_all_earlier_documents(spark):
    """Passages of 40 characters or more lead to their first holder, and that finds all that alignment with every document finds."""
    random = Random(2)
    passages = [[f"{w} {i} {'of the passage ' * random.randrange(1, 3)}{j}" for j in range(random.randrange(3, 7))] for i, w in enumerate("abcdefgh")]
    texts = ["\n".join(p) for p in passages]
    for i in range(60):
        parts = [p for p in random.sample(passages, random.randrange(3))]
        texts.append("\n".join(x for p in parts for x in [f"own {i} {len(p)} {p[0]}", *p]) + f"\nlast {i}")
    got = line_alignment.without_common_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.text for r in sorted(got)] == against_all_pairs(texts)


def test_documents(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = queries.common_lines_removed(spark, sf0001).collect()
    assert len(got) == len(docs) and sum(r.n_removed for r in got) > 0
    for r in got:
        lines = (docs[r.doc_id] or "").split("\n")
        assert r.n_lines - r.n_removed == (len(r.text.split("\n")) if r.text else r.n_lines - r.n_removed)
        assert set((r.text or "").split("\n")) <= {*lines, ""}
        assert (r.n_removed > 0) == (r.text != docs[r.doc_id])
