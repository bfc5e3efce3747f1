"""Fill-in-the-middle examples against a plain rebuild of the cuts; the texts are made up for the test."""

import hashlib
import re

import numpy as np

from pedalcast.llm import fill_in_middle as fim
from pedalcast.llm import queries

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = ["", " ", "a", " a", "a ", "é x \U0001f468‍z\n\n", "one two\tthree \r\n", "word  " * 3000, "<P", "a<P>b", "\x1ca b"]


def plain(text, doc_id):
    """The example of a text by slicing its list of units."""
    draws = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    units = UNIT.findall(text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return text, "plain", len(units), None, None
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < 80:
        return f"<S>{s}<P>{p}<M>{m}", "spm", len(units), len(p), len(m)
    return f"<P>{p}<S>{s}<M>{m}", "psm", len(units), len(p), len(m)


def test_skip_list_finds_every_rank():
    lengths = np.random.default_rng(0).integers(1, 9, 5000)
    units = fim.SkipList(lengths)
    assert [units.code_points_before(r) for r in range(5001)] == [0, *np.cumsum(lengths).tolist()]
    assert fim.SkipList(lengths[:0]).code_points_before(0) == 0


def test_odd_texts():
    for doc_id in range(40):
        for text in ODD:
            assert fim.transform(text, doc_id, 42, 50, 80) == plain(text, doc_id), (doc_id, text[:20])


def test_rows_and_clashing_names(spark):
    rows = [(None, None, "x"), (7, "a b c", None), (7, "a b c", None), (8, "", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string")
    out = fim.fill_in_middle(df, percent=100)
    assert out.columns == ["doc_id", "example", "form", "n_units", "prefix_chars", "middle_chars"]
    again = out.select(fim.restored(out.example, out.form).alias("t")).collect()
    assert sorted(r.t for r in again) == ["", "", "a b c", "a b c"]
    assert fim.fill_in_middle(df.limit(0)).count() == 0


def test_documents(spark, sf0001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = queries.middle_examples(spark, sf0001).collect()
    assert len(got) == len(docs) and len({r.form for r in got}) == 3
    for r in got:
        text, *rest = plain(docs[r.doc_id], r.doc_id)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (text, docs[r.doc_id])]
        assert [r.form, r.n, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256] == [*rest, *digests]
