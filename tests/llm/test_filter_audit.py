"""The filter audit against running the five filters one after another in plain Python, in all 120 orders."""

import re
from collections import defaultdict
from itertools import permutations

from pedalcast.llm import queries


def brute_force(docs, labels):
    """{(part, order, step): counts} of documents (id, text, lang) and labels {id: (quality, toxic)}."""
    failed = []
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copies = any((t or "") == text and None not in (j, i) and j < i for j, t, _ in docs)
        found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": copies}
        failed.append({name for name, fails in found.items() if fails})
    out, shapley = {}, defaultdict(int)
    for part in {lang or "" for _, _, lang in docs}:
        rows = [(labels.get(i, (0, 0)), f) for (i, _, lang), f in zip(docs, failed) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order):
                gone, stay = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                fails = sum(name in f for _, f in rows)
                out[part, order, step + 1] = [len(stay), len(gone), fails - len(gone), sum(f == {name} for _, f in rows),
                                              sum(label[0] == 1 for label, _ in gone), sum(label[1] == 1 for label, _ in gone)]
                shapley[part, name] += len(gone)
                left = stay
    return {(part, order, step): (*counts, shapley[part, order[step - 1]]) for (part, order, step), counts in out.items()}


def audited(spark, folder):
    rows = queries.filter_interactions(spark, folder).collect()
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in rows}
    assert len(found) == len(rows)
    return found


def test_documents(spark, sf0001):
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    assert audited(spark, sf0001) == brute_force(docs, labels)


def test_odd_rows(spark, tmp_path):
    long = "word " * 60000
    rows = [(1, None, None), (2, "", "en"), (3, "A$ b", "en"), (3, "A$ b", "en"), (4, "A$ b", "xx"), (4, "other", "en"), (None, "A$ b", "en"), (5, long, "xx"), (6, long, "xx")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(3, 1, 0), (6, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert audited(spark, str(tmp_path)) == brute_force(rows, {3: (1, 0), 6: (1, 1)})


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert audited(spark, str(tmp_path)) == {}
