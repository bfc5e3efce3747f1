"""The corpus pipeline over the given documents and over odd rows made up for the test."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns, name
        assert 0.75 * before < out.count() < before, name


def test_whole_run(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert {"doc_id", "text", "lang", "source", "n_chars", "token_ids", "decoded"} == set(rows[0].asDict())
    assert all(len(r.token_ids) > 0 for r in rows if r.text and r.text.strip())


def test_odd_rows_pass_every_stage(spark, sf0001):
    rows = [(None, None, "x", 1), (1, "", None, None), (2, "word " * 60000, "x", 2), (3, "a fine day", "x", 3), (3, "a fine day", "x", 3), (4, "é\n\n", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string, n_lines int")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf0001)
        # Equal rows are copies of each other: one stays where near duplicates go.
        assert kept.count() == len(rows) - (name == "near_duplicates"), name
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name


def test_near_copies_under_repeated_ids(spark, sf0001):
    """Rows made up for the test: a repeated id loses its copied text only, and equal rows leave one."""
    words = [f"word{i}" for i in range(60)]
    first, near, other = " ".join(words), " ".join([*words, "more"]), "quite another text that nobody has copied"
    rows = [(1, first), (2, near), (2, other), (3, other + " yet"), (1, first), (None, first), (None, first), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, docs, sf0001).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (2, other), (3, other + " yet"), (None, first), (None, first), (4, None), (5, "")], key=str)
