"""Toxicity scores: accuracy on rows that were held out, and odd rows made up for the test."""

from pedalcast.llm import queries, toxicity


def test_held_out_accuracy(spark, sf001):
    folder = f"{sf001}/../sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.toxicity_scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    caught = sum(r.predicted for r in held if labels[r.doc_id])
    false = sum(r.predicted for r in held if not labels[r.doc_id])
    toxic = sum(labels[r.doc_id] for r in held)
    assert caught >= 0.75 * toxic and false <= 0.01 * (len(held) - toxic)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_odd_rows(spark):
    rows = [(i, "you are a zorgle" if i % 4 == 0 else f"a fine day number {i}", int(i % 4 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.select("text", "toxic"))
    odd = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "", None), (2, "Zorgle! A zorgle", None), (3, "fine day " * 30000, None)],
                                "doc_id long, text string, toxicity string")
    scores = [r.toxicity for r in toxicity.score(odd.coalesce(1), model).collect()]
    assert len(scores) == 5 and scores[3] > 0.7 and max(scores[:3] + scores[4:]) < 0.5
    assert toxicity.score(odd.limit(0), model).count() == 0


def test_one_label_or_none(spark):
    df = spark.createDataFrame([("a", 1), (None, None)], "text string, toxic int")
    assert toxicity.score_texts(toxicity.train(df), ["a"])[0] > 0.9
    assert toxicity.score_texts(toxicity.train(df.limit(0)), ["a"])[0] == 0.5
