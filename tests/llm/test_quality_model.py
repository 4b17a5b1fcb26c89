import numpy as np

from tests.llm.rows import ODD, documents, sentence
from tillroll.llm import quality_model as model


def test_learns_an_effect_that_only_a_pair_shows():
    draw = np.random.default_rng(3)
    values = draw.integers(0, 10, (3_000, 3)) / 10
    labels = ((values[:, 0] >= 0.5) == (values[:, 1] >= 0.5)).astype(float)
    fitted = model.fit(values[:2_000], labels[:2_000])
    assert (0, 1) in fitted.pairs
    assert (((fitted.score(values) > 0.5) == labels)[2_000:]).mean() > 0.95


def test_separates_held_out_texts(spark):
    texts = {i: sentence(40 + i % 50, i) if i % 2 else "BUY!!! | " * (20 + i % 30) for i in range(400)}
    docs = documents(spark, texts | {1000 + i: t for i, t in enumerate(ODD)})
    labels = spark.createDataFrame([(i, i % 2) for i in texts] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = model.score(docs, model.learn(docs, labels))
    held_out = scored.select("row.doc_id", "score", model.is_held_out("row.doc_id").alias("held_out")).collect()
    assert len(held_out) == len(texts) + len(ODD)
    assert all(0 <= r.score <= 1 for r in held_out)
    tested = [r for r in held_out if r.held_out and r.doc_id < 1000]
    assert len(tested) > 50 and all((r.score > 0.7) == (r.doc_id % 2 == 1) for r in tested)


def test_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(spark, ODD)
    fitted = model.learn(docs, labels)
    assert {r.score for r in model.score(docs, fitted).collect()} == {0.5}
    assert model.score(documents(spark, []), fitted).count() == 0
