"""The quality model: accuracy on held-out rows, and odd inputs."""

import os

import numpy as np
import pyarrow as pa

from placeweave.llm.additive_model import AdditiveModel
from placeweave.llm.quality import FEATURES, fit_quality_model, quality_score, text_features
from placeweave.llm.queries import document_quality


def test_learns_tables_and_interactions():
    random = np.random.default_rng(0)
    features = random.standard_normal((6000, 4))
    label = ((np.abs(features[:, 0]) > 1.3) | (features[:, 1] * features[:, 2] > 0)).astype(float)
    alone = AdditiveModel.fit(features[:5000], label[:5000], n_pairs=0)
    paired = AdditiveModel.fit(features[:5000], label[:5000])
    accuracy = lambda m: ((m.score(features[5000:]) > 0.5) == label[5000:]).mean()
    assert (1, 2) in paired.pairs and accuracy(paired) > accuracy(alone) + 0.05


def test_held_out_documents(spark, sf_medium):
    scored = document_quality(spark, sf_medium).toPandas()
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet").toPandas()
    test = scored[scored["held_out"]].merge(labels, on="doc_id")
    assert len(test) > 40 and (test["predicted"] == test["quality"]).mean() > 0.95
    assert scored["score"].between(0, 1).all() and (scored["predicted"] == (scored["score"] >= 0.3)).all()


def test_texts_do_not_depend_on_their_neighbours():
    texts = ["One two, two.\nTHREE!! 4", None, "", "a a a a a a a a a a", "x", " "]
    together = text_features(pa.array(texts))
    assert together.shape == (len(texts), len(FEATURES)) and np.isfinite(together).all()
    np.testing.assert_allclose(together, np.concatenate([text_features(pa.array([t], pa.string())) for t in texts]))


def test_odd_tables(spark, data_root):
    docs = spark.createDataFrame([(1, None), (None, "a b"), (2, "c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    model = fit_quality_model(docs, none)
    assert {r[0] for r in docs.select(quality_score("text", model)).collect()} == {0.5}
    one = spark.createDataFrame([(1, 1), (1, 1), (2, None), (9, 0)], "doc_id long, label int")
    assert all(r[0] > 0.5 for r in docs.select(quality_score("text", fit_quality_model(docs, one))).collect())
    odd = os.path.join(data_root, "odd")
    assert document_quality(spark, odd).where("score is not null").count() == spark.read.parquet(f"{odd}/documents.parquet").count()
