"""Jobs whose intermediate data must not outgrow their input."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from kestrel.operators import network as nn
from kestrel.plans import postings


def test_keywords_are_counted_in_tasks_of_few_postings(spark, mid_dir, monkeypatch):
    want = postings.posting_rake_keywords(spark, mid_dir)
    monkeypatch.setattr(postings, "KEYWORD_TASK_ROWS", 20)
    found = postings.posting_rake_keywords(spark, mid_dir).withColumn("task", F.spark_partition_id()).cache()
    per_task = found.select("task", *postings.DOC_KEY).distinct().groupBy("task").count()
    assert per_task.agg(F.max("count")).first()[0] < 60
    assert sorted(map(tuple, found.drop("task").collect())) == sorted(map(tuple, want.collect()))


def test_title_texts_are_prepared_in_tasks_of_few_postings(spark, mid_dir, monkeypatch):
    want = postings.posting_text_normalize(spark, mid_dir).collect()
    monkeypatch.setattr(postings, "KEYWORD_TASK_ROWS", 20)
    found = postings.posting_text_normalize(spark, mid_dir).withColumn("task", F.spark_partition_id()).cache()
    assert found.groupBy("task").count().agg(F.max("count")).first()[0] < 60
    assert sorted(map(str, found.drop("task").collect())) == sorted(map(str, want))


def test_evaluation_is_shared_by_several_tasks(spark):
    rows = spark.range(20_000).selectExpr("cast(id % 3 as int) as label", "array(0) as indices", "array(1D) as values")
    data = nn.prepare_evaluation(rows, "label", sparse=True)
    assert data.rdd.getNumPartitions() == 3 and data.count() == 20_000


def test_only_the_best_class_leaves_python(spark):
    spec = nn.NetworkSpec(inputs=3, hidden=[4], outputs=3, seed=5)
    params = nn.init_params(spec)
    rows = spark.createDataFrame([(1, 2, [0, 2], [1.0, 0.5]), (2, None, [1], [2.0]), (3, 0, [], [])],
                                 "id long, label int, indices array<int>, values array<double>")
    found = nn.predict_class(spark, rows, spec, params, ["id", "label"], "best", sparse=True, label="label").orderBy("id").collect()
    probs = nn.forward(spec, params, np.array([[1, 0, 0.5], [0, 2, 0], [0, 0, 0]]))[0]
    assert [r["best"] for r in found] == probs.argmax(axis=1).tolist()
    assert np.allclose([r["probability"] for r in found], probs.max(axis=1))
    assert found[1]["label_probability"] is None
    assert np.allclose([found[0]["label_probability"], found[2]["label_probability"]], [probs[0, 2], probs[2, 0]])


def test_large_batches_are_scored_in_blocks():
    batches = [pd.DataFrame({"row": range(n)}) for n in (2 * nn.SCORED_ROWS + 1, 0, 3)]
    blocks = list(nn._blocks(batches))
    assert max(map(len, blocks)) == nn.SCORED_ROWS
    assert pd.concat(blocks)["row"].tolist() == pd.concat(batches)["row"].tolist()


def test_descent_in_place_equals_an_update_by_gradients(monkeypatch):
    monkeypatch.setattr(nn, "BLOCK", 8)
    spec = nn.NetworkSpec(inputs=6, hidden=[5, 4], outputs=3, dropout=[0.2, 0.2], max_norm={0: 0.5}, learning_rate=0.5)
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(7, 6)), rng.integers(0, 3, 7)
    whole, blocks = nn.init_params(spec), nn.init_params(spec)
    nn.apply_update(spec, whole, [], nn.gradients(spec, whole, x, y, np.random.default_rng(3)), 1)
    nn.descend(spec, blocks, x, y, np.random.default_rng(3))
    assert all(np.allclose(a, b, atol=1e-12) for a, b in zip(whole, blocks))
