"""Model fitting, evaluation and persistence on MLlib.

Feature columns stay plain numeric or array columns in the API; vectors are
assembled only around MLlib calls.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_tree_pipeline(df: DataFrame, features: list[str], label: str, kind: str = "gbt",
                      seed: int = 1, **params) -> PipelineModel:
    """Fit feature assembly and a tree ensemble together as one pipeline.

    ``kind`` is ``"gbt"`` (20 rounds of depth 5 by default) or ``"forest"``
    (``numTrees`` from ``params``).
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    if kind == "gbt":
        est = GBTClassifier(featuresCol="_features", labelCol=label, predictionCol="_pred",
                            maxIter=params.get("maxIter", 20), maxDepth=params.get("maxDepth", 5), seed=seed)
    elif kind == "forest":
        est = RandomForestClassifier(featuresCol="_features", labelCol=label, predictionCol="_pred",
                                     numTrees=params.get("numTrees", 10), seed=seed)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    train = df.withColumn(label, F.col(label).cast("double"))
    return Pipeline(stages=[assembler, est]).fit(train)


def predict_class(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline; adds an int ``prediction`` column."""
    out = model.transform(df)
    keep = [c for c in df.columns] + ["prediction"]
    return out.withColumn("prediction", F.col("_pred").cast("int")).select(*keep)


def fit_kmeans(df: DataFrame, features: list[str], k: int = 2, seed: int = 1, max_iter: int = 1000):
    """K-means with squared Euclidean distance on raw features, run to convergence.

    With zero tolerance Lloyd's iterations stop only when no centre moves,
    so every centre is the mean of its members and every point is nearest
    its own centre.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features",
                   predictionCol="_cluster").fit(assembled)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means has not converged in {max_iter} iterations")
    return model, assembled


def accuracy(df: DataFrame, label: str, prediction: str) -> Column:
    """Share of rows whose prediction equals the label (a null label counts as wrong)."""
    return F.avg(F.coalesce((F.col(label) == F.col(prediction)).cast("double"), F.lit(0.0)))


def cluster_accuracy(df: DataFrame, label: str, cluster: str) -> DataFrame:
    """Two-cluster agreement under either naming: ``max(matches, n - matches) / n``."""
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == F.col(cluster)).alias("matches"))
    return agg.select(F.col("n").cast("long"), F.col("matches").cast("long"),
                      F.when(F.col("n") > 0, F.greatest("matches", F.col("n") - F.col("matches")) / F.col("n"))
                      .alias("accuracy"))


def fit_softmax(df: DataFrame, features: str, label: str, max_iter: int = 100, reg: float = 0.0):
    """Multinomial logistic regression: one linear map to class scores and a softmax."""
    data = df.select(array_to_vector(F.col(features)).alias("_features"), F.col(label).cast("double").alias("_label"))
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                            maxIter=max_iter, regParam=reg, probabilityCol="_prob", predictionCol="_pred",
                            rawPredictionCol="_raw")
    return lr.fit(data)


def softmax_scores(model, df: DataFrame, features: str) -> DataFrame:
    """Class probabilities (array, class order) and the first most likely class."""
    scored = model.transform(df.withColumn("_features", array_to_vector(F.col(features))))
    probs = vector_to_array(F.col("_prob"))
    return (scored.withColumn("probabilities", probs)
            .withColumn("prediction", (F.array_position(F.col("probabilities"), F.array_max("probabilities")) - 1)
                        .cast("int"))
            .drop("_features", "_prob", "_raw", "_pred"))


def save_with_metadata(model, path: str, settings: dict) -> None:
    """Save an MLlib model under ``path/model`` and its settings as JSON next to it."""
    model.save(f"{path}/model")
    spark = _active()
    spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "settings string") \
        .coalesce(1).write.text(f"{path}/settings")


def load_settings(path: str) -> dict:
    spark = _active()
    return json.loads(spark.read.text(f"{path}/settings").first()[0])


def _active():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()
