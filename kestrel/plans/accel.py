"""Accelerometer jobs: export, class balance, tree and cluster models, spectra.

Samples are ``(recording_id, sample_no, x, y, z, class)``; repeated
(recording_id, sample_no) rows are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import hash_fraction
from kestrel.operators.models import cluster_accuracy, fit_kmeans, fit_tree_pipeline, predict_class
from kestrel.operators.signals import dft, multi_axis_spectrum
from kestrel.session import work_dir
from kestrel.sources.files import read_json, write_json
from kestrel.sources.tables import SCHEMAS, read_table

AXES = ["x", "y", "z"]
SAMPLE_KEY = ["recording_id", "sample_no"]


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accel_samples")


def distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples(spark, data_dir).dropDuplicates(SAMPLE_KEY)


def _complete(df: DataFrame, cols) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def json_export(spark: SparkSession, data_dir: str, target: str | None = None,
                files: int | None = 1) -> DataFrame:
    """Write every sample row as gzip-compressed JSON lines; returns the folder read back."""
    target = target or work_dir(spark, "accel_json")
    write_json(samples(spark, data_dir), target, files=files, compression="gzip")
    return read_json(spark, target, SCHEMAS["accel_samples"])


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled samples per class; the null group counts 0, as a count of the label does."""
    return distinct_samples(spark, data_dir).groupBy("class").agg(F.count("class").alias("n"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete(distinct_samples(spark, data_dir), AXES + ["class"])


def gbt_classification(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Boosted trees (20 rounds, depth 5) on raw x, y, z; predictions on the training samples.

    Predictions are written as JSON lines and returned as read back.
    """
    train = _labelled(spark, data_dir).checkpoint(eager=True)
    model = fit_tree_pipeline(train, AXES, "class", kind="gbt")
    preds = predict_class(model, train).select(*SAMPLE_KEY, "class", "prediction")
    target = target or work_dir(spark, "accel_gbt_predictions")
    write_json(preds, target)
    schema = T.StructType([T.StructField("recording_id", T.LongType()), T.StructField("sample_no", T.IntegerType()),
                           T.StructField("class", T.IntegerType()), T.StructField("prediction", T.IntegerType())])
    return read_json(spark, target, schema)


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1,
                    target: str | None = None) -> DataFrame:
    """Two k-means clusters of samples by x, y, z, with each sample's cluster centre.

    Assignments are written as JSON lines and returned as read back.
    """
    pts = _complete(distinct_samples(spark, data_dir), AXES).select(*SAMPLE_KEY, *AXES, "class").checkpoint(eager=True)
    model, assembled = fit_kmeans(pts, AXES, k=k, seed=seed)
    centres = model.clusterCenters()
    cx = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("_cluster") + 1)
    cy = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("_cluster") + 1)
    cz = F.element_at(F.array(*[F.lit(float(c[2])) for c in centres]), F.col("_cluster") + 1)
    out = model.transform(assembled).select(*SAMPLE_KEY, F.col("_cluster").cast("int").alias("cluster"),
                                           cx.alias("cx"), cy.alias("cy"), cz.alias("cz"), "class")
    target = target or work_dir(spark, "accel_clusters")
    write_json(out, target)
    schema = T.StructType([T.StructField("recording_id", T.LongType()), T.StructField("sample_no", T.IntegerType()),
                           T.StructField("cluster", T.IntegerType()), T.StructField("cx", T.DoubleType()),
                           T.StructField("cy", T.DoubleType()), T.StructField("cz", T.DoubleType()),
                           T.StructField("class", T.IntegerType())])
    return read_json(spark, target, schema)


def kmeans_cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_clusters(spark, data_dir).drop("class")


def cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the two k-means clusters with the activity class, either naming."""
    clusters = kmeans_clusters(spark, data_dir).where(F.col("class").isNotNull())
    return cluster_accuracy(clusters, "class", "cluster")


def dft_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording and axis, the DFT of the axis's non-null values in sample order."""
    long = distinct_samples(spark, data_dir).unpivot(SAMPLE_KEY, AXES, "axis", "value")
    return dft(long, ["recording_id", "axis"], "sample_no", "value").select(
        "recording_id", "axis", "k", "a", "b")


def spectral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording and frequency, cosine and sine coefficients of all three axes and the label."""
    df = distinct_samples(spark, data_dir)
    return multi_axis_spectrum(df, "recording_id", "sample_no", AXES, extra={"label": "class"})


def spectral_classification(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42,
                            target: str | None = None) -> DataFrame:
    """Random forest (10 trees) on spectral features, split by recording.

    A recording is held out when the seeded hash of its id is below ``test``,
    so no recording contributes to both sides.  Predictions of both splits
    are written as JSON lines and returned as read back.
    """
    feats = spectral_features(spark, data_dir).where(F.col("label").isNotNull())
    feats = feats.withColumn("split", F.when(hash_fraction("recording_id", seed) < test, F.lit("test"))
                             .otherwise(F.lit("train"))).checkpoint(eager=True)
    cols = [f"{ax}{p}" for ax in AXES for p in ("a", "b")]
    model = fit_tree_pipeline(feats.where(F.col("split") == "train"), cols, "label", kind="forest")
    preds = predict_class(model, feats).select("recording_id", "k", "split", "label", "prediction")
    target = target or work_dir(spark, "accel_forest_predictions")
    write_json(preds, target)
    schema = T.StructType([T.StructField("recording_id", T.LongType()), T.StructField("k", T.IntegerType()),
                           T.StructField("split", T.StringType()), T.StructField("label", T.IntegerType()),
                           T.StructField("prediction", T.IntegerType())])
    return read_json(spark, target, schema)


def recording_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: rows delivered, distinct samples, repeated rows, null share per axis, class.

    The data-quality view before training; one aggregate over the raw rows
    and one over distinct samples, joined by recording.
    """
    raw = samples(spark, data_dir).groupBy("recording_id").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = distinct_samples(spark, data_dir).groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        *[F.avg(F.col(ax).isNull().cast("double")).alias(f"null_share_{ax}") for ax in AXES],
        F.max("class").alias("class"))
    return (raw.join(distinct, "recording_id")
            .select("recording_id", "n_rows", "n_samples", (F.col("n_rows") - F.col("n_samples")).alias("n_repeated"),
                    *[f"null_share_{ax}" for ax in AXES], "class"))


def spectral_importance(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Importance of each spectral coefficient in the ten-tree forest trained on the train recordings.

    Importances sum to 1; they show which spectral components separate the
    activities.  The forest is the one ``spectral_classification`` trains.
    """
    feats = spectral_features(spark, data_dir).where(F.col("label").isNotNull())
    feats = feats.where(hash_fraction("recording_id", seed) >= test).checkpoint(eager=True)
    cols = [f"{ax}{p}" for ax in AXES for p in ("a", "b")]
    forest = fit_tree_pipeline(feats, cols, "label", kind="forest").stages[-1]
    weights = forest.featureImportances.toArray()
    rows = sorted(((c, float(w)) for c, w in zip(cols, weights)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(c, w, i + 1) for i, (c, w) in enumerate(rows)],
                                 "feature string, importance double, rank int")
