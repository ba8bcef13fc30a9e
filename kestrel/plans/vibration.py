"""Vibration health jobs: spectra across axes, per-recording health features, a
healthy-versus-broken network and its scores.

A recording's feature rows come from its first ``L`` complete samples: the real
part of the FFT of each axis over those samples, min-max scaled per recording
and axis.  Each axis row is one example for the network; a recording's score
is the mean of its three axis probabilities.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import hash_fraction
from kestrel.operators import network as nn
from kestrel.operators.ordering import ordered_index
from kestrel.operators.signals import fft_across_axes, scaled_real_spectrum
from kestrel.session import ship_package, work_dir
from kestrel.sources.files import read_signal_files, signal_file_errors, signal_samples
from kestrel.sources.tables import read_table

AXES = ["x", "y", "z"]
LENGTH = 512

FEATURE_SCHEMA = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("axis", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vibration_samples")


def fft_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real part of the three-point transform across x, y and z of each complete sample."""
    df = samples(spark, data_dir).where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    return fft_across_axes(df, AXES).select("recording_id", "sample_no", "a0", "a1", "a2")


def recording_features(pdf: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame | None:
    """Scaled real spectra of one recording's first ``length`` complete samples, one row per axis."""
    pdf = pdf.dropna(subset=AXES).sort_values("sample_no")
    if len(pdf) < length:
        return None
    block = pdf[AXES].to_numpy(dtype=float)[:length]
    scaled = scaled_real_spectrum(block)
    rid = int(pdf["recording_id"].iloc[0])
    return pd.DataFrame({"recording_id": [rid] * len(AXES), "axis": AXES,
                         "features": [scaled[:, i].tolist() for i in range(len(AXES))]})


def feature_rows(sample_df: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per recording and axis, the scaled spectrum; grouped by recording in one shuffle."""
    ship_package(sample_df.sparkSession)

    def per_recording(pdf: pd.DataFrame) -> pd.DataFrame:
        out = recording_features(pdf, length)
        return out if out is not None else pd.DataFrame(columns=FEATURE_SCHEMA.names, dtype=object)

    return (sample_df.select("recording_id", "sample_no", *AXES)
            .groupBy("recording_id").applyInPandas(per_recording, FEATURE_SCHEMA))


def health_features(spark: SparkSession, data_dir: str, length: int = LENGTH) -> DataFrame:
    """Feature rows with the recording's health label (null when unknown or unlisted)."""
    recs = read_table(spark, data_dir, "vibration_recordings").select("recording_id", "healthy")
    return feature_rows(samples(spark, data_dir), length).join(recs, "recording_id", "left") \
        .select("recording_id", "axis", "features", "healthy")


def health_spec(length: int = LENGTH) -> nn.NetworkSpec:
    return nn.NetworkSpec(inputs=length, hidden=[length, 100], outputs=1, activation="relu", output="sigmoid",
                          optimizer="sgd", learning_rate=0.01, clip_norm=1.0, epochs=5, batch_size=72)


def _with_split(df: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    return df.withColumn("split", F.when(hash_fraction("recording_id", seed) < test, F.lit("test"))
                         .otherwise(F.lit("train")))


def recording_scores(spark: SparkSession, feats: DataFrame, spec: nn.NetworkSpec, params) -> DataFrame:
    """Mean axis probability of being healthy per recording, and the 0/1 call at 0.5."""
    probs = nn.predict(spark, feats, spec, params, ["recording_id", "axis"])
    return (probs.groupBy("recording_id").agg(F.avg(F.col("probabilities")[0]).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def train_health_model(spark: SparkSession, data_dir: str, path: str | None = None):
    """Fit the health network on training recordings with a known label; save it with settings and accuracy."""
    feats = _with_split(health_features(spark, data_dir)).checkpoint(eager=True)
    spec = health_spec()
    train = nn.prepare(feats.where((F.col("split") == "train") & F.col("healthy").isNotNull()), "healthy",
                       sparse=False, max_rows=1 << 16)
    params, _ = nn.train(spark, train, spec)
    scores = recording_scores(spark, feats, spec, params)
    labels = feats.select("recording_id", "split", "healthy").distinct()
    scored = labels.join(scores, "recording_id").checkpoint(eager=True)
    test = scored.where((F.col("split") == "test") & F.col("healthy").isNotNull())
    acc = test.agg(F.avg((F.col("predicted") == F.col("healthy")).cast("double"))).first()[0]
    path = path or work_dir(spark, "vibration_health_model")
    nn.save_network(spark, path, spec, params, {"length": LENGTH, "test_accuracy": acc})
    return path, scored


def health_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health score in [0, 1] and predicted class of every recording with features."""
    _, scored = train_health_model(spark, data_dir)
    return scored.select("recording_id", "split", "healthy", "score", "predicted")


def npy_ingest(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Samples from a folder of ``<recording_id>.npy`` files, and the files that could not be read."""
    parsed = read_signal_files(spark, folder).checkpoint(eager=True)
    return signal_samples(parsed), signal_file_errors(parsed)


def machine_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per washing machine: scored recordings, mean and latest health score, recordings called broken.

    Scores come from the health network (trained as in ``health_training``);
    the latest score is that of the machine's most recent scored recording.
    Ranks machines for maintenance.
    """
    _, scored = train_health_model(spark, data_dir)
    recs = read_table(spark, data_dir, "vibration_recordings").select("recording_id", "machine_id", "recorded_at")
    joined = scored.join(recs, "recording_id")
    return joined.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_recordings"),
        F.avg("score").alias("mean_score"),
        F.max_by("score", F.struct("recorded_at", "recording_id")).alias("latest_score"),
        F.count_if(F.col("predicted") == 0).alias("n_broken"))


PEAK_SCHEMA = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("axis", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("power_share", T.DoubleType()),
])


def recording_peaks(pdf: pd.DataFrame, length: int = LENGTH, top: int = 3) -> pd.DataFrame:
    """Strongest frequencies of one recording's first ``length`` complete samples, per axis.

    Power is ``|X_k|^2`` for ``k = 1..length/2`` (the constant term is left
    out); ``power_share`` is a frequency's power over the axis's total.
    Ties go to the lower frequency.
    """
    pdf = pdf.dropna(subset=AXES).sort_values("sample_no")
    if len(pdf) < length:
        return pd.DataFrame(columns=PEAK_SCHEMA.names, dtype=object)
    block = pdf[AXES].to_numpy(dtype=float)[:length]
    power = np.abs(np.fft.rfft(block, axis=0)[1:]) ** 2
    rid = int(pdf["recording_id"].iloc[0])
    rows = []
    for a, axis in enumerate(AXES):
        total = power[:, a].sum()
        order = np.lexsort((np.arange(len(power)), -power[:, a]))[:top]
        for r, i in enumerate(order):
            rows.append((rid, axis, r + 1, int(i + 1), float(power[i, a] / total) if total > 0 else 0.0))
    return pd.DataFrame(rows, columns=PEAK_SCHEMA.fieldNames())


def spectral_peaks(spark: SparkSession, data_dir: str, length: int = LENGTH, top: int = 3) -> DataFrame:
    """Per recording and axis, the ``top`` strongest frequencies in Hz and their share of spectral energy.

    Uses the same first ``length`` complete samples as the health features,
    one grouped pass per recording; frequency in Hz is ``k * sample_rate / length``
    from the recording's sample rate (null when the recording is unlisted).
    Explains health scores by the vibration modes that dominate them.
    """
    ship_package(spark)
    peaks = (samples(spark, data_dir).select("recording_id", "sample_no", *AXES)
             .groupBy("recording_id").applyInPandas(lambda pdf: recording_peaks(pdf, length, top), PEAK_SCHEMA))
    recs = read_table(spark, data_dir, "vibration_recordings").select("recording_id", "sample_rate_hz")
    return (peaks.join(recs, "recording_id", "left")
            .select("recording_id", "axis", "rank", "k",
                    (F.col("k") * F.col("sample_rate_hz") / F.lit(float(length))).alias("frequency_hz"),
                    "power_share"))


AMPLITUDE_SCHEMA = T.StructType([T.StructField("recording_id", T.LongType()),
                                 *[T.StructField(axis, T.ArrayType(T.DoubleType())) for axis in AXES]])


def amplitudes(sample_df: DataFrame, length: int = LENGTH) -> DataFrame:
    """Amplitudes of frequencies ``1..length/2`` of each axis, over a recording's first ``length`` complete samples.

    Shorter recordings have no row.
    """
    ship_package(sample_df.sparkSession)

    def per_recording(pdf: pd.DataFrame) -> pd.DataFrame:
        block = pdf.sort_values("sample_no")[AXES].to_numpy(dtype=float)[:length]
        if len(block) < length:
            return pd.DataFrame(columns=AMPLITUDE_SCHEMA.names, dtype=object)
        spectrum = np.abs(np.fft.rfft(block, axis=0)[1:])
        return pd.DataFrame({"recording_id": [pdf["recording_id"].iloc[0]], **{a: [spectrum[:, i].tolist()] for i, a in enumerate(AXES)}})

    complete = sample_df.dropna(subset=AXES).select("recording_id", "sample_no", *AXES)
    return complete.groupBy("recording_id").applyInPandas(per_recording, AMPLITUDE_SCHEMA)


CHANGE_SCHEMA = T.StructType([
    T.StructField("recording_id", T.LongType()), T.StructField("axis", T.StringType()), T.StructField("previous_id", T.LongType()),
    T.StructField("correlation", T.DoubleType()), T.StructField("rms_change", T.DoubleType())])


def _compared(batches):
    """Correlation and root mean square difference of paired amplitudes, for each row and axis."""
    for pdf in batches:
        for axis in AXES if len(pdf) else ():
            now, before = np.stack(pdf[axis]), np.stack(pdf[f"previous_{axis}"])
            a, b = (x - x.mean(axis=1, keepdims=True) for x in (now, before))
            constant = (np.ptp(now, axis=1) == 0) | (np.ptp(before, axis=1) == 0)
            size = np.where(constant, 1.0, np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)))
            yield pd.DataFrame({
                "recording_id": pdf["recording_id"], "axis": axis, "previous_id": pdf["previous_id"],
                "correlation": pd.Series(np.clip((a * b).sum(axis=1) / size, -1, 1)).astype(object).where(~constant, None),
                "rms_change": np.sqrt(((now - before) ** 2).mean(axis=1))})


def spectrum_change(spark: SparkSession, data_dir: str, length: int = LENGTH) -> DataFrame:
    """Each recording's spectrum compared with that of the machine's previous one at the same sample rate.

    Recordings are numbered per machine and rate by ranges of time, and each is
    joined with the one numbered before it, so a machine with many recordings
    is spread over many tasks.  Only ids take part in the numbering; the spectra
    are joined to the pairs by recording.
    """
    spectra = amplitudes(samples(spark, data_dir), length).checkpoint()
    series = ["machine_id", "sample_rate_hz"]
    recordings = read_table(spark, data_dir, "vibration_recordings").select("recording_id", "recorded_at", *series)
    numbered = ordered_index(recordings.join(spectra.select("recording_id"), "recording_id"), ["recorded_at", "recording_id"], by=series,
                             index_col="place").select("recording_id", "place", *series)
    before = numbered.select(F.col("recording_id").alias("previous_id"), (F.col("place") + 1).alias("place"), *series)
    pairs = numbered.join(before, [*series, "place"]).select("recording_id", "previous_id")
    previous = spectra.select(F.col("recording_id").alias("previous_id"), *[F.col(a).alias(f"previous_{a}") for a in AXES])
    return pairs.join(spectra, "recording_id").join(previous, "previous_id").mapInPandas(_compared, CHANGE_SCHEMA)
