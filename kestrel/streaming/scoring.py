"""Scoring on streams with saved models.

Both jobs read their table folder as a file stream, write results with the
file sink (exactly once, recorded in the sink's log) and keep progress in a
checkpoint, so a stopped query restarted on the same checkpoint neither
repeats nor loses rows.  Tests run them with ``availableNow`` triggers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from kestrel.operators import network as nn
from kestrel.operators.models import softmax_scores
from kestrel.plans import digits, vibration
from kestrel.session import ship_package
from kestrel.sources.tables import SCHEMAS
from kestrel.streaming.state import state_on_disk


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a file stream with its declared schema.

    A table stored as a folder of part files is streamed file by file; a
    table stored as one file is picked out of ``data_dir`` by its name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_available(df: DataFrame, out: str, checkpoint: str) -> None:
    """Process everything available now, append it to ``out``, and stop."""
    with state_on_disk(df.sparkSession):
        q = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    q.awaitTermination()


def digit_stream(spark: SparkSession, stream: DataFrame, model_path: str) -> DataFrame:
    """Per-row digit scores of a stream of images; invalid images are dropped. Keeps no state."""
    model, _ = digits.load_softmax(model_path)
    return softmax_scores(model, digits.scaled(stream), "features").select("image_id", "prediction", "probabilities")


SCORE_SCHEMA = T.StructType([T.StructField("recording_id", T.LongType()), T.StructField("score", T.DoubleType()),
                             T.StructField("predicted", T.IntegerType())])


FEATURE_SCHEMA = T.StructType([T.StructField("recording_id", T.LongType()),
                               *[T.StructField(a, T.ArrayType(T.DoubleType())) for a in vibration.AXES]])


class RecordingCollector(StatefulProcessor):
    """Gathers each recording's samples and returns its features once its first ``length`` complete ones are certain.

    New samples are appended to a list in the state store, so a batch writes
    only what it brings.  The list is read when it holds enough samples, and
    cleared when the features are returned.
    """

    def __init__(self, length: int):
        self.length = length

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.chunks = handle.getListState("chunks", "samples binary")
        self.received = handle.getValueState("received", "n long")  # -1 once the features are returned

    def handleInputRows(self, key, rows, timerValues):
        n = self.received.get()[0] if self.received.exists() else 0
        if n < 0:
            return
        block = np.concatenate([b[["sample_no", *vibration.AXES]].to_numpy(dtype=float) for b in rows])
        self.chunks.appendValue((block.tobytes(),))
        n += len(block)
        features = self._features() if n >= self.length else None
        if features is not None:
            self.chunks.clear()
            yield pd.DataFrame({"recording_id": [key[0]], **{a: [features[:, i].tolist()] for i, a in enumerate(vibration.AXES)}})
        self.received.update((n if features is None else -1,))

    def _features(self) -> np.ndarray | None:
        block = np.concatenate([np.frombuffer(bytes(c[0]), dtype=np.float64).reshape(-1, 4) for c in self.chunks.get()])
        block = block[np.unique(block[:, 0], return_index=True)[1]]
        known = block[block[:, 0] == np.arange(len(block))]  # samples 0, 1, 2, ... without a gap
        complete = known[~np.isnan(known).any(axis=1)][:self.length]
        return vibration.scaled_real_spectrum(complete[:, 1:]) if len(complete) == self.length else None

    def close(self) -> None:
        pass


def health_stream(spark: SparkSession, stream: DataFrame, model_path: str) -> DataFrame:
    """Scores recordings from a stream of vibration samples once they can be scored exactly.

    A recording is ready when its samples numbered 0..m have all arrived and
    include at least ``L`` complete ones: later arrivals cannot change its first
    ``L`` complete samples, so the score equals the batch score whatever the
    arrival order.  Queries over it must start inside ``state_on_disk``.
    """
    ship_package(spark)
    spec, params, meta = nn.load_network(spark, model_path)
    weights, spec_json = spark.sparkContext.broadcast(params), spec.to_json()
    rows = stream.select("recording_id", "sample_no",
                         *[F.coalesce(F.col(c), F.lit(float("nan"))).alias(c) for c in vibration.AXES])
    ready = rows.groupBy("recording_id").transformWithStateInPandas(
        RecordingCollector(int(meta.get("length", vibration.LENGTH))), FEATURE_SCHEMA, "Append", "None")

    def score(batches):
        for pdf in batches:
            if len(pdf):
                axes = [np.stack(pdf[a]) for a in vibration.AXES]
                probs, _, _ = nn.forward(nn.NetworkSpec.from_json(spec_json), weights.value, np.concatenate(axes))
                scores = probs[:, 0].reshape(len(axes), -1).mean(axis=0)
                yield pd.DataFrame({"recording_id": pdf["recording_id"], "score": scores, "predicted": (scores >= 0.5).astype(int)})

    return ready.mapInPandas(score, SCORE_SCHEMA)


def _score_twice(spark: SparkSession, stream_fn, name: str) -> DataFrame:
    from kestrel.session import work_dir
    out, checkpoint = work_dir(spark, f"{name}_out"), work_dir(spark, f"{name}_checkpoint")
    # A second run on the same checkpoint finds nothing new: restarts neither repeat nor lose rows.
    for _ in range(2):
        run_available(stream_fn(), out, checkpoint)
    return spark.read.parquet(out)


def digit_stream_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digit images scored as they arrive on a stream with the saved softmax model."""
    if model_path is None:
        model_path, _, _ = digits.save_softmax(spark, data_dir)
    return _score_twice(spark, lambda: digit_stream(spark, table_stream(spark, data_dir, "digit_images"), model_path),
                        "digit_stream")


def vibration_health_stream_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Vibration recordings scored from a stream of samples with the saved health model."""
    if model_path is None:
        model_path, _ = vibration.train_health_model(spark, data_dir)
    return _score_twice(
        spark, lambda: health_stream(spark, table_stream(spark, data_dir, "vibration_samples"), model_path),
        "health_stream")
