"""Saved networks that read texts, together with the vocabulary and classes they were trained on."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import network as nn
from kestrel.sources.files import path_exists


@dataclass
class TextModel:
    """A network, its vocabulary (``word``, ``index`` and more), its settings, and its class names if it has any."""

    spec: nn.NetworkSpec
    params: list[np.ndarray]
    vocabulary: DataFrame
    settings: dict
    classes: DataFrame | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        nn.save_network(spark, path, self.spec, self.params, self.settings)
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        if self.classes is not None:
            self.classes.write.parquet(f"{path}/classes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        spec, params, settings = nn.load_network(spark, path)
        classes = spark.read.parquet(f"{path}/classes") if path_exists(spark, f"{path}/classes") else None
        return cls(spec, params, spark.read.parquet(f"{path}/vocabulary"), settings, classes)

    def best_class(self, vectors: DataFrame, keys: list[str], index: str, label: str | None = None) -> DataFrame:
        """``(keys..., index, probability)`` of rows with sparse ``indices`` and ``values``; see ``predict_class``.

        ``index`` is the most probable class, the lowest of equal ones.  Works on streams too.
        """
        return nn.predict_class(vectors.sparkSession, vectors, self.spec, self.params, keys, index, sparse=True, label=label)
