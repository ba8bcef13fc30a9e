"""Feature-vector helpers on array columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import setting


def one_hot(col: Column | str, num_classes: int) -> Column:
    """Integer class as a full-width 0/1 array; null or out-of-range classes give all zeros."""
    col = F.col(col) if isinstance(col, str) else col
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                       lambda i: F.when(i == col, F.lit(1.0)).otherwise(F.lit(0.0)))


def vector_components(col: Column | str, names: list[str]) -> list[Column]:
    """The first ``len(names)`` elements of an array column as named columns (use
    ``vector_to_array`` first for an ML vector)."""
    col = F.col(col) if isinstance(col, str) else col
    return [col[i].alias(n) for i, n in enumerate(names)]


def split_features_label(col: Column | str, dim: int) -> tuple[Column, Column]:
    """A label-suffixed array cut into its first ``dim`` features and the label after them."""
    col = F.col(col) if isinstance(col, str) else col
    return F.slice(col, 1, dim), F.element_at(col, dim + 1)


def argmax(col: Column | str) -> Column:
    """0-based index of the first largest element."""
    col = F.col(col) if isinstance(col, str) else col
    return (F.array_position(col, F.array_max(col)) - 1).cast("int")


def min_max_scale(df: DataFrame, cols: list[str], by: list[str] | tuple = ()):
    """Scale each column to [0, 1] with its minimum and maximum (per ``by`` group).

    A constant column scales to 0.  Returns ``(scaled, bounds)``; keep the
    bounds table to scale new rows the same way.  Bounds are one row per
    group, joined back by the group key.
    """
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    bounds = df.groupBy(*by).agg(*aggs)
    if by:
        joined = df.join(bounds, list(by))
    else:
        row = bounds.first()
        joined = df.select("*", *[F.lit(row[name]).cast("double").alias(name) for name in bounds.columns])
    for c in cols:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        joined = joined.withColumn(c, F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0)))
    return joined.drop(*[f"_{s}_{c}" for c in cols for s in ("lo", "hi")]), bounds


def principal_components(df: DataFrame, cols: list[str], k: int = 3) -> np.ndarray:
    """Top-``k`` unit eigenvectors of the covariance of ``cols``, as a ``len(cols) x k`` array.

    One aggregate of pairwise sample covariances (merged stably across
    partitions) gives the matrix, so only a ``len(cols)``-square matrix
    reaches the driver.  Each component is signed so that its element of
    largest magnitude is positive.
    """
    cols = list(cols)
    d = len(cols)
    pairs = [F.covar_samp(F.col(a), F.col(b)).alias(f"c{i}_{j}")
             for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    # A covariance keeps four numbers.  Spark compiles no plan with more than 100 columns unless told to.
    with setting(df.sparkSession, "spark.sql.codegen.maxFields", str(100 + 4 * len(pairs))):
        row = df.agg(F.count(F.lit(1)).alias("n"), *pairs).first()
    if row["n"] < 2:
        raise ValueError("principal components need at least two rows")
    cov = np.empty((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    comps = vecs[:, np.argsort(vals)[::-1][:k]]
    for c in range(comps.shape[1]):
        j = int(np.argmax(np.abs(comps[:, c])))
        if comps[j, c] < 0:
            comps[:, c] = -comps[:, c]
    return comps


def pca_project(df: DataFrame, cols: list[str], k: int = 3, prefix: str = "pc") -> DataFrame:
    """Add ``<prefix>1..k``: dot products of the raw (uncentred) feature vector with the top components."""
    comps = principal_components(df, cols, k)
    out = []
    for c in range(comps.shape[1]):
        expr = F.lit(0.0)
        for i, name in enumerate(cols):
            expr = expr + F.col(name) * F.lit(float(comps[i, c]))
        out.append(expr.alias(f"{prefix}{c + 1}"))
    return df.select("*", *out)
