"""Signal processing on long sample tables ``(series keys..., index, values...)``.

Spectra are computed per series in one grouped pass: Spark shuffles samples by
series and each group runs an O(N log N) FFT over its own samples.  A series
must therefore fit in one task's memory; recordings of a few thousand to a
few million samples do.  Transforms across axes need no grouping at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dft(df: DataFrame, keys: list[str], order_by: str, value: str) -> DataFrame:
    """Unnormalised DFT of each series: ``a_k = sum s_n cos(2 pi k n / N)``, ``b_k`` with sine.

    ``b`` is minus the imaginary part of the usual transform.  Null values are
    left out before the series is formed.  Returns ``(keys..., k, a, b)``.
    """
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType([*[T.StructField(f.name, f.dataType) for f in key_fields],
                           T.StructField("k", T.IntegerType()),
                           T.StructField("a", T.DoubleType()),
                           T.StructField("b", T.DoubleType())])

    def transform(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_by)
        s = pdf[value].to_numpy(dtype=float)
        spec = np.fft.fft(s)
        out = {k: np.repeat(pdf[k].iloc[0], len(s)) for k in keys}
        out.update(k=np.arange(len(s), dtype=np.int32), a=spec.real + 0.0, b=-spec.imag + 0.0)
        return pd.DataFrame(out)

    rows = df.where(F.col(value).isNotNull()).select(*keys, order_by, value)
    return rows.groupBy(*keys).applyInPandas(transform, schema)


def multi_axis_spectrum(df: DataFrame, key: str, order_by: str, axes: list[str],
                        extra: dict[str, str] | None = None) -> DataFrame:
    """Cosine and sine coefficients of several axes of each series in one grouped pass.

    Samples with a null axis are dropped first, so all axes share one length
    ``N``.  Returns ``(key, k, <axis>a, <axis>b..., extra...)`` where ``extra``
    maps output names to per-series constant columns (such as a label).
    """
    extra = extra or {}
    key_type = df.schema[key].dataType
    fields = [T.StructField(key, key_type), T.StructField("k", T.IntegerType())]
    for ax in axes:
        fields += [T.StructField(f"{ax}a", T.DoubleType()), T.StructField(f"{ax}b", T.DoubleType())]
    fields += [T.StructField(name, df.schema[src].dataType) for name, src in extra.items()]
    schema = T.StructType(fields)

    def transform(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_by)
        n = len(pdf)
        out = {key: np.repeat(pdf[key].iloc[0], n), "k": np.arange(n, dtype=np.int32)}
        for ax in axes:
            spec = np.fft.fft(pdf[ax].to_numpy(dtype=float))
            out[f"{ax}a"], out[f"{ax}b"] = spec.real + 0.0, -spec.imag + 0.0
        for name, src in extra.items():
            out[name] = pd.Series([pdf[src].iloc[0]] * n, dtype=pdf[src].dtype)
        return pd.DataFrame(out)

    complete = F.lit(True)
    for ax in axes:
        complete = complete & F.col(ax).isNotNull()
    rows = df.where(complete).select(key, order_by, *axes, *set(extra.values()))
    return rows.groupBy(key).applyInPandas(transform, schema)


def fft_across_axes(df: DataFrame, axes: list[str], prefix: str = "a") -> DataFrame:
    """Real part of the DFT taken across the axes of each sample (not over time).

    For three axes this is ``x + y + z`` and ``x - (y + z) / 2`` twice; it is
    plain column arithmetic, so it stays in generated code.
    """
    n = len(axes)
    cols = []
    for k in range(n):
        expr = F.lit(0.0)
        for j, ax in enumerate(axes):
            c = float(np.cos(2 * np.pi * k * j / n))
            c = round(c) if abs(c - round(c)) < 1e-12 else c
            expr = expr + F.col(ax) * F.lit(c)
        cols.append(expr.alias(f"{prefix}{k}"))
    return df.select("*", *cols)


def scaled_real_spectrum(pdf_values: np.ndarray) -> np.ndarray:
    """Real FFT part of each column of an ``L x axes`` block, min-max scaled per column to [0, 1].

    A constant column scales to zeros.
    """
    real = np.fft.fft(pdf_values, axis=0).real
    lo, hi = real.min(axis=0), real.max(axis=0)
    span = hi - lo
    with np.errstate(invalid="ignore", divide="ignore"):
        scaled = np.where(span > 0, (real - lo) / np.where(span > 0, span, 1.0), 0.0)
    return scaled
