"""Distributed matrices as cell tables ``(i, j, v)`` with absent cells equal to zero.

Sparse operations are joins and grouped sums on cells.  Dense products use
tiles: each partition multiplies its own block of rows with NumPy and the
partial products are summed per output row, so no cell-level join explodes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cells_from_arrays(df: DataFrame, row: str, values: str, keep: list[str] | tuple = ()) -> DataFrame:
    """One cell per non-zero array element: ``(i, j, v, keep...)`` with ``j`` the 0-based position."""
    return (df.select(F.col(row).alias("i"), *keep, F.posexplode(values).alias("j", "v"))
            .where(F.col("v") != 0)
            .select("i", F.col("j").cast("int"), F.col("v").cast("double"), *keep))


def transpose(m: DataFrame) -> DataFrame:
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sparse product: join on the inner index, sum per output cell, drop zeros."""
    left = a.select("i", F.col("j").alias("_k"), F.col("v").alias("_a"))
    right = b.select(F.col("i").alias("_k"), "j", F.col("v").alias("_b"))
    return (left.join(right, "_k").groupBy("i", "j").agg(F.sum(F.col("_a") * F.col("_b")).alias("v"))
            .where(F.col("v") != 0))


def hadamard(a: DataFrame, b: DataFrame) -> DataFrame:
    """Element-wise product; only cells present in both can be non-zero."""
    return (a.join(b.select("i", "j", F.col("v").alias("_b")), ["i", "j"])
            .select("i", "j", (F.col("v") * F.col("_b")).alias("v")))


def cell_sum(m: DataFrame) -> DataFrame:
    return m.agg(F.sum("v").alias("total"))


def cbind(a: DataFrame, b: DataFrame, a_cols: int) -> DataFrame:
    """Columns of ``b`` appended after the ``a_cols`` columns of ``a``."""
    return a.unionByName(b.select("i", (F.col("j") + a_cols).alias("j"), "v"))


def gram(df: DataFrame, features: str, dim: int, scale: float = 1.0) -> DataFrame:
    """``X'X`` of the row vectors in ``features`` (each of length ``dim``), as non-zero cells ``(j1, j2, v)``.

    Every partition forms its own ``dim x dim`` partial product from a dense
    block of its rows; partials are summed per output row in a grouped
    aggregation, so the shuffle carries ``dim^2`` numbers per partition
    whatever the number of rows.
    """
    def partial(batches):
        acc = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack([np.asarray(v, dtype=float) for v in pdf[features]]) * scale
            g = x.T @ x
            acc = g if acc is None else acc + g
        if acc is not None:
            yield pd.DataFrame({"j1": np.arange(dim, dtype=np.int32), "row": [r.tobytes() for r in acc]})

    parts = df.select(features).mapInPandas(partial, "j1 int, row binary")

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(b, dtype=np.float64) for b in pdf["row"])
        nz = np.nonzero(total)[0]
        return pd.DataFrame({"j1": np.full(len(nz), int(pdf["j1"].iloc[0]), dtype=np.int32),
                             "j2": nz.astype(np.int32), "v": total[nz]})

    schema = T.StructType([T.StructField("j1", T.IntegerType()), T.StructField("j2", T.IntegerType()),
                           T.StructField("v", T.DoubleType())])
    return parts.groupBy("j1").applyInPandas(combine, schema)


def row_sums(m: DataFrame) -> DataFrame:
    return m.groupBy("i").agg(F.sum("v").alias("v"))


def weighted_product_sum(u: DataFrame, s: DataFrame, w: DataFrame) -> DataFrame:
    """``sum(U' (W o (U S)))`` without forming the second product.

    The sum of all cells of ``U' M`` equals the dot product of ``U``'s row
    sums with ``M``'s row sums, so only ``M = W o (U S)`` is multiplied out.
    """
    m = hadamard(w, multiply(u, s))
    ru = row_sums(u).withColumnRenamed("v", "_u")
    rm = row_sums(m).withColumnRenamed("v", "_m")
    return ru.join(rm, "i").agg(F.sum(F.col("_u") * F.col("_m")).alias("total"))


def matrix_map(m: DataFrame, fn, shape: tuple[int, int] | None = None) -> DataFrame:
    """Apply ``fn`` (a function of the value column) to every cell.

    When ``fn(0)`` is not 0 the absent cells matter, so ``shape`` must be
    given and the zero cells are filled in first.
    """
    if shape is not None:
        spark = m.sparkSession
        grid = spark.range(shape[0] * shape[1]).select((F.col("id") / shape[1]).cast("long").alias("i"),
                                                        (F.col("id") % shape[1]).cast("long").alias("j"))
        m = grid.join(m, ["i", "j"], "left").select("i", "j", F.coalesce("v", F.lit(0.0)).alias("v"))
    return m.select("i", "j", fn(F.col("v")).alias("v"))


def to_matrix(df: DataFrame, index: str, cols: list[str]) -> DataFrame:
    """Numeric columns of a table as cells; ``index`` is the row number, column order gives ``j``."""
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    return cells_from_arrays(df.select(index, arr.alias("_a")), index, "_a")


def from_matrix(m: DataFrame, cols: int, prefix: str = "c") -> DataFrame:
    """Cells back to one row per ``i`` with columns ``<prefix>0..``; absent cells are 0."""
    wide = m.groupBy("i").pivot("j", list(range(cols))).agg(F.first("v"))
    return wide.select("i", *[F.coalesce(F.col(str(j)), F.lit(0.0)).alias(f"{prefix}{j}") for j in range(cols)])
