"""File sinks and sources: JSON lines, CSV exports, format copies and array files."""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_json(df: DataFrame, path: str, files: int | None = None, compression: str | None = None) -> None:
    """Write JSON lines to a new folder.

    ``files`` fixes the number of part files (``1`` gives a single file, as
    consumers of a one-file export expect); ``None`` keeps the natural
    partitioning so large tables are written in parallel.
    """
    out = df.coalesce(files) if files else df
    writer = out.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """CSV with a header; fields with commas, quotes or line breaks quoted, quotes doubled.

    Null is written as nothing and the empty string as ``""``, so both
    survive a round trip; surrounding spaces are kept.
    """
    out = df.coalesce(files) if files else df
    (out.write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


#: How exports are read: every field as text, with quoted line breaks and empty strings kept.
CSV_READING = {"header": True, "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "", "multiLine": True,
               "inferSchema": False, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read a CSV export with a header; every column is a string unless ``schema`` is given.

    ``multi_line`` keeps quoted line breaks inside one record.  An empty
    unquoted field reads as null and a quoted empty field (``""``) as the
    empty string.
    """
    reader = spark.read.options(**{**CSV_READING, "multiLine": multi_line})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def copy_dataset(spark: SparkSession, src: str, dst: str, src_format: str, dst_format: str = "parquet",
                 read_options: dict | None = None) -> DataFrame:
    """Copy a dataset between locations and formats; returns the copy as read back."""
    reader = spark.read.format(src_format)
    for k, v in (read_options or {}).items():
        reader = reader.option(k, v)
    reader.load(src).write.mode("errorifexists").format(dst_format).save(dst)
    return spark.read.format(dst_format).load(dst)


ARRAY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("recording_id", T.LongType()),
    T.StructField("sample_no", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def read_signal_files(spark: SparkSession, folder: str, glob: str = "*.npy") -> DataFrame:
    """Ingest a folder of ``<recording_id>.npy`` arrays of shape N x 3 (x, y, z).

    Files are read by Spark's binary-file source, so they are spread over
    tasks; each task parses its files with NumPy (pickled objects refused).
    NaN becomes null.  A file that is not a valid array yields one row with
    ``error`` set and no samples; use ``signal_file_errors`` to report them.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .load(folder).select("path", "content"))

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.rsplit("/", 1)[-1]
                stem = name[:-4] if name.endswith(".npy") else name
                try:
                    rec = int(stem)
                    arr = np.load(io.BytesIO(bytes(content)), allow_pickle=False)
                    if arr.ndim != 2 or arr.shape[1] != 3:
                        raise ValueError(f"shape {arr.shape} is not N x 3")
                    arr = arr.astype(float)
                    n = arr.shape[0]
                    out = pd.DataFrame({
                        "path": path, "recording_id": np.full(n, rec, dtype=np.int64),
                        "sample_no": np.arange(n, dtype=np.int32),
                        "x": arr[:, 0], "y": arr[:, 1], "z": arr[:, 2], "error": None})
                    for c in ("x", "y", "z"):
                        out[c] = out[c].where(~np.isnan(out[c]), None)
                    yield out
                except Exception as exc:
                    yield pd.DataFrame({"path": [path], "recording_id": [None], "sample_no": [None],
                                        "x": [None], "y": [None], "z": [None],
                                        "error": [f"{type(exc).__name__}: {exc}"]})

    return files.mapInPandas(parse, ARRAY_FILE_SCHEMA)


def signal_samples(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).select("recording_id", "sample_no", "x", "y", "z")


def signal_file_errors(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("path", "error")
