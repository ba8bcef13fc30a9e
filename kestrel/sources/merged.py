"""Tables kept up to date by key on plain file storage.

Rows are only ever added, in numbered versions, and reading reduces all rows of
a key to one.  From time to time the reduced table is written as a whole, and
later reads start from there.  If the reduction ignores repeated rows and the
order of rows, then so does the table: a writer that stops half-way and starts
again adds some rows twice, which changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.files import path_exists


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return [s.getPath().getName() for s in found if s.isDirectory()]


@dataclass
class MergedTable:
    """A table under ``path`` with the columns of ``schema``, one row for each key.

    ``merge`` turns rows with those columns and ``version`` into one row for each
    key, again with all of them.  One writer adds at a time; readers may read
    meanwhile.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]

    def versions(self) -> list[int]:
        return sorted(int(name.split("=")[1]) for name in _folders(self.spark, f"{self.path}/added") if name.startswith("version="))

    def add(self, rows: DataFrame, version: int | None = None) -> None:
        """Add rows, by default as a version after all others."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        rows.select(self.schema.names).write.mode("append").parquet(f"{self.path}/added/version={version}")

    def _whole(self) -> tuple[int, str | None]:
        """Last version in the newest complete copy of the table, and its folder."""
        copies = [(int(name.split("-")[0]), f"{self.path}/whole/{name}") for name in _folders(self.spark, f"{self.path}/whole")]
        return max((c for c in copies if path_exists(self.spark, f"{c[1]}/_SUCCESS")), default=(-1, None))

    def _versioned(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])

    def rows(self) -> DataFrame:
        """The table with ``version``, the number under which each row was last added."""
        last, folder = self._whole()
        schema, later = self._versioned(), [v for v in self.versions() if v > last]
        found = self.spark.read.schema(schema).parquet(folder) if folder else self.spark.createDataFrame([], schema)
        if later:
            added = self.spark.read.schema(schema).option("basePath", f"{self.path}/added").parquet(
                *[f"{self.path}/added/version={v}" for v in later])
            found = found.unionByName(added) if folder else added
        return self.merge(found)

    def read(self) -> DataFrame:
        return self.rows().select(self.schema.names)

    def write_whole(self) -> DataFrame:
        """Write the table as one copy that later reads start from, and return it."""
        last = max(self.versions(), default=-1)
        folder = f"{self.path}/whole/{last}-{uuid.uuid4().hex[:12]}"
        self.rows().select(self._versioned().names).write.parquet(folder)
        return self.spark.read.schema(self._versioned()).parquet(folder).select(self.schema.names)


def newest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps each key's row from the latest version."""
    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*keys, "version")]
        return (rows.groupBy(*keys).agg(F.max(F.struct("version", *others)).alias("_row"))
                .select(*keys, *[F.col("_row")[c].alias(c) for c in (*others, "version")]))
    return merge
