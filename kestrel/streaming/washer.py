"""Hourly figures of washing machines, kept up to date from the stream of their readings.

Readings arrive late and more than once.  The ids of all readings seen are kept
in the query's state, so a repeated delivery never counts, however late it is.
Figures are kept for each machine and hour, and only those that change are
written, as a new version of their row in a merged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import work_dir
from kestrel.sources.merged import MergedTable, newest
from kestrel.sources.tables import WASHER_MEASURES
from kestrel.streaming.scoring import table_stream
from kestrel.streaming.state import state_on_disk

HOUR_MS = 3_600_000
#: Batches after which the table is written as a whole, so that reading it stays fast.
BATCHES_BETWEEN_COPIES = 100

HOURS = T.StructType([
    T.StructField("machine_id", T.LongType()), T.StructField("hour_start", T.LongType()),
    *[T.StructField(f"{figure}_{m}", T.LongType() if figure == "n" else T.DoubleType())
      for m in WASHER_MEASURES for figure in ("n", "min", "mean", "max")]])


def hourly_figures(readings: DataFrame) -> DataFrame:
    """Per machine and UTC hour, count, minimum, mean and maximum of every measure over distinct readings.

    Works on tables and streams.  Readings without a machine are left out.
    """
    distinct = (readings.where(F.col("machine_id").isNotNull())
                .select("reading_id", "machine_id", (F.col("ts") - F.pmod("ts", F.lit(HOUR_MS))).alias("hour_start"), *WASHER_MEASURES)
                .dropDuplicates(["reading_id"]))
    figures = {"n": F.count, "min": F.min, "mean": F.avg, "max": F.max}
    return distinct.groupBy("machine_id", "hour_start").agg(
        *[f(m).alias(f"{name}_{m}") for m in WASHER_MEASURES for name, f in figures.items()])


def hours_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, HOURS, newest("machine_id", "hour_start"))


def update_hours(stream: DataFrame, table: MergedTable, checkpoint: str) -> None:
    """Bring ``table`` up to date with all readings that the stream holds now, and stop.

    A batch that is run again after a stop adds the same rows under the same version.
    """
    def write(changed: DataFrame, batch: int) -> None:
        table.add(changed, version=batch)
        if batch % BATCHES_BETWEEN_COPIES == BATCHES_BETWEEN_COPIES - 1:
            table.write_whole()

    with state_on_disk(table.spark):
        query = (hourly_figures(stream).writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def by_measure(hours: DataFrame) -> DataFrame:
    """One row for each machine, hour and measure that has a value."""
    each = [F.struct(F.lit(m).alias("measure"), *[F.col(f"{figure}_{m}").alias(figure) for figure in ("n", "min", "mean", "max")])
            for m in WASHER_MEASURES]
    return (hours.select("machine_id", "hour_start", F.explode(F.array(*each)).alias("_m"))
            .select("machine_id", "hour_start", "_m.*").where("n > 0"))


def hourly_stream(spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Hourly figures of every machine and measure, after reading all readings as a stream.

    With ``target`` and ``checkpoint`` of an earlier run, only readings that
    have arrived since are processed.
    """
    table = hours_table(spark, target or work_dir(spark, "washer_hours"))
    update_hours(table_stream(spark, data_dir, "washer_readings"), table, checkpoint or work_dir(spark, "washer_hours_checkpoint"))
    return by_measure(table.read())
