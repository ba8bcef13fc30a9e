"""Washing-machine sensor jobs.

The readings table mixes three sensor groups, so every measure is nullable,
and the source delivers about 1% of readings twice.  Every job first keeps
one row per ``reading_id`` (copies are identical, so any copy will do), then
works per machine or over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import hash_fraction
from kestrel.operators.features import pca_project
from kestrel.operators.ordering import forward_window, ordered_index
from kestrel.operators.stats import (approx_quartiles, box_stats, equal_width_histogram,
                                     moment_profile, pair_correlations, unpivot_measures)
from kestrel.session import work_dir
from kestrel.sources.tables import WASHER_MEASURES, read_table

# Sensor order of the window features and of their principal-component input.
WINDOW_MEASURES = ("temperature", "voltage", "flowrate", "frequency", "hardness", "speed")
WINDOW_FEATURES = tuple(f"{f}_{m}" for m in WINDOW_MEASURES for f in ("min", "max"))


def readings(spark: SparkSession, data_dir: str, with_machine: bool = False) -> DataFrame:
    """Distinct readings: repeated deliveries of a reading_id are kept once.

    Copies are identical rows, so ``with_machine`` drops readings without a
    machine before deduplication, where the filter reaches the Parquet scan.
    """
    df = read_table(spark, data_dir, "washer_readings")
    if with_machine:
        df = df.where(F.col("machine_id").isNotNull())
    return df.dropDuplicates(["reading_id"])


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of every measure per machine; readings without a machine are left out."""
    df = readings(spark, data_dir, with_machine=True)
    return moment_profile(df, WASHER_MEASURES, by=["machine_id"])


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of every measure over the whole table."""
    return moment_profile(readings(spark, data_dir), WASHER_MEASURES)


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last measurement time and reading count per machine (null machine included)."""
    return (readings(spark, data_dir).groupBy("machine_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def time_slice(spark: SparkSession, data_dir: str, start: int = 1706745600000,
               end: int | None = None) -> DataFrame:
    """Readings with ``start < ts <= end`` ordered by time.

    The range filter is applied to the raw scan so it reaches the Parquet
    reader; deduplication then runs on the slice only.
    """
    end = start + 3_600_000 if end is None else end
    df = read_table(spark, data_dir, "washer_readings")
    sliced = df.where((F.col("ts") > F.lit(start)) & (F.col("ts") <= F.lit(end)))
    return sliced.dropDuplicates(["reading_id"]).orderBy("ts", "reading_id")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_correlations(readings(spark, data_dir), WASHER_MEASURES)


def _measure_values(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return unpivot_measures(readings(spark, data_dir), WASHER_MEASURES, keep=keep)


def histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return equal_width_histogram(_measure_values(spark, data_dir), bins=bins)


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(_measure_values(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str, rank_error: float = 0.01) -> DataFrame:
    return approx_quartiles(_measure_values(spark, data_dir), rank_error=rank_error)


def iqr_outliers(spark: SparkSession, data_dir: str, whisker: float = 1.5) -> DataFrame:
    """Readings whose value lies strictly outside the box-plot fences of its measure.

    The fences are one row for each measure column of the table, so they go to every task.
    """
    values = _measure_values(spark, data_dir, keep=("reading_id", "machine_id", "ts"))
    fences = box_stats(values.select("measure", "value"), whisker=whisker).select(
        "measure", "lower_fence", "upper_fence")
    return (values.join(F.broadcast(fences), "measure")
            .where((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")))
            .select("reading_id", "measure", "machine_id", "ts", "value", "lower_fence", "upper_fence"))


def run_chart_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the temperature readings by a seeded hash of the id, in time order."""
    df = read_table(spark, data_dir, "washer_readings").where(F.col("temperature").isNotNull())
    kept = df.where(hash_fraction("reading_id", seed) < F.lit(fraction))
    return (kept.select("reading_id", "ts", "temperature").dropDuplicates(["reading_id"])
            .orderBy("ts", "reading_id"))


def scatter_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the complete temperature, hardness and flow-rate triples."""
    cols = ["temperature", "hardness", "flowrate"]
    df = read_table(spark, data_dir, "washer_readings")
    complete = df.where(F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull() & F.col(cols[2]).isNotNull())
    kept = complete.where(hash_fraction("reading_id", seed) < F.lit(fraction))
    return kept.select("reading_id", *cols).dropDuplicates(["reading_id"])


def global_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every distinct reading in (ts, reading_id) order, without a single-task sort."""
    df = readings(spark, data_dir).select("reading_id", "ts")
    return ordered_index(df, ["ts", "reading_id"]).select("reading_id", "ts", "row_index")


def _window_aggregates() -> dict:
    return {f"{f}_{m}": (f, m) for m in WINDOW_MEASURES for f in ("min", "max")}


def _all_features_present():
    cond = F.lit(True)
    for c in WINDOW_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def window_frames(spark: SparkSession, data_dir: str, following: int = 10,
                  per_machine: bool = True, bucket_rows: int = 1 << 20) -> DataFrame:
    """Every reading with the min and max of each measure over itself and the next ``following``."""
    df = readings(spark, data_dir, with_machine=per_machine).select(
        "reading_id", "machine_id", "ts", *WINDOW_MEASURES)
    by = ["machine_id"] if per_machine else []
    return forward_window(df, _window_aggregates(), ["ts", "reading_id"], following=following,
                          by=by, bucket_rows=bucket_rows)


def window_features(spark: SparkSession, data_dir: str, following: int = 10) -> DataFrame:
    """Per-machine forward window features; readings whose window missed a sensor are dropped."""
    frames = window_frames(spark, data_dir, following)
    return frames.where(_all_features_present()).select("reading_id", "machine_id", "ts", *WINDOW_FEATURES)


def window_features_global(spark: SparkSession, data_dir: str, following: int = 10) -> DataFrame:
    """The same features over the whole table as one time-ordered sequence, machines ignored."""
    frames = window_frames(spark, data_dir, following, per_machine=False)
    return frames.where(_all_features_present()).select("reading_id", "ts", *WINDOW_FEATURES)


def window_loss(spark: SparkSession, data_dir: str, following: int = 10) -> DataFrame:
    """Per machine, how many readings the window job keeps and drops."""
    frames = window_frames(spark, data_dir, following)
    return (frames.groupBy("machine_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(_all_features_present()).alias("n_kept"))
            .withColumn("n_dropped", F.col("n_rows") - F.col("n_kept")))


def window_pca(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Complete window feature rows projected on their top three principal components."""
    feats = window_features(spark, data_dir).checkpoint(eager=True)
    projected = pca_project(feats, list(WINDOW_FEATURES), k)
    return projected.select("reading_id", "machine_id", "ts", *[f"pc{c + 1}" for c in range(k)])


def ingest(spark: SparkSession, data_dir: str, target: str | None = None,
           batches: list[DataFrame] | None = None) -> DataFrame:
    """Validate raw readings, quarantine bad rows and merge new readings into a clean table.

    Checks, in order: a machine is named (``no_machine``), some measure is
    present (``no_measure``), and arrival is not before measurement
    (``received_before_ts``).  Repeated deliveries are kept once in both
    outputs.  The clean table is written under ``target`` (a fresh folder
    under the checkpoint folder by default); later batches only add
    reading ids the table does not hold yet, so reruns leave it unchanged.
    Returns the clean table as read back.
    """
    target = target or work_dir(spark, "washer_clean")
    raw = read_table(spark, data_dir, "washer_readings")
    sources = [raw] + list(batches or [])
    for batch in sources:
        merge_readings(spark, batch, target)
    return spark.read.parquet(f"{target}/clean")


def _with_reason(df: DataFrame) -> DataFrame:
    any_measure = F.lit(False)
    for m in WASHER_MEASURES:
        any_measure = any_measure | F.col(m).isNotNull()
    received_ms = F.unix_micros(F.col("received_at")) / F.lit(1000)
    reason = (F.when(F.col("machine_id").isNull(), F.lit("no_machine"))
              .when(~any_measure, F.lit("no_measure"))
              .when(received_ms < F.col("ts"), F.lit("received_before_ts")))
    return df.withColumn("reason", reason)


def merge_readings(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge one batch into ``target``/clean and ``target``/quarantine by reading_id."""
    from kestrel.sources.files import path_exists
    from kestrel.sources.tables import SCHEMAS
    cols = [f.name for f in SCHEMAS["washer_readings"].fields]
    checked = _with_reason(batch.select(*cols)).dropDuplicates(["reading_id"])
    for part, cond in (("clean", F.col("reason").isNull()), ("quarantine", F.col("reason").isNotNull())):
        rows = checked.where(cond)
        rows = rows.drop("reason") if part == "clean" else rows
        path = f"{target}/{part}"
        if path_exists(spark, path):
            rows = rows.join(spark.read.parquet(path).select("reading_id"), "reading_id", "left_anti")
        rows.write.mode("append").parquet(path)


def late_arrivals(spark: SparkSession, data_dir: str, late_ms: int = 3_600_000) -> DataFrame:
    """Per machine (null machine as its own row), distinct readings and those arriving late.

    A reading is late when it arrives more than ``late_ms`` after it was
    measured; ``late_share`` is late readings over all readings of the
    machine.  Monitors the uplink of each machine.
    """
    delay = F.unix_micros(F.col("received_at")) / F.lit(1000) - F.col("ts")
    return (readings(spark, data_dir).groupBy("machine_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(delay > F.lit(late_ms)).alias("n_late"),
                 F.max(delay).alias("max_delay_ms"))
            .withColumn("late_share", F.col("n_late") / F.col("n")))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine (null machine as its own row), distinct readings by normalised status.

    A status is compared trimmed and lower-cased: ``ok`` and ``warn`` are
    counted as such, null as missing, and anything else is an error whose
    code is its first word (the diagnostic trace after it is ignored).
    ``n_error_codes`` counts the machine's distinct error codes.
    """
    norm = F.lower(F.trim(F.col("status")))
    is_error = norm.isNotNull() & ~norm.isin("ok", "warn")
    code = F.when(is_error, F.split(F.trim(F.col("status")), r"\s+", 2)[0])
    return (readings(spark, data_dir).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(norm == "ok").alias("n_ok"),
        F.count_if(norm == "warn").alias("n_warn"),
        F.count_if(is_error).alias("n_error"),
        F.count_if(norm.isNull()).alias("n_missing"),
        F.count_distinct(code).alias("n_error_codes")))


def weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, measure and week (Monday start, UTC): count, mean and population deviation.

    Weeks are computed from the epoch milliseconds with integer arithmetic,
    so the result does not depend on the session time zone.  Readings
    without a machine are left out.  Shows sensors drifting between visits.
    """
    days = F.floor(F.col("ts") / F.lit(86_400_000)).cast("long")
    week_start = F.date_from_unix_date((F.floor((days + 3) / 7) * 7 - 3).cast("int"))
    long = unpivot_measures(readings(spark, data_dir, with_machine=True).withColumn("week_start", week_start),
                            WASHER_MEASURES, keep=("machine_id", "week_start"))
    return long.groupBy("machine_id", "measure", "week_start").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"))
