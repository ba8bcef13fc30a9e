"""Descriptive statistics over wide sensor tables.

Every statistic is computed in one aggregate pass with partial (map-side)
aggregation, then turned into one row per measure.  Exact quantiles use a
sort-based rank instead of collecting values, so a measure with billions of
values is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import running_total


def _null_if_flat(stat: Column, c: Column) -> Column:
    """``stat`` unless the values are all equal (tested exactly, not by a rounded deviation)."""
    return F.when(F.min(c) < F.max(c), stat)


def moment_profile(df: DataFrame, measures: list[str] | tuple, by: list[str] | tuple = ()) -> DataFrame:
    """Count, min, mean, max, population deviation, skewness and kurtosis per measure.

    Skewness and kurtosis are the means of the cubed and fourth-power
    z-scores with the population deviation; kurtosis is not reduced by 3.
    A measure without values gets n = 0 and null statistics, and a constant
    one gets null skewness and kurtosis.  One aggregate computes all measures
    at once; the result is unpivoted to one row per (group, measure).
    """
    aggs = []
    for m in measures:
        c = F.col(m).cast("double")
        sd = F.stddev_pop(c)
        aggs.append(F.struct(
            F.lit(m).alias("measure"),
            F.count(c).alias("n"),
            F.min(c).alias("min"),
            F.avg(c).alias("mean"),
            F.max(c).alias("max"),
            sd.alias("stddev"),
            _null_if_flat(F.skewness(c), c).alias("skewness"),
            _null_if_flat(F.kurtosis(c) + F.lit(3.0), c).alias("kurtosis"),
        ).alias(f"_s_{m}"))
    wide = df.groupBy(*by).agg(*aggs)
    long = wide.select(*by, F.explode(F.array(*[F.col(f"_s_{m}") for m in measures])).alias("s"))
    return long.select(*by, "s.*")


def unpivot_measures(df: DataFrame, measures: list[str] | tuple, keep: list[str] | tuple = (),
                     drop_nulls: bool = True) -> DataFrame:
    """Long form ``(keep..., measure, value)`` of a wide table, nulls skipped by default."""
    long = df.unpivot(list(keep), list(measures), "measure", "value") if keep else \
        df.select(F.lit(0).alias("_k"), *measures).unpivot(["_k"], list(measures), "measure", "value").drop("_k")
    long = long.withColumn("value", F.col("value").cast("double"))
    return long.where(F.col("value").isNotNull()) if drop_nulls else long


def pair_correlations(df: DataFrame, measures: list[str] | tuple) -> DataFrame:
    """Population covariance and Pearson correlation of every ordered pair of measures.

    Each pair uses only rows where both values are present.  Covariance is
    null for no rows; correlation is null with fewer than 2 rows or a zero
    deviation.  One aggregate computes the upper triangle; the lower one is
    its mirror image.
    """
    ms = list(measures)
    aggs = []
    pairs = [(a, b) for i, a in enumerate(ms) for b in ms[i:]]
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        n = F.count(xa)
        cov = F.covar_pop(xa, xb)
        sa, sb = F.stddev_pop(xa), F.stddev_pop(xb)
        varies = (F.min(xa) < F.max(xa)) & (F.min(xb) < F.max(xb))
        corr = F.when((n >= 2) & varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / (sa * sb))))
        aggs.append(F.struct(n.alias("n"), F.when(n > 0, cov).alias("covariance"),
                             corr.alias("correlation")).alias(f"_p{k}"))
    wide = df.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_p{k}.*")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"_p{k}.*")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def equal_width_histogram(long: DataFrame, bins: int = 10, key: str = "measure",
                          value: str = "value") -> DataFrame:
    """Equal-width bin counts per key between its minimum and maximum.

    The last bin is closed; a constant key is widened by 0.5 on each side.
    Empty bins are included.  Bounds are one row per key and are joined back
    by key; the planner broadcasts them when their measured size is small
    and falls back to a shuffle join otherwise.
    """
    bounds = (long.groupBy(key).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
              .select(key,
                      F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                      F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi")))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = (long.join(bounds, key)
              .select(key, F.least(F.floor((F.col(value) - F.col("lo")) / F.col("w")),
                                   F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy(key, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(key, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(binned, [key, "bin"], "left")
            .select(key, "bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def box_stats(long: DataFrame, whisker: float = 1.5, key: str = "measure", value: str = "value") -> DataFrame:
    """Quartiles, fences, whiskers and outlier count per key, as a box plot draws them.

    Equal values are counted first, and everything else comes from the counts:
    a value that most rows share is one row from there on.
    """
    counted = long.groupBy(key, value).agg(F.count(F.lit(1)).alias("_count"))
    upto = running_total(counted, "_count", order_by=[value], by=[key], into="_upto").checkpoint()
    totals = upto.groupBy(key).agg(F.sum("_count").alias("n"))
    names, v = {"q1": 0.25, "median": 0.5, "q3": 0.75}, F.col(value)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, v))

    position = {name: F.lit(p) * (F.col("n") - 1) for name, p in names.items()}
    ends = (upto.join(totals, key).groupBy(key, "n").agg(
        *[at(F.floor(pos)).alias(f"_low_{name}") for name, pos in position.items()],
        *[at(F.ceil(pos)).alias(f"_high_{name}") for name, pos in position.items()]))
    q = ends.select(key, "n", *[
        (F.col(f"_low_{name}") + (pos - F.floor(pos)) * (F.col(f"_high_{name}") - F.col(f"_low_{name}"))).alias(name)
        for name, pos in position.items()])
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"lower_fence": F.col("q1") - whisker * iqr, "upper_fence": F.col("q3") + whisker * iqr})
    inside = (v >= F.col("lower_fence")) & (v <= F.col("upper_fence"))
    whiskers = (upto.join(q.select(key, "lower_fence", "upper_fence"), key).groupBy(key).agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("_count"))).alias("n_outliers")))
    return (q.join(whiskers, key)
            .select(key, "n", "q1", "median", "q3", "lower_fence", "upper_fence",
                    "lower_whisker", "upper_whisker", F.col("n_outliers").cast("long")))


def approx_quartiles(long: DataFrame, rank_error: float = 0.01, key: str = "measure",
                     value: str = "value") -> DataFrame:
    """Quartiles per key from a mergeable sketch; each is an observed value within ``rank_error``."""
    accuracy = max(int(round(1.0 / rank_error)) * 10, 100)
    qs = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (long.groupBy(key).agg(F.count(F.lit(1)).alias("n"), qs.alias("qs"))
            .select(key, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                    F.col("qs")[2].alias("q3")))
