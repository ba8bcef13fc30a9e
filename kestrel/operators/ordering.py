"""Order-dependent operators that never funnel a whole table into one task.

``ordered_index`` numbers rows in a total order.  Rows are range-partitioned
on the order keys (so one hot key is spread over many partitions by its
later sort columns), sorted within each partition, and checkpointed so that
partition contents stay fixed even if an executor is lost.  Each partition's
row count then gives its starting offset: the count table has one row per
partition, so it is small by construction; the running sums are taken on the
driver and the offsets are broadcast back.

``forward_window`` builds on it where a key has more rows than one task should
hold: its rows are cut into buckets of consecutive index values, each bucket
borrows the first ``following`` rows of the next one, and the frame is evaluated
per bucket.  The result equals one frame over the whole ordered sequence.  Other
keys need no numbers and are shuffled only once, for their frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root


def ordered_index(df: DataFrame, order_by: list[str], by: list[str] | tuple = (),
                  index_col: str = "row_index", num_partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ``order_by`` order.

    With ``by`` the numbering restarts at 0 for every key.  ``order_by`` must
    be a total order (break ties with a unique column), or the numbering of
    tied rows is arbitrary.  The number of ranges defaults to the shuffle
    setting.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(by) + list(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ranged = ranged.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = sorted((r["_part"], r["_n"]) for r in
                    ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    rows, total = [], 0
    for part, n_rows in counts:
        rows.append((part, total))
        total += n_rows
    offsets = spark.createDataFrame(rows, "_part int, _offset long")
    indexed = (ranged.join(F.broadcast(offsets), "_part")
               .withColumn(index_col, F.col("_offset") + F.col("_local")))
    if by:
        starts = indexed.groupBy(*by).agg(F.min(index_col).alias("_start"))
        indexed = (indexed.join(starts, [indexed[k].eqNullSafe(starts[k]) for k in by])
                   .select(indexed["*"], starts["_start"])
                   .withColumn(index_col, F.col(index_col) - F.col("_start"))
                   .drop("_start"))
    return indexed.drop("_part", "_mono", "_local", "_offset")


def running_total(df: DataFrame, amount: str, order_by: list[str], by: list[str], into: str) -> DataFrame:
    """Add ``into``: the sum of ``amount`` over each row and those before it in its key.

    Rows are summed within ranges, and each range starts from the total of the
    ranges before it, so a key with many rows is spread over many tasks.
    ``order_by`` must be a total order within a key.
    """
    checkpoint_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *by, *order_by).withColumn("_part", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*by, "_part").agg(F.sum(amount).alias("_sum"))
              .select(*by, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*by, "_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn(into, F.sum(amount).over(within)).join(starts, [*by, "_part"])
            .withColumn(into, F.col(into) + F.col("_start")).drop("_part", "_start"))


def _split_long_keys(df: DataFrame, by: list[str] | tuple, most: int) -> tuple[DataFrame, DataFrame]:
    """Rows of keys with up to ``most`` rows, and rows of the longer keys.

    At most one key for every ``most`` rows is longer, so a list of them fits into every task.
    The rows are checkpointed, as they are read once to count them and once for each part.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    long_keys = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most).select(*by)
    found = long_keys.collect()
    if not found:
        return df, df.limit(0)
    listed = F.broadcast(df.sparkSession.createDataFrame(found, long_keys.schema))
    same = [df[k].eqNullSafe(listed[k]) for k in by]
    return df.join(listed, same, "left_anti"), df.join(listed, same, "left_semi")


def forward_window(df: DataFrame, aggregates: dict[str, tuple[str, str]], order_by: list[str],
                   following: int = 10, by: list[str] | tuple = (),
                   bucket_rows: int = 1 << 20) -> DataFrame:
    """Aggregate each row with the next ``following`` rows of its key.

    ``aggregates`` maps an output name to ``(function, column)`` with function
    ``"min"`` or ``"max"``.  Frames shrink at the end of a key, and only the
    order counts: gaps in the order values do not change frames.  Returns
    the input columns plus one column per aggregate.
    """
    if bucket_rows < following:
        raise ValueError("bucket_rows must be at least `following`")
    funcs = {"min": F.min, "max": F.max}

    def framed(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(0, following)
        return rows.select("*", *[funcs[f](c).over(w).alias(name) for name, (f, c) in aggregates.items()])

    short, long = _split_long_keys(df, by, bucket_rows) if by else (df.limit(0), df)
    # Numbers run on from key to key; the rows of one key follow each other all the same.
    idx = ordered_index(long, [*by, *order_by], index_col="_idx")
    bucket = F.floor(F.col("_idx") / F.lit(bucket_rows)).cast("long")
    value_cols = sorted({c for _, c in aggregates.values()})
    own = idx.withColumn("_bucket", bucket).withColumn("_copy", F.lit(False))
    borrowed = (idx.where((F.col("_idx") % bucket_rows < following) & (F.col("_idx") >= bucket_rows))
                .select(*by, "_idx", *value_cols)
                .withColumn("_bucket", bucket - 1)
                .withColumn("_copy", F.lit(True)))
    both = own.unionByName(borrowed, allowMissingColumns=True)
    cut = framed(both, [*by, "_bucket"], ["_idx"]).where(~F.col("_copy")).drop("_bucket", "_copy", "_idx")
    return framed(short, by, order_by).unionByName(cut)
