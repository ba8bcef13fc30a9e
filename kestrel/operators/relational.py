"""Small relational helpers that several jobs share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import ordered_index
from kestrel.session import checkpoint_root


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every listed column is non-null (NaN is a value and is kept)."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols], F.lit(True))
    return df.where(cond)


def zip_by_position(frames: list[DataFrame], order_by: list[list[str]], names: list[str]) -> DataFrame:
    """Pair the i-th rows of several tables, each in its own order.

    Every table is numbered with ``ordered_index`` and the numbers are joined,
    so no table is collected or moved to one partition.  ``names`` gives the
    value column taken from each table; the result is ``(position, names...)``.
    """
    indexed = [ordered_index(df, order, index_col="position").select("position", F.col(name))
               for df, order, name in zip(frames, order_by, names)]
    return reduce(lambda a, b: a.join(b, "position"), indexed)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    """SQL ``UNION``: stack by name and keep each distinct row once."""
    return union_all(frames).distinct()


def shift_time(ts: Column | str, millis: int) -> Column:
    """Epoch milliseconds moved by a duration."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts + F.lit(millis)


#: Links that a task of ``connected_components`` handles at least, so that few links don't leave many small files.
LINKS_PER_TASK = 20_000


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, src: str, dst: str) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Alternating large-star and small-star steps: each step hangs a node's
    larger (then smaller) neighbours below the smallest one it knows, until
    the edges form stars.  A chain of n nodes needs about log(n) rounds.  The
    edges are checkpointed in every round, so their source runs once.
    ``edges`` may be directed; both directions count, and edges with a null
    end are ignored.  Returns ``(node, component)``.
    """
    checkpoint_root(nodes.sparkSession)

    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(F.col("_u").alias("_n")).agg(F.min("_v").alias("_m"))

    def both_ways(pairs: DataFrame, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
        ends = [F.struct(F.col(u).alias("_u"), F.col(v).alias("_v")) for u, v in (first, second)]
        return pairs.select(F.explode(F.array(*ends)).alias("_e")).select("_e.*")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("_u", "_v"))).first())

    links = (edges.select(F.greatest(src, dst).alias("_u"), F.least(src, dst).alias("_v"))
             .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("_u") != F.col("_v")))
             .distinct().checkpoint())
    before, after = None, state(links)
    while before != after:
        tasks = after[0] // LINKS_PER_TASK + 1
        links = links.coalesce(tasks)
        nearest = least(both_ways(links, ("_u", "_v"), ("_v", "_u")))
        large = links.join(nearest, F.col("_v") == F.col("_n")).select("_u", F.least("_v", "_m").alias("_v")).coalesce(tasks)
        small = large.join(least(large), F.col("_u") == F.col("_n")).coalesce(tasks)
        links = both_ways(small, ("_v", "_m"), ("_u", "_m")).where("_u != _v").distinct().checkpoint()
        before, after = after, state(links)
    labels = nodes.select(F.col(node).alias("_n")).distinct().join(links, F.col("_n") == F.col("_u"), "left")
    return labels.select(F.col("_n").alias(node), F.coalesce("_v", "_n").alias("component"))
