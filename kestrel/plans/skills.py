"""Which skills employers ask for together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import drop_stop_words, word_tokens
from kestrel.plans.postings import postings
from kestrel.session import checkpoint_root


def job_skills(df: DataFrame) -> DataFrame:
    """``(job_id, skills)``: the distinct skill words of all postings of each job that has any, in order."""
    words = df.select("job_id", F.explode(drop_stop_words(word_tokens("preferred_skills", min_len=2))).alias("word")).distinct()
    return words.groupBy("job_id").agg(F.array_sort(F.collect_list("word")).alias("skills"))


def word_sets(jobs: DataFrame, n: int, least: int) -> DataFrame:
    """``(items, freq)``: every set of words that at least ``least`` of the ``n`` jobs have, and how many have it.

    The words of a job are in order, so a set is a sequence of words that others may
    interrupt.  Sequences grow from their first word, over short lists of the words
    after it.  FPGrowth finds the same sets, but spends most of its time on Spark
    measuring the size of its trees while they grow.
    """
    # Half a job below the bound, so that rounding can't drop a set that just meets it.
    grown = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(n, 1)), maxPatternLength=2**31 - 1)
    found = grown.findFrequentSequentialPatterns(jobs.select(F.transform("skills", lambda word: F.array(word)).alias("sequence")))
    return found.select(F.flatten("sequence").alias("items"), "freq").where(F.col("freq") >= least)


def skill_rules(spark: SparkSession, data_dir: str, least_count: int = 10, least_share: float = 0.02,
                least_confidence: float = 0.5) -> DataFrame:
    """Rules saying that jobs wanting certain skills mostly want another one too.

    A rule needs ``least_count`` jobs and ``least_share`` of all jobs with skills.
    """
    checkpoint_root(spark)
    jobs = job_skills(postings(spark, data_dir)).checkpoint()
    n = jobs.count()
    least = max(least_count, math.ceil(round(least_share * n, 6)))
    sets = word_sets(jobs, n, least).checkpoint()
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("implied"), F.col("freq").alias("_implied"))
    rules = (sets.where(F.size("items") > 1).select("items", F.col("freq").alias("count"), F.explode("items").alias("implied"))
             .withColumn("words", F.array_remove("items", F.col("implied"))))
    rated = (rules.join(sets.select(F.col("items").alias("words"), F.col("freq").alias("_words")), "words").join(single, "implied")
             .withColumn("confidence", F.col("count") / F.col("_words")).where(F.col("confidence") >= least_confidence))
    return rated.select(F.array_join("words", " ").alias("words"), "implied", "count", "confidence",
                        (F.col("confidence") / (F.col("_implied") / F.lit(n))).alias("lift"))
