"""Choosing documents whose word sequences resemble those of a target text collection.

Runs of one to three words are hashed into buckets.  A bucket gains weight when
the target uses it more than the corpus does, and documents are drawn by their
summed gains plus seeded noise (the Gumbel trick), which is sampling without
replacement in proportion to importance.

Buckets are CRC-32 values.  The words that the corpus uses most are counted
first and sent to every task with their CRC states, together with the states of
all pairs of the commonest ones.  Any other word or run takes its CRC directly,
so the totals are exact whatever the size of that vocabulary.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.arrow import text_chunks, with_text_column
from kestrel.llm.contamination import WORD_BYTES
from kestrel.operators.ordering import ordered_index
from kestrel.session import checkpoint_root, ship_package

BUCKETS = 10_000
#: Frequent words sent to every task, and how many of them also have all their pairs prepared.
HEAD_WORDS, PAIR_WORDS = 50_000, 1_000
#: Words of up to this many bytes enter the vocabulary and the table of CRC shifts.
SHORT_BYTES = 63
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000

WEIGHT = T.StructType([T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")])


def _words(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


@cache
def _shift_table() -> np.ndarray:
    """What each byte of a CRC becomes when 0, 1, 2, ... zero bytes follow."""
    table = np.zeros((4, SHORT_BYTES + 2, 256), np.uint32)
    for n in range(SHORT_BYTES + 2):
        zeros = bytes(n)
        for part in range(4):
            table[part, n] = [crc32(zeros, value << 8 * part) ^ crc32(zeros) for value in range(256)]
    return table


def _shift(crc: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The share of ``crc`` in the CRC of a text that goes on for ``n`` more bytes."""
    table, short = _shift_table(), np.minimum(n, SHORT_BYTES + 1)
    out = (table[0, short, crc & 255] ^ table[1, short, crc >> 8 & 255]
           ^ table[2, short, crc >> 16 & 255] ^ table[3, short, crc >> 24])
    for i in np.flatnonzero(n > SHORT_BYTES + 1):
        zeros = bytes(int(n[i]))
        out[i] = crc32(zeros, int(crc[i])) ^ crc32(zeros)
    return out


@dataclass
class Vocabulary:
    """CRC states of frequent words, most frequent first, and of the pairs of the first ones."""

    index: dict[bytes, int]
    crc: np.ndarray
    length: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Vocabulary:
        crc = np.array([crc32(w) for w in words], np.uint32)
        length = np.array([len(w) for w in words], np.int64)
        size = min(len(words), PAIR_WORDS)
        a, b = (x.ravel() for x in np.indices((size, size)))
        pairs = _continued(crc[a], crc[b], length[b]).reshape(size, size)
        return cls({w: i for i, w in enumerate(words)}, crc, length, pairs)

    def features(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """CRCs of every word, of every two words and of every three words in a row."""
        known = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        if len(self.crc):
            crc, length = self.crc[known], self.length[known]
        else:
            crc, length = np.zeros(len(words), np.uint32), np.zeros(len(words), np.int64)
        for i in np.flatnonzero(known < 0):
            crc[i], length[i] = crc32(words[i]), len(words[i])
        a, b = known[:-1], known[1:]
        frequent = (a >= 0) & (b >= 0) & (a < len(self.pairs)) & (b < len(self.pairs))
        two = np.empty(len(a), np.uint32)
        two[frequent] = self.pairs[a[frequent], b[frequent]]
        rest = np.flatnonzero(~frequent)
        two[rest] = _continued(crc[rest], crc[rest + 1], length[rest + 1])
        return crc, two, _continued(two[:-1], crc[2:], length[2:])


def _continued(before: np.ndarray, crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of texts with CRC ``before``, each followed by a space and a word of the given CRC and length."""
    space = np.full(len(crc), crc32(b" "), np.uint32)
    return _shift(before, length + 1) ^ _shift(space, length) ^ crc


def _features(vocabulary: Vocabulary, texts: list[str], buckets: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Number of words of each text; buckets of all runs of 1, 2 and 3 words, and where in the word list they start."""
    lists = [_words(t) for t in texts]
    sizes = np.array([len(ws) for ws in lists], np.int64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())  # words from here to the text's end
    found = vocabulary.features(list(chain.from_iterable(lists)))
    starts = [np.flatnonzero(left[:len(crc)] > n) for n, crc in enumerate(found)]
    return sizes, [crc[at] % buckets for crc, at in zip(found, starts)], starts


def _tasks(df: DataFrame, text: str, run, schema: str) -> DataFrame:
    """One pass over the texts; ``run`` turns a task's lists of texts into Arrow batches."""
    ship_package(df.sparkSession)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                yield [t or "" for t in part.column("text").to_pylist()]

    return df.select(F.col(text).alias("text")).mapInArrow(lambda batches: run(lists(batches)), schema)


def frequent_words(docs: DataFrame, text: str = "text", size: int = HEAD_WORDS) -> list[bytes]:
    """Words that make up at least one in ``size`` of all words, so ``size`` of them at most; the commonest first.

    Words of more than ``SHORT_BYTES`` bytes are left out.
    """
    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])

    def run(lists: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for texts in lists:
            for t in texts:
                counts.update(_words(t))
            if len(counts) > COUNTED_WORDS:
                yield batch(counts)
                counts = Counter()
        yield batch(counts)

    checkpoint_root(docs.sparkSession)
    counted = _tasks(docs, text, run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = counted.where((F.col("n") * size >= total) & (F.length("word") <= SHORT_BYTES)).collect()
    return [bytes(r["word"]) for r in sorted(found, key=lambda r: (-r["n"], r["word"]))]


def bucket_totals(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of one to three words fall into each bucket, over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(lists: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for texts in lists:
            for found in _features(shared.value, texts, buckets)[1]:
                totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for r in _tasks(docs, text, run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r["bucket"]] = r["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(corpus)
    return np.array([math.floor(1000 * math.log(float(t + 1) * s_all / (float(s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_importance(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text",
                    into: str = "importance", buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with a struct ``into``: words, features (runs of 1 to 3 words) and the summed gains of their buckets.

    Bucket totals cover all documents and all target texts.  A null or empty
    text has no features and weight 0.  A column called ``into`` is replaced.
    """
    vocabulary = Vocabulary.of(frequent_words(docs, text))
    gains = bucket_gains(bucket_totals(docs, vocabulary, text, buckets), bucket_totals(target, vocabulary, target_text, buckets))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, gains))

    def make():
        vocabulary, gains = shared.value

        def weigh(texts: list[str]) -> pa.Array:
            sizes, found, starts = _features(vocabulary, texts, buckets)
            at_word = np.zeros(sizes.sum() + 1, np.int64)
            for buckets_here, at in zip(found, starts):
                at_word[at + 1] += gains[buckets_here]
            ends, summed = np.cumsum(sizes), np.cumsum(at_word)
            features = sizes + np.maximum(sizes - 1, 0) + np.maximum(sizes - 2, 0)
            return pa.StructArray.from_arrays([pa.array(a) for a in (sizes, features, summed[ends] - summed[ends - sizes])],
                                              names=WEIGHT.names)
        return weigh

    return with_text_column(docs, text, into, WEIGHT, make)


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, by likeness to ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for
    every document: the weight plus seeded noise is its score, and the highest
    scores are drawn and ranked from 1; others have a null rank.  Ties go to
    the smaller id.  A null id is seeded like an empty one and comes first in
    ties.  Repeated rows are separate documents.  Ranks come from a range
    partitioning by score, so no task sorts the whole table.
    """
    checkpoint_root(docs.sparkSession)
    weighed = with_importance(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), target, "text", target_text)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weighed.select("doc_id", "importance.*", F.floor(-1000 * F.log(-F.log(uniform))).alias("noise")).select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"),
        (F.col("n_words") < min_words).alias("too_short"), (-F.col("weight") - F.col("noise")).alias("order")).checkpoint()
    drawn = scored.where(~F.col("too_short")).count() * percent // 100
    placed = ordered_index(scored, ["too_short", "order", "doc_id", "n_features"], index_col="place")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth of the documents drawn by it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return resample(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
