"""The documents that best match each text of a query set, ranked by weighted common words.

Documents are reduced once to the counts of the words that queries use.  Each
task then keeps its documents and the queries in two trees, whose nodes hold the
largest value of every coordinate below them.  The product of two nodes bounds
every score between them, so a pair of nodes is left out as a whole if its bound
is below the weakest of the best scores that its queries have already.  Nothing
is approximated: scores are sums of whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.arrow import text_chunks
from kestrel.llm.contamination import WORD_BYTES
from kestrel.session import checkpoint_root, ship_package

#: Query text held in every task at once; a larger query set is searched in blocks.
BLOCK_CHARS = 4_000_000
#: Queries and documents in a leaf of their trees, and children of a node.
QUERY_LEAF, DOCUMENT_LEAF, CHILDREN = 8, 64, 8
#: Numbers in the largest table of a tree; it bounds how many queries or documents one tree holds.
CELLS = 1 << 23
#: Counted words of the documents that a task searches at once.
BLOCK_WORDS = 1 << 21
#: No word adds more than its weight times this to a score.
TOP_IMPACT = 1_000_000


def _words(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


class Tree:
    """Rows of a table in a hierarchy; ``levels[k][i]`` is the largest value of each column below node i of level k."""

    def __init__(self, leaves: np.ndarray):
        self.levels = [leaves]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), CHILDREN), axis=0))

    def children(self, level: int, node: int) -> range:
        return range(node * CHILDREN, min((node + 1) * CHILDREN, len(self.levels[level - 1])))


class Queries:
    """Queries that share a tree: their words, numbered from 0, and each query's weight for each word."""

    def __init__(self, numbers: list[int], texts: list[dict[int, int]]):
        order = sorted(range(len(texts)), key=lambda q: sorted(texts[q]))  # queries with the same common words together
        self.numbers = [numbers[q] for q in order]
        self.words = np.unique(np.fromiter(chain.from_iterable(texts), np.int64))
        peak = max((sum(t.values()) for t in texts), default=0) * TOP_IMPACT
        self.weights = np.zeros((len(texts), len(self.words)), float if peak < 1 << 53 else np.int64)
        for row, q in enumerate(order):
            self.weights[row, np.searchsorted(self.words, list(texts[q]))] = list(texts[q].values())
        self.tree = Tree(np.maximum.reduceat(self.weights, np.arange(0, len(texts), QUERY_LEAF), axis=0))


def query_trees(texts: list[dict[int, int]]) -> list[Queries]:
    """Trees of bounded size over queries given as word number and weight."""
    trees, numbers, words = [], [], set()
    for q in sorted((q for q, t in enumerate(texts) if t), key=lambda q: min(texts[q])):
        if numbers and (len(numbers) + 1) * len(words | texts[q].keys()) > CELLS:
            trees.append(Queries(numbers, [texts[n] for n in numbers]))
            numbers, words = [], set()
        numbers.append(q)
        words |= texts[q].keys()
    return [*trees, Queries(numbers, [texts[n] for n in numbers])] if numbers else trees


class Search:
    """Best documents of one task for the queries of one tree; documents come in blocks."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.weakest = np.zeros(len(queries.weights))  # k-th best score so far, over all blocks

    def block(self, starts: np.ndarray, words: np.ndarray, impacts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Documents that may be among the best, as query number, rows and scores.

        Document i has the words ``words[starts[i]:starts[i + 1]]``, ascending, with
        their impacts; equal scores go to the smaller i.
        """
        at = np.minimum(np.searchsorted(self.queries.words, words), len(self.queries.words) - 1)
        known = self.queries.words[at] == words
        row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[known]
        at, impacts = at[known], impacts[known].astype(self.queries.weights.dtype)
        if not len(row):
            return
        rows, first, sizes = np.unique(row, return_index=True, return_counts=True)
        order = np.lexsort((sizes, at[first]))  # documents with the same commonest word and alike in length together
        step = max(DOCUMENT_LEAF, CELLS // len(self.queries.words) * DOCUMENT_LEAF)
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0), np.zeros(0, np.int64))] * len(self.weakest)
        for lo in range(0, len(order), step):
            part = order[lo:lo + step]
            ends = np.cumsum(sizes[part])
            entries = np.arange(ends[-1]) + np.repeat(first[part] - ends + sizes[part], sizes[part])
            self.rows, self.starts = rows[part], np.append(0, ends)
            self.at, self.impacts = at[entries], impacts[entries]
            leaf = np.repeat(np.arange(len(part)) // DOCUMENT_LEAF, sizes[part])
            top = np.zeros((leaf[-1] + 1, len(self.queries.words)), self.impacts.dtype)
            np.maximum.at(top, (leaf, self.at), self.impacts)
            self.documents = Tree(top)
            roots = len(self.queries.tree.levels) - 1, len(self.documents.levels) - 1
            self._descend(roots[0], 0, roots[1], 0, np.inf)
        for q, (scores, found) in enumerate(self.best):
            if len(found):
                yield self.queries.numbers[q], found, scores

    def _descend(self, q_level: int, q: int, d_level: int, d: int, bound: float) -> None:
        span = QUERY_LEAF * CHILDREN ** q_level
        if bound <= 0 or bound < self.weakest[q * span:(q + 1) * span].min():
            return
        query_levels, document_levels = self.queries.tree.levels, self.documents.levels
        if d_level and d_level >= q_level:
            nodes = self.documents.children(d_level, d)
            bounds = document_levels[d_level - 1][nodes.start:nodes.stop] @ query_levels[q_level][q]
            for i in np.argsort(-bounds):
                self._descend(q_level, q, d_level - 1, nodes[i], bounds[i])
        elif q_level:
            nodes = self.queries.tree.children(q_level, q)
            bounds = query_levels[q_level - 1][nodes.start:nodes.stop] @ document_levels[d_level][d]
            for i, node in enumerate(nodes):
                self._descend(q_level - 1, node, d_level, d, bounds[i])
        else:
            self._score(q * QUERY_LEAF, d * DOCUMENT_LEAF)

    def _score(self, q: int, d: int) -> None:
        """Exact scores between the queries and the documents of two leaves."""
        starts = self.starts[d:d + DOCUMENT_LEAF + 1]
        entries = slice(starts[0], starts[-1])
        weights = self.queries.weights[q:q + QUERY_LEAF, self.at[entries]]
        scores = np.add.reduceat(weights * self.impacts[entries], starts[:-1] - starts[0], axis=1)
        for i in np.flatnonzero((scores.max(axis=1) > 0) & (scores.max(axis=1) >= self.weakest[q:q + QUERY_LEAF])):
            good = np.flatnonzero((scores[i] > 0) & (scores[i] >= self.weakest[q + i]))
            values, rows = self.best[q + i]
            values, rows = np.append(values, scores[i, good]), np.append(rows, self.rows[d + good])
            kept = np.lexsort((rows, -values))[:self.k]
            self.best[q + i] = values[kept], rows[kept]
            if len(kept) == self.k:
                self.weakest[q + i] = max(self.weakest[q + i], values[kept[-1]])


def word_counts(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n, words, counts)``: all words of each text, and how often it has those of ``vocabulary``.

    ``words`` holds their numbers in ascending order.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, width = shared.value.get, len(shared.value) + 1
        for batch in batches:
            for part in text_chunks(batch, "text"):
                lists = [_words(t or "") for t in part.column("text").to_pylist()]
                sizes = np.array([len(ws) for ws in lists], np.int64)
                found = np.fromiter(map(number, chain.from_iterable(lists), repeat(-1)), np.int64, sizes.sum())
                owner = np.repeat(np.arange(len(lists)), sizes)[found >= 0]
                pairs, counts = np.unique(owner * width + found[found >= 0], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(lists) + 1) * width), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(offsets, pa.array(pairs % width, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], names=["doc_id", "n", "words", "counts"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n long, words array<int>, counts array<int>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that none has many more than ``BLOCK_WORDS`` counted words, each in the order of its ids."""
    for batch in batches:
        piece = np.cumsum(batch.column("words").value_lengths().to_numpy(), dtype=np.int64) // BLOCK_WORDS
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(starts, starts[1:]):
            if lo < hi:
                yield batch.slice(lo, hi - lo).sort_by("doc_id")


def best_in_tasks(counted: DataFrame, trees: list[Queries], k: int) -> DataFrame:
    """Every document that may be among the ``k`` best of a query, as ``(query, doc_id, score)``.

    ``counted`` holds ``doc_id``, ``length``, ``words`` and ``counts``.  Each task
    returns little more than its own best documents.
    """
    shared = counted.sparkSession.sparkContext.broadcast(trees)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(queries, k) for queries in shared.value]
        for batch in _blocks(batches):
            words, counts = batch.column("words"), batch.column("counts").flatten().to_numpy().astype(np.int64)
            starts = np.append(0, np.cumsum(words.value_lengths().to_numpy(), dtype=np.int64))
            lengths = np.repeat(batch.column("length").to_numpy(), np.diff(starts))
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * lengths)
            for one in searches:
                for query, rows, scores in one.block(starts, words.flatten().to_numpy(), impacts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), query)), batch.column("doc_id").take(pa.array(rows)),
                         pa.array(scores.astype(np.int64))], names=["query", "doc_id", "score"])

    id_type = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(search, f"query long, doc_id {id_type}, score long")


def _ranked(found: DataFrame, k: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, texts: list[str | None], k: int, doc_id: str, text: str) -> DataFrame:
    """``(query, rank, doc_id, score)`` for the queries ``texts``, numbered from 0."""
    uses = [Counter(_words(t or "")) for t in texts]
    common: Counter = Counter()
    for use in uses:
        common.update(use)
    vocabulary = {word: i for i, (word, _) in enumerate(common.most_common())}
    counted = word_counts(docs, vocabulary, doc_id, text).checkpoint()
    n_docs, n_words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = counted.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weight = {r["word"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1))) for r in holders.collect()}
    weighted = [{vocabulary[w]: n * weight[vocabulary[w]] for w, n in use.items() if weight.get(vocabulary[w], 0) > 0}
                for use in uses]
    # Short documents gain and long ones lose: the length counts for 75 of 100 parts.
    length = F.expr(f"25L + (75L * n * {n_docs}L) div {max(n_words, 1)}L")
    found = best_in_tasks(counted.where(F.size("words") > 0).select("doc_id", length.alias("length"), "words", "counts"),
                          query_trees(weighted), k)
    # A query's candidates come from every task, so they are thinned out in parts first.
    parts = _ranked(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), k, "query", "part")
    return _ranked(parts, k, "query").select("query", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest positive scores for every query, ranked from 1.

    Returns ``query_id``, ``rank``, ``doc_id`` and ``score``.  A word scores by its
    rarity among all documents, its frequency in the document and the
    document's length; repeats in the query count again.  Equal scores go to
    the smaller id, null ids last.  Null and empty texts match nothing, and a
    query without known words has no rows.  Equal query rows are searched once;
    repeated documents are separate results.  Queries are held in blocks of
    bounded size, and the documents are read once for each block.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    wanted = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct()
    blocks = 1 + (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    results = []
    for b in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).collect()
        ids = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)],
                                    T.StructType([T.StructField("query", T.LongType()), T.StructField(query_id, wanted.schema["id"].dataType)]))
        found = _search_block(docs, [r["text"] for r in rows], k, doc_id, text)
        results.append(found.join(F.broadcast(ids), "query").select(query_id, "rank", F.col("doc_id").alias(doc_id), "score"))
    return reduce(DataFrame.unionByName, results)


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their common words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return best_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
