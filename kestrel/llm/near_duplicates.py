"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact and works in three steps:

1. Documents with equal shingle sets collapse into one *set*.  Each set is
   indexed under its first shingles in one global order, long enough that two
   sets linked by the threshold share several of them.  Frequent shingles come
   last in that order, so they are seldom indexed.
2. Sets that share many indexed shingles with one leading set form a *cloud*
   with it.  A cloud goes to one *place*, where one task finds all its links;
   a large cloud is dealt over several places, and some of its sets visit all
   of them, which links most of the cloud.
3. What is left are sets of different places that aren't linked yet.  Linked
   sets of a place form groups, and a token-group matrix keeps the union of
   each group's indexed shingles; a set that meets enough of them is sent to
   that group.  There, the group's whole token union bounds the overlap that
   any member can reach, and only a group that can reach the threshold is
   opened and compared member by member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrow import text_chunks
from kestrel.llm.joins import broadcast_if_small
from kestrel.llm.shingles import set_id, shingle_sets
from kestrel.operators.relational import connected_components
from kestrel.session import checkpoint_root, ship_package

#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Indexed shingles that linked sets share at least: so many, and one more for so many shingles.
SHARED, SHARED_EACH = 3, 25
#: Smaller sets can't reach the similarity with any other set.
LEAST_SET = 4
#: Members of a group; shingles of groups that a task holds at once, and sets that it compares with them.
GROUP_SETS, SHELF_SHINGLES, SHELF_QUERIES = 64, 4_000_000, 5_000
#: Sets and shingles of a place; one set in so many visits all places of its cloud.
PLACE_SETS, PLACE_SHINGLES, VISITORS = 2_500, 4_000_000, 150
#: Frequent shingles that are moved to the end of the order: so many copies among so many shingles, and so many of them at most (4 MB).
FREQUENT, COUNTED, MAX_FREQUENT = 4, 4_000_000, 500_000


def index_length(n: int) -> int:
    """Shingles under which a set of ``n`` is indexed.

    Of two linked sets, at most ``n`` less the needed overlap come before the
    first common shingle; each further one guarantees another in common.
    """
    overlap = -(-PERCENT * n // 100)
    return n - overlap + min(overlap, SHARED + -(-n // SHARED_EACH))


def least_shared(n: str) -> Column:
    """Indexed shingles that a set of ``n`` has in common with every linked set; the other one may be a fifth smaller."""
    return F.least(F.ceil(F.col(n) * (PERCENT * PERCENT / 10_000)), SHARED + F.floor(F.col(n) * (PERCENT / 100) / SHARED_EACH))


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity."""
    small, large = min(len(a), len(b)), max(len(a), len(b))
    if 100 * small < PERCENT * large:
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= PERCENT * (small + large - shared)


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in text_chunks(batch, "text"):
        yield part, shingle_sets([x or "" for x in part.column("text").to_pylist()])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with its set, and a row for each shingle that is frequent among the sets of a stretch."""
    names = ["id", "node", "n", "token", "seen"]
    nodes, kept, held, kind = set(), [], 0, pa.null()

    def frequent() -> pa.RecordBatch:
        tokens, seen = np.unique(np.concatenate(kept), return_counts=True)
        tokens, seen = tokens[seen >= FREQUENT], seen[seen >= FREQUENT]
        blank = pa.nulls(len(tokens), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(tokens), kind), blank, blank, pa.array(tokens.view(np.int64)), pa.array(seen.astype(np.int64))], names)

    for batch in batches:
        kind = batch.column("id").type
        for part, sets in _sets(batch):
            ids = [set_id(s) if len(s) else None for s in sets]
            blank = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), blank, blank], names)
            new = [s for s, i in zip(sets, ids) if i not in nodes and not nodes.add(i)]
            kept += new
            held += sum(map(len, new))
            if held >= COUNTED:
                yield frequent()
                nodes, kept, held = set(), [], 0
    if kept:
        yield frequent()


def _index(frequent: np.ndarray):
    """Emits (token, node) for the first shingles of each set that this task meets for the first time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            for _, sets in _sets(batch):
                tokens, nodes = [np.zeros(0, np.uint64)], []
                for s in sets:
                    n, node = len(s), set_id(s)
                    if n < LEAST_SET or node in met:
                        continue
                    met.add(node)
                    if len(frequent):
                        late = frequent[np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)] == s
                        s = np.concatenate((s[~late], s[late]))
                    tokens.append(s[:index_length(n)])
                    nodes.append((node, len(tokens[-1])))
                owner = np.repeat(np.array([x for x, _ in nodes], np.int64), [k for _, k in nodes])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(tokens).view(np.int64)), pa.array(owner)], ["token", "node"])
    return run


def links_within(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Positions of linked sets, enough to connect all that links connect."""
    size = np.array([len(s) for s in sets])
    _, token, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # For each shingle in turn, the sets that hold it.
    held_by = np.repeat(np.arange(len(sets)), size)[np.argsort(token, kind="stable")]
    first, ends = np.cumsum(holders) - holders, np.cumsum(size)
    label, links = np.arange(len(sets)), []
    for i, (end, n) in enumerate(zip(ends.tolist(), size.tolist())):
        if len(links) == len(sets) - 1:
            break
        own = token[end - n:end]
        own = own[holders[own] > 1]
        many = holders[own]
        at = np.arange(int(many.sum())) + np.repeat(first[own] - np.cumsum(many) + many, many)
        shared = np.bincount(held_by[at], minlength=len(sets))
        similar = np.flatnonzero(100 * shared >= PERCENT * (n + size - shared))
        others, where = np.unique(label[similar], return_index=True)
        links += [(i, int(similar[w])) for other, w in zip(others, where) if other != label[i]]
        label[np.isin(label, others)] = label[i]
    return links


def _link_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads places one after another and yields the links within each."""
    at, nodes, held = None, [], []

    def found() -> pa.RecordBatch:
        links = links_within(held) if len(held) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([nodes[i] for i, _ in links], pa.int64()), pa.array([nodes[j] for _, j in links], pa.int64())], ["a", "b"])

    for batch in batches:
        for part, sets in _sets(batch):
            for place, node, s in zip(part.column("place").to_pylist(), part.column("node").to_pylist(), sets):
                if place != at:
                    yield found()
                    at, nodes, held = place, [], []
                nodes.append(node)
                held.append(s)
    yield found()


class Shelf:
    """The groups that a task holds, and which components it has linked so far."""

    def __init__(self):
        self.members: dict[int, list] = {}
        self.unions: dict[int, np.ndarray] = {}
        self.above: dict[int, int] = {}

    def component(self, x: int) -> int:
        while (up := self.above.get(x, x)) != x:
            self.above[x] = self.above.get(up, up)
            x = up
        return x

    def add(self, group: int, component: int, s: np.ndarray) -> None:
        self.members.setdefault(group, []).append((component, s))

    def find(self, group: int, component: int, s: np.ndarray) -> int | None:
        """The group's component if ``s`` links to a member and the two components aren't linked already."""
        members = self.members.get(group, [])
        if not members or self.component(component) == self.component(members[0][0]):
            return None
        if len(members) > 1:
            if group not in self.unions:
                self.unions[group] = np.unique(np.concatenate([other for _, other in members]))
            union = self.unions[group]
            # No member shares more with the set than the whole group does.
            shared = int((union[np.minimum(np.searchsorted(union, s), len(union) - 1)] == s).sum())
            if 100 * shared < PERCENT * len(s):
                return None
        if not any(linked(s, other) for _, other in members):
            return None
        self.above[self.component(component)] = self.component(members[0][0])
        return members[0][0]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads shelves one after another, members before queries, and yields the components that links connect."""
    at, shelf = None, Shelf()
    for batch in batches:
        links = []
        for part, sets in _sets(batch):
            columns = (part.column(c).to_pylist() for c in ("shelf", "salt", "role", "component", "groups"))
            for key, salt, role, component, groups, s in zip(*columns, sets):
                if (key, salt) != at:
                    at, shelf = (key, salt), Shelf()
                for group in groups:
                    if role == 0:
                        shelf.add(group, component, s)
                    elif (hit := shelf.find(group, component, s)) is not None:
                        links.append((component, hit))
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in links], pa.int64()), pa.array([x for _, x in links], pa.int64())], ["a", "b"])


def _links(members: DataFrame, queries: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of components that links between sets and members of the groups they are sent to connect.

    Both tables have ``(shelf, node, component, groups)``.  All groups of a
    shelf are held by one task, which gets each query once; a shelf with many
    queries is held by several tasks.
    """
    spread = queries.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / SHELF_QUERIES).cast("int").alias("tasks"))
    held = members.join(spread, "shelf").select(
        "shelf", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("salt"), F.lit(0).alias("role"), "node", "component", "groups")
    sent = queries.join(spread, "shelf").select(
        "shelf", F.pmod(F.xxhash64("node"), "tasks").cast("int").alias("salt"), F.lit(1).alias("role"), "node", "component", "groups")
    rows = held.unionByName(sent).join(texts, "node")
    return (rows.repartition("shelf", "salt").sortWithinPartitions("shelf", "salt", "role", "node")
            .select("shelf", "salt", "role", "component", "groups", "text").mapInArrow(_compare, "a long, b long").checkpoint())


def _open_rows(matrix: DataFrame) -> DataFrame:
    """Rows that can still lead to a new link.

    Their shingles meet in several components and places, and their sets have
    as many such shingles as two linked sets share.
    """
    ends = [f(c).alias(f"_{f.__name__}_{c}") for f in (F.min, F.max) for c in ("component", "place")]
    tokens = matrix.groupBy("token").agg(*ends).where("_min_component < _max_component and _min_place < _max_place").select("token")
    matrix = matrix.join(tokens, "token")
    nodes = matrix.groupBy("node").agg(F.count(F.lit(1)).alias("k"), F.min("n").alias("n")).where(F.col("k") >= least_shared("n"))
    return matrix.join(nodes.select("node"), "node").checkpoint()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Words are compared in lower case (A-Z); a shingle is five words.  Two
    documents link when their sets' Jaccard similarity is 0.8 or more;
    ``component_id`` is the smallest id that links lead to.  A text of fewer
    than five words is one shingle, so it links only to equal ones.  A null or
    empty text, or one of white space, has no shingles and stays alone.
    Repeated rows and ids stay rows of their own and take part by their texts;
    a null id is never the smallest unless its group has no other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    described = docs.mapInArrow(_describe, f"id {kind}, node long, n long, token long, seen long").checkpoint()
    rows = described.where(F.col("token").isNull()).select("id", "node", "n")
    frequent = (described.where(F.col("token").isNotNull()).groupBy("token").agg(F.sum("seen").alias("seen"))
                .orderBy(F.desc("seen"), "token").limit(MAX_FREQUENT).select("token").toPandas()["token"].to_numpy(np.int64))

    index = docs.select("text").mapInArrow(_index(np.sort(frequent.view(np.uint64))), "token long, node long")
    shared = (index.repartition("token")
              .select("token", "node", F.expr("min(node) over (partition by token)").alias("_first"),
                      F.expr("max(node) over (partition by token)").alias("_last"))
              .where("_first < _last").select("token", "node").distinct().checkpoint())
    sizes = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.min("n").alias("n")).checkpoint()
    enough = F.col("k") >= least_shared("n")
    able = shared.groupBy("node").agg(F.count(F.lit(1)).alias("k")).join(sizes, "node").where(enough).select("node", "id", "n").checkpoint()
    shared = shared.join(able.select("node", "n"), "node").checkpoint()
    ids = able.select(F.col("id").alias("_id")).distinct()
    texts = (docs.join(broadcast_if_small(ids), F.col("id").eqNullSafe(F.col("_id")), "left_semi").select("text")
             .mapInArrow(_with_node, "node long, text string").checkpoint())

    nodes = able.select("node")
    # Each shingle has two leaders, the first and the last set in one random order, so that related shingles mostly agree.
    order = F.struct(F.xxhash64("node"), "node")
    leaders = (shared.groupBy("token").agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
               .select("token", F.explode(F.array("_first.node", "_last.node")).alias("leader")))
    near = (shared.join(leaders, "token").where("node != leader").groupBy("node", "leader")
            .agg(F.count(F.lit(1)).alias("k"), F.min("n").alias("n")).where(2 * F.col("k") >= least_shared("n")))
    clouds = connected_components(nodes, near, "node", "node", "leader").withColumnRenamed("component", "cloud")
    spread = clouds.join(able, "node").groupBy("cloud").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / PLACE_SETS, F.sum("n") / PLACE_SHINGLES)).cast("int").alias("places"))
    dealt = clouds.join(spread, "cloud").withColumn("part", F.pmod(F.xxhash64("node"), "places").cast("int"))
    home = dealt.select("node", F.xxhash64("cloud", "part").alias("place")).checkpoint()
    visits = (dealt.where((F.col("places") > 1) & (F.pmod(F.xxhash64("node", F.lit("visitor")), F.lit(VISITORS) * F.col("places")) == 0))
              .select("node", "cloud", F.col("part").alias("_home"), F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("part"))
              .where("part != _home").select("node", F.xxhash64("cloud", "part").alias("place")))
    shared_places = home.groupBy("place").agg(F.count(F.lit(1)).alias("_sets")).where("_sets > 1").select("place")
    first = (home.unionByName(visits).join(shared_places, "place").join(texts, "node").repartition("place").sortWithinPartitions("place")
             .select("place", "node", "text").mapInArrow(_link_places, "a long, b long").checkpoint())
    labels = connected_components(nodes, first, "node", "a", "b").join(home, "node").checkpoint()

    parts = labels.groupBy("component", "place").agg(F.ceil(F.count(F.lit(1)) / GROUP_SETS).cast("long").alias("parts"))
    grouped = labels.join(parts, ["component", "place"]).select(
        "node", "component", "place", F.xxhash64("component", "place", F.pmod(F.xxhash64("node"), "parts")).alias("group")).checkpoint()
    matrix = _open_rows(_open_rows(shared.join(grouped, "node")))
    unions = matrix.select("token", F.col("component").alias("_other"), F.col("place").alias("_place"), "group").distinct()
    queries = (matrix.select("token", "node", "n", "component", "place").join(unions, "token").where("component < _other and place != _place")
               .groupBy("node", "component", "group", "_other").agg(F.count(F.lit(1)).alias("k"), F.min("n").alias("n")).where(enough)
               .select("node", "component", "group", "_other").checkpoint())
    # Groups that are asked by the same sets share a shelf, so that each set is sent there once.
    asked = (connected_components(labels.select(F.col("component").alias("_own")), queries, "_own", "component", "_other")
             .withColumnRenamed("component", "cloud").withColumnRenamed("_own", "component"))
    opened = grouped.join(queries.select("group").distinct(), "group").join(sizes.select("node", "n"), "node").join(asked, "component")
    loads = opened.groupBy("cloud").agg(F.ceil(F.sum("n") / SHELF_SHINGLES).cast("long").alias("shelves"))
    opened = opened.join(loads, "cloud").withColumn("shelf", F.xxhash64("cloud", F.pmod(F.xxhash64("group"), "shelves"))).checkpoint()
    sent = (queries.join(opened.select("group", "shelf").distinct(), "group").groupBy("shelf", "node", "component")
            .agg(F.collect_list("group").alias("groups")))
    second = _links(opened.select("shelf", "node", "component", F.array("group").alias("groups")), sent, texts)

    merged = (connected_components(second.select(F.explode(F.array("a", "b")).alias("_own")), second, "_own", "a", "b")
              .select(F.col("_own").alias("component"), F.col("component").alias("_merged")))
    final = (labels.join(merged, "component", "left")
             .select("node", F.coalesce("_merged", "component").alias("component")))
    placed = sizes.join(final, "node", "left")
    placed = placed.select("node", "id", F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    named = placed.join(smallest, "component").select("node", "component_id")
    return (rows.join(named, "node", "left")
            .select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def _with_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in _sets(batch):
            yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()), part.column("text")], ["node", "text"])


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
