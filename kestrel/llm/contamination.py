"""Finding benchmark questions and answers inside training documents.

One Aho-Corasick automaton holds every window of benchmark words.  Each
document is normalised and scanned once; matches are mapped back to places in
the original text.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.arrow import with_text_column
from kestrel.session import checkpoint_root

#: Consecutive benchmark words that count as a leak when a document repeats them.
WINDOW = 13
#: Benchmark text whose automaton a worker holds at once; larger benchmarks are scanned in blocks.
BLOCK_CHARS = 4_000_000

#: Letters in lower case, digits and everything beyond ASCII make words; the rest separates them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SCAN = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])
SCAN_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


def build_automaton(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> ahocorasick.Automaton | None:
    """All windows of the items' words, each with its length in words and the items that hold it."""
    holders: dict[bytes, tuple[int, set]] = {}
    for item_id, text in items:
        words = _words(text or "")
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            holders.setdefault(b" ".join(part), (len(part), set()))[1].add(item_id)
    if not holders:
        return None
    automaton = ahocorasick.Automaton()
    for key, value in holders.items():
        automaton.add_word(f" {key.decode('latin-1')} ", value)
    automaton.make_automaton()
    return automaton


def scan_text(automaton: ahocorasick.Automaton | None, text: str) -> dict:
    """Word count, words inside matches, matching items, and the matches' spans in ``text``."""
    words = _words(text)
    found = []
    if automaton is not None and words:
        # One character a byte, so positions in the string are positions in the bytes.
        line = f" {b' '.join(words).decode('latin-1')} "
        found = list(automaton.iter(line))
    if not found:
        return {"n_words": len(words), "n_hit": 0, "item_ids": [], "spans": []}
    ends = np.cumsum([len(w) + 1 for w in words])
    hit, items = np.zeros(len(words), bool), set()
    for at, (length, holders) in found:
        last = int(np.searchsorted(ends, at))
        hit[last - length + 1:last + 1] = True
        items |= holders
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    places = [m.span() for m in WORD.finditer(text)]
    return {"n_words": len(words), "n_hit": int(hit.sum()), "item_ids": sorted(i for i in items if i is not None),
            "spans": [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]}


def scan_for_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", into: str = "leak", window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct ``into``: words, words hit, items found and matched spans.

    A window is ``window`` consecutive words of an item, or all of a shorter
    item.  Words are compared in lower case without punctuation.  ``spans``
    are code-point ranges of the original text.  A null or empty text has no
    words and no hits; items without words match nothing; an item with a null
    id marks words but isn't listed.  Items are held in blocks of bounded size:
    with several blocks the documents are scanned once for each and the
    results are merged.
    """
    sized = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("item"))
    chars = sized.agg(F.sum(F.length("item"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    out = docs
    for k in range(blocks):
        mine = sized if blocks == 1 else sized.where(F.pmod(F.xxhash64("id", "item"), F.lit(blocks)) == k)
        items = [tuple(r) for r in mine.collect()]

        def make(items=items):
            automaton = build_automaton(items, window)
            return lambda texts: pa.array([scan_text(automaton, t) for t in texts], SCAN_ARROW)

        part = into if k == 0 else f"{into}_next_block"
        out = with_text_column(out, text, part, SCAN, make)
        if k:
            out = out.withColumn(into, _merged(into, part, text)).drop(part)
        if blocks > 1:
            checkpoint_root(docs.sparkSession)
            out = out.checkpoint()
    return out


def _merged(a: str, b: str, text: str) -> F.Column:
    """Two blocks' results for the same document as one."""
    spans = F.array_sort(F.concat(F.col(a)["spans"], F.col(b)["spans"]))
    joined = F.aggregate(spans, F.slice(spans, 1, 0), lambda acc, s: F.when(
        (F.size(acc) > 0) & (s["start"] <= F.try_element_at(acc, F.lit(-1))["end"]),
        F.concat(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))), F.array(F.struct(
            F.try_element_at(acc, F.lit(-1))["start"].alias("start"),
            F.greatest(F.try_element_at(acc, F.lit(-1))["end"], s["end"]).alias("end")))),
    ).otherwise(F.concat(acc, F.array(s))))
    words = F.aggregate(joined, F.lit(0).cast("long"), lambda n, s: n + F.regexp_count(
        F.substring(F.col(text), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")),
        F.lit(WORD.pattern)))
    return F.struct(F.col(a)["n_words"].alias("n_words"), words.alias("n_hit"),
                    F.array_sort(F.array_union(F.col(a)["item_ids"], F.col(b)["item_ids"])).alias("item_ids"),
                    joined.alias("spans"))


def is_contaminated(leak: str = "leak") -> F.Column:
    """A twentieth or more of the document's words lie in benchmark windows."""
    return (F.col(leak)["n_hit"] > 0) & (F.col(leak)["n_hit"] * 20 >= F.col(leak)["n_words"])


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, how much of it repeats benchmark items, and which ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = scan_for_benchmark(docs, benchmark)
    return found.select("doc_id", "leak.n_words", "leak.n_hit", F.size("leak.item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leak.item_ids", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
