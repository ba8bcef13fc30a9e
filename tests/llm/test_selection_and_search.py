"""Resampling, language identification and ranked search against plain Python versions of what they return."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from kestrel.llm import language_id, lexical_search, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents and target texts: copies, ties, null, empty, a word of 200 bytes and one long text."""
    rng = random.Random(3)
    known = ["".join(rng.choice("abÉßc9") for _ in range(rng.randint(1, 6))) for _ in range(120)]
    texts = [" ".join(rng.choices(known, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [*texts[:20], None, "", " .\n", "É" * 100 + " a b " + "x" * 64, "a-b_c.A" * 2_000]
    items = [*texts[30:36], "a a b", "", None, "unheard of", "É" * 100 + " a", texts[30]]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, "query", 7) for i, t in enumerate(texts)], "doc_id long, text string, score string, n int")
    bench = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id int, text string, rank int")
    docs.repartition(5).write.parquet(f"{folder}/documents.parquet")
    bench.write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def test_resampling_equals_plain_sums(spark, tables):
    folder, texts, items = tables

    def features(text):
        w = words(text)
        return [crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    corpus, target = Counter(b for t in texts for b in features(t)), Counter(b for t in items for b in features(t))
    s_all, t_all = sum(corpus.values()) + 10_000, sum(target.values()) + 10_000
    expected, long_enough = {}, []
    for i, text in enumerate(texts):
        found = features(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [i, len(found), weight, score, None]
        if len(words(text)) >= 20:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[:5 * len(long_enough) // 100], 1):
        expected[i][4] = rank
    got = resampling.documents_like_benchmark(spark, folder).collect()
    assert sorted(map(list, got)) == list(expected.values()) and any(r["rank"] for r in got)


def test_resampling_without_documents_or_target(spark, tables):
    folder, texts, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == len(texts)


def test_search_equals_scores_of_all_documents(spark, tables):
    folder, texts, items = tables
    counted = [Counter(words(t)) for t in texts]
    sizes = [sum(c.values()) for c in counted]
    n_docs, n_words = sum(n > 0 for n in sizes), sum(sizes)
    holders = Counter(w for c in counted for w in c)
    expected = []
    for item, text in enumerate(items):
        scores = []
        for i, (c, n) in enumerate(zip(counted, sizes)):
            m = 25 + 75 * n * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in words(text) if c[w])
            scores += [(-score, i)] if score > 0 else []
        expected += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    got = lexical_search.benchmark_search(spark, folder)
    assert sorted(map(tuple, got.select("item_id", "rank", "doc_id", "score").collect())) == expected


def test_search_in_blocks_and_small_trees(spark, tables, monkeypatch):
    """Bounds on query blocks, trees and leaves change no result."""
    folder, _, _ = tables
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    whole = sorted(map(tuple, lexical_search.best_documents(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 300)
    assert sorted(map(tuple, lexical_search.best_documents(docs, items).collect())) == whole
    rows = [{w: w + 1 for w in range(i % 7, i % 7 + 5)} for i in range(40)]
    monkeypatch.setattr(lexical_search, "CELLS", 64)
    trees = lexical_search.query_trees(rows)
    assert sorted(q for t in trees for q in t.numbers) == list(range(40)) and len(trees) > 3
    rng = np.random.default_rng(1)
    counts = [np.sort(rng.choice(12, rng.integers(1, 9), replace=False)) for _ in range(500)]
    impacts = [rng.integers(1, 1000, len(c)) for c in counts]
    starts = np.append(0, np.cumsum([len(c) for c in counts]))
    for tree in trees:
        search = lexical_search.Search(tree, 10)
        for query, found, scores in search.block(starts, np.concatenate(counts), np.concatenate(impacts)):
            all_scores = [sum(rows[query].get(int(w), 0) * int(v) for w, v in zip(c, x)) for c, x in zip(counts, impacts)]
            best = sorted((-s, i) for i, s in enumerate(all_scores) if s > 0)[:10]
            assert [(-int(s), int(i)) for i, s in zip(found, scores)] == best


def test_search_of_empty_tables(spark, tables):
    folder, _, _ = tables
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0


def test_language_of_documents_not_learned_from(spark, mid_dir):
    got = language_id.document_languages(spark, mid_dir)
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang").collect()}
    rows = got.collect()
    assert len(rows) == len(known)
    assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    held_out = [r["lang_pred"] == known[r["doc_id"]] for r in rows if r["held_out"]]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    """Nine languages need two bytes of filter; unknown, letterless, very long and null texts are defined."""
    names = [f"l{i}" for i in range(9)]
    words_of = {name: [chr(0x61 + i) * 2 + chr(0x70 + k) for k in range(6)] for i, name in enumerate(names)}
    rows = [(k, " ".join(ws), name) for name, ws in words_of.items() for k in range(2)] + [(99, "zz zz", None), (98, None, "l1")]
    labelled = spark.createDataFrame([*rows, (97, "aap aaq aar", "l0")], "doc_id long, text string, lang string")
    model = language_id.learn_languages(labelled)
    texts = [*(" ".join(reversed(ws)) for ws in words_of.values()), None, "", "12 ½ ²!", "жжж", "aap " * 600_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, language string")
    got = {r["id"]: r["language"]["lang"] for r in language_id.with_language(docs, model).collect()}
    assert [got[i] for i in range(len(texts))] == [*names, "und", "und", "und", "l0", "l0"]
    nothing = language_id.learn_languages(labelled.limit(0))
    assert {r["language"]["lang"] for r in language_id.with_language(docs, nothing).collect()} == {"und"}
