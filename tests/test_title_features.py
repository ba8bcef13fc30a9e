"""Inputs and results of the title classifier, recommendation overlap, schema listing, approximate quartiles and digit grid."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from kestrel.plans import catalog, digits, postings, washer
from kestrel.sources.tables import SCHEMAS, read_table

TEXTS = {"clerk": "file papers papers daily", "cook": "bake bread daily", "nurse": "care wards papers"}


def _is_test(job_id):
    return int(hashlib.md5(f"42:{job_id}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.2


@pytest.fixture(scope="module")
def jobs(spark, tmp_path_factory):
    """Sixty made-up postings of three titles, some rows twice, and one test posting whose title is in no other."""
    folder = str(tmp_path_factory.mktemp("jobs"))
    names = SCHEMAS["job_postings"].names
    alone = next(i for i in range(100, 200) if _is_test(i))
    rows = [(i, title, TEXTS[title]) for i, title in enumerate(list(TEXTS) * 20)] + [(alone, "pilot", "fly papers")]
    table = [tuple({"job_id": i, "posting_type": "Internal", "business_title": f"{t} ", "job_description": f"{d} 7!",
                    "minimum_qual_requirements": None if i % 2 else "none"}.get(c) for c in names) for i, t, d in rows]
    spark.createDataFrame(table + table[:5], SCHEMAS["job_postings"]).write.parquet(f"{folder}/job_postings.parquet")
    words = {i: [t, *d.split(), *([] if i % 2 else ["none"])] for i, t, d in rows}
    return folder, words, alone


def test_label_and_joint_text(spark, jobs):
    folder, _, _ = jobs
    got = {r["job_id"]: r for r in postings.posting_text_normalize(spark, folder).collect()}
    assert (got[0]["label"], got[0]["joint"]) == ("Clerk", "Clerk,,File,Papers,Papers,Daily,,None")
    assert (got[1]["label"], got[1]["joint"]) == ("Cook", "Cook,,Bake,Bread,Daily,")
    assert len(got) == 61


def test_vocabulary_weights_and_classes(spark, jobs):
    folder, words, alone = jobs
    training = {i: ws for i, ws in words.items() if not _is_test(i)}
    counts, holders = Counter(w for ws in training.values() for w in ws), Counter(w for ws in training.values() for w in set(ws))
    ranked = sorted(counts, key=lambda w: (-counts[w], w))
    got = sorted(map(tuple, postings.title_vocabulary(spark, folder).select("index", "word", "count", "doc_count").collect()))
    assert got == [(i, w, counts[w], holders[w]) for i, w in enumerate(ranked, 1)]
    assert [r["word"] for r in postings.title_vocabulary(spark, folder, size=2).orderBy("index").collect()] == ranked[:2]
    weights = {(r["job_id"], r["index"]): r["weight"] for r in postings.title_log_tfidf(spark, folder).collect()}
    expected = {(i, ranked.index(w) + 1): (1 + math.log(n)) * math.log(1 + len(training) / (1 + holders[w]))
                for i, ws in words.items() for w, n in Counter(ws).items() if w in counts}
    assert weights == pytest.approx(expected) and (alone, ranked.index("papers") + 1) in weights
    classes = {r["job_id"]: (r["label_index"], r["n_classes"]) for r in postings.title_label_index(spark, folder).collect()}
    assert classes == {i: (None if i == alone else sorted(TEXTS).index(ws[0]), 3) for i, ws in words.items()}


@pytest.mark.parametrize("unit", ["word", "char"])
def test_recommendation_overlap(spark, small_dir, unit):
    words = {r["title"]: r["keywords"] for r in postings.title_keyword_documents(spark, small_dir).collect()}
    sets = {t: set(k.split(", ") if unit == "word" else k) - {""} for t, k in words.items()}
    found = {}
    for r in postings.title_recommendations(spark, small_dir).collect():
        found.setdefault(r["query_title"], []).append(len(sets[r["query_title"]] & sets[r["title"]]))
    job = postings.recommendation_overlap if unit == "word" else postings.recommendation_overlap_chars
    got = {r["title"]: (r["n_recs"], r["overlap"]) for r in job(spark, small_dir).collect()}
    assert got == {t: (len(n), pytest.approx(sum(n) / len(n) / max(n))) for t, n in found.items()}


def test_schema_listing_names_every_column(spark, small_dir):
    got = sorted(map(tuple, catalog.table_schema_listing(spark, small_dir).collect()))
    declared = [(t, i, f.name, f.dataType.simpleString(), len(s.fields)) for t in catalog.TABLES
                for s in [SCHEMAS[t]] for i, f in enumerate(s.fields)]
    assert declared and sorted(declared) == got
    for table in {r[0] for r in got}:
        assert [r[2] for r in got if r[0] == table] == spark.read.parquet(f"{small_dir}/{table}.parquet").columns


def test_approximate_quartiles_keep_their_rank_error(spark, mid_dir):
    readings = washer.readings(spark, mid_dir).toPandas()
    for r in washer.approx_box_stats(spark, mid_dir, rank_error=0.01).collect():
        values = np.sort(readings[r["measure"]].dropna().to_numpy())
        assert r["n"] == len(values)
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            low, high = np.searchsorted(values, r[name], "left"), np.searchsorted(values, r[name], "right")
            assert low < high and low - 0.01 * len(values) <= share * len(values) <= high + 0.01 * len(values) + 1


def test_digit_grid_ranks_all_settings(spark, mid_dir):
    rows = digits.digit_grid_search(spark, mid_dir, epochs=2).collect()
    assert sorted((r["activation"], r["optimizer"]) for r in rows) == sorted((a, o) for a in digits.ACTIVATIONS for o in digits.OPTIMIZERS)
    by_rank = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 10))
    accuracies = [r["accuracy"] for r in by_rank]
    assert accuracies == sorted(accuracies, reverse=True) and accuracies[0] > 0.3
    n_test = read_table(spark, mid_dir, "digit_images").where("subset = 'test' and label is not null").count()
    assert all(0 <= a <= 1 for a in accuracies) and n_test > 0
