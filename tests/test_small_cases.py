"""Known answers on tiny tables built in the tests."""

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from kestrel.functions.columns import (capitalize_words, hash_fraction, split_tokens, text_to_int, title_case,
                                       token_count)
from kestrel.operators import matrix, ordering
from kestrel.operators.features import principal_components
from kestrel.operators.models import cluster_accuracy
from kestrel.operators.ordering import forward_window, ordered_index
from kestrel.operators.signals import dft, fft_across_axes
from kestrel.operators.stats import (box_stats, equal_width_histogram, moment_profile, pair_correlations,
                                     unpivot_measures)
from kestrel.operators import text
from kestrel.operators.text import cosine_pairs, rake_keywords, smoothed_tfidf, top_matches
from kestrel.plans.postings import clean_postings
from kestrel.session import setting


def _values(spark, vals, name="v"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in vals], f"{name} double")


def test_moments_of_small_series(spark):
    row = moment_profile(_values(spark, [1, 2, 3, 4, 10, None]), ["v"]).first()
    assert row["n"] == 5 and row["mean"] == pytest.approx(4)
    assert row["stddev"] == pytest.approx(3.162278, abs=1e-6)
    assert row["skewness"] == pytest.approx(1.138420, abs=1e-6)
    assert row["kurtosis"] == pytest.approx(2.788, abs=1e-6)


def test_moments_of_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None)], "c double, e double")
    rows = {r["measure"]: r for r in moment_profile(df, ["c", "e"]).collect()}
    assert rows["c"]["stddev"] == 0 and rows["c"]["skewness"] is None and rows["c"]["kurtosis"] is None
    assert rows["e"]["n"] == 0 and rows["e"]["mean"] is None


def test_histogram_closes_last_bin(spark):
    long = unpivot_measures(_values(spark, [1, 2, 3, 4, 10, None]), ["v"])
    rows = sorted(equal_width_histogram(long, bins=3).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in rows] == [3, 1, 1]
    assert [r["lower"] for r in rows] + [rows[-1]["upper"]] == pytest.approx([1, 4, 7, 10])


def test_histogram_widens_constant_column(spark):
    long = unpivot_measures(_values(spark, [5, 5]), ["v"])
    rows = sorted(equal_width_histogram(long, bins=2).collect(), key=lambda r: r["bin"])
    assert rows[0]["lower"] == 4.5 and rows[-1]["upper"] == 5.5 and sum(r["count"] for r in rows) == 2


def test_box_stats_where_most_values_are_equal(spark):
    values = [5.0] * 900 + [float(x) for x in range(300)]
    long = spark.createDataFrame([("m", x) for x in values] + [("other", 1.5)], "measure string, value double")
    r = {x["measure"]: x for x in box_stats(long.repartition(6)).collect()}
    q1, median, q3 = np.percentile(values, [25, 50, 75])
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [x for x in values if low <= x <= high]
    assert tuple(r["m"])[1:] == (1200, q1, median, q3, low, high, min(inside), max(inside), 1200 - len(inside))
    assert (r["other"]["n"], r["other"]["median"], r["other"]["n_outliers"]) == (1, 1.5, 0)


def test_box_stats_and_outlier(spark):
    long = unpivot_measures(_values(spark, [1, 2, 3, 4, 10, None]), ["v"])
    r = box_stats(long).first()
    assert (r["q1"], r["median"], r["q3"]) == (2, 3, 4)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1, 4, 1)


def test_covariance_and_correlation(spark):
    df = spark.createDataFrame([(float(i), float(100 + i), float(99 - i), 7.0) for i in range(100)],
                               "a double, b double, c double, k double")
    rows = {(r["col_a"], r["col_b"]): r for r in pair_correlations(df, ["a", "b", "c", "k"]).collect()}
    assert rows[("a", "b")]["covariance"] == pytest.approx(833.25)
    assert rows[("a", "c")]["covariance"] == pytest.approx(-833.25)
    assert rows[("a", "b")]["correlation"] == pytest.approx(1)
    assert rows[("c", "a")]["correlation"] == pytest.approx(-1)
    assert rows[("a", "k")]["covariance"] == pytest.approx(0, abs=1e-9) and rows[("a", "k")]["correlation"] is None
    assert len(rows) == 16


def test_forward_window_skips_nulls(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([3.0, None, 1.0, None])], "t long, v double")
    out = forward_window(df, {"lo": ("min", "v")}, ["t"], following=1)
    assert [r["lo"] for r in out.orderBy("t").collect()] == [3.0, 1.0, 1.0, None]


def test_bucketed_window_equals_single_frame(spark):
    rng = np.random.default_rng(3)
    rows = [(int(k), int(t), float(v) if rng.random() > 0.3 else None)
            for k, t, v in zip(rng.integers(0, 3, 400), rng.permutation(400), rng.normal(size=400))]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    aggs = {"lo": ("min", "v"), "hi": ("max", "v")}
    small = forward_window(df, aggs, ["t"], following=10, by=["k"], bucket_rows=16)
    big = forward_window(df, aggs, ["t"], following=10, by=["k"], bucket_rows=1 << 20)
    a = sorted(small.select("k", "t", "lo", "hi").collect())
    b = sorted(big.select("k", "t", "lo", "hi").collect())
    assert a == b
    pdf = df.toPandas().sort_values(["k", "t"])
    for key, grp in pdf.groupby("k"):
        vals = grp["v"].tolist()
        expect = [min([x for x in vals[i:i + 11] if x == x and x is not None], default=None) for i in range(len(vals))]
        got = [r["lo"] for r in sorted(small.where(F.col("k") == int(key)).collect(), key=lambda r: r["t"])]
        assert got == expect


def test_covariances_of_many_columns_are_compiled(spark, monkeypatch):
    """Missing values only leave out the pairs that they are in."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 12)) * np.arange(1, 13)
    x[rng.random(x.shape) < 0.05] = np.nan
    names = [f"c{i}" for i in range(12)]
    df = spark.createDataFrame([tuple(None if v != v else float(v) for v in r) for r in x], ", ".join(f"{n} double" for n in names))
    plans, first = [], type(df).first

    def planned(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return first(rows)

    monkeypatch.setattr(type(df), "first", planned)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        got = principal_components(df, names, 2)
    assert re.findall(r"(\S+ )HashAggregate", plans[0]) == ["*(2) ", "*(1) "]
    assert spark.conf.get("spark.sql.codegen.maxFields") == "100"
    vals, vecs = np.linalg.eigh(pd.DataFrame(x).cov().to_numpy())
    assert np.allclose(np.abs(got), np.abs(vecs[:, np.argsort(vals)[::-1][:2]]), atol=1e-9)


def test_window_numbers_only_rows_of_long_keys(spark, monkeypatch):
    """Short keys need no positions; null is a key, and equal rows stay apart."""
    sizes = {None: 5, 1: 3, 2: 40, 3: 16}
    rows = [(k, t // 2, t, float((t * 7) % 11) if t % 3 else None) for k, n in sizes.items() for t in range(n)]
    numbered = []

    def index(df, *args, **named):
        numbered.append({r["k"] for r in df.select("k").distinct().collect()})
        return ordered_index(df, *args, **named)

    monkeypatch.setattr(ordering, "ordered_index", index)
    df = spark.createDataFrame(rows, "k long, t long, id long, v double")
    for most, long_keys in ((1 << 20, set()), (16, {2}), (4, {None, 2, 3})):
        got = forward_window(df, {"lo": ("min", "v")}, ["t", "id"], following=4, by=["k"], bucket_rows=most)
        expected = [(k, t, i, v, min((w for m, _, j, w in rows if m == k and i <= j <= i + 4 and w is not None), default=None)) for k, t, i, v in rows]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
        assert numbered.pop() == long_keys
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString(), "numbers need no start for each key"
    assert forward_window(df.limit(0), {"lo": ("min", "v")}, ["t", "id"], by=["k"]).count() == 0


def test_window_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def rows(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    df = spark.createDataFrame([(i % 4 // 3, i) for i in range(80)], "k long, t long").mapInPandas(rows, "k long, t long")
    assert forward_window(df, {"hi": ("max", "t")}, ["t"], following=2, by=["k"], bucket_rows=30).count() == 80
    assert computed.value == 80


def test_ordered_index_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(1000)], "id long, t long")
    a = ordered_index(df.repartition(7), ["t", "id"], num_partitions=5).select("id", "row_index")
    b = ordered_index(df.coalesce(1), ["t", "id"], num_partitions=3).select("id", "row_index")
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(r["row_index"] for r in a.collect()) == list(range(1000))


def test_ordered_index_per_key(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(30)], "k long, t long")
    out = ordered_index(df, ["t"], by=["k"], num_partitions=4).collect()
    for k in range(3):
        idx = sorted((r["t"], r["row_index"]) for r in out if r["k"] == k)
        assert [i for _, i in idx] == list(range(10))


def test_text_to_int(spark):
    df = spark.createDataFrame([(v,) for v in ["17.9", "-17.9", "x", "1e3", " 42 ", "", None, "99999999999", ".5", "17\n", "17.99999999999"]],
                               "s string")
    got = [r["n"] for r in df.select(text_to_int("s").alias("n")).collect()]
    assert got == [17, -17, None, None, 42, None, None, None, None, None, 17]


def test_full_time_imputation(spark):
    # Made-up postings for the test.
    rows = [(1, "2001", "P"), (2, "1999", "F"), (3, "2000", None), (4, None, "F")]
    df = spark.createDataFrame(rows, "job_id long, salary_range_from string, full_time_part_time string")
    for c in ("posting_type", "agency", "num_positions", "business_title", "job_category", "salary_range_to",
              "job_description", "minimum_qual_requirements", "preferred_skills", "additional_information"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = [r["full_time_part_time"] for r in clean_postings(df).orderBy("job_id").collect()]
    assert got == ["F", "P", None, "F"]


def test_capitalisation_rules(spark):
    df = spark.createDataFrame([("it's GIS/full-time 2nd",)], "s string")
    r = df.select(capitalize_words("s").alias("a"), title_case("s").alias("b")).first()
    assert r["a"] == "It's Gis/full-time 2nd"
    assert r["b"] == "It'S Gis/Full-Time 2Nd"


def test_token_counts(spark):
    df = spark.createDataFrame([("a b ",), ("",), (None,)], "s string")
    got = [r["n"] for r in df.select(token_count("s").alias("n")).collect()]
    assert got == [3, 1, -1]
    assert df.select(split_tokens("s").alias("t")).first()["t"] == ["a", "b", ""]


def test_hash_fraction_is_portable(spark):
    v = spark.range(1).select(hash_fraction(F.lit(7)).alias("h")).first()["h"]
    assert v == pytest.approx(1409445407 / 2 ** 32)


def test_dft_of_four_samples(spark):
    df = spark.createDataFrame([(1, n, float(n + 1)) for n in range(4)], "s long, n int, v double")
    rows = sorted(dft(df, ["s"], "n", "v").collect(), key=lambda r: r["k"])
    assert [r["a"] for r in rows] == pytest.approx([10, -2, -2, -2])
    assert [r["b"] for r in rows] == pytest.approx([0, -2, 0, 2], abs=1e-12)


def test_dft_matches_direct_sum_and_parseval(spark):
    rng = np.random.default_rng(1)
    s = rng.normal(size=37)
    df = spark.createDataFrame([(1, n, float(x)) for n, x in enumerate(s)], "s long, n int, v double")
    rows = sorted(dft(df, ["s"], "n", "v").collect(), key=lambda r: r["k"])
    n = np.arange(37)
    for r in rows:
        assert r["a"] == pytest.approx(float((s * np.cos(2 * np.pi * r["k"] * n / 37)).sum()), abs=1e-9)
        assert r["b"] == pytest.approx(float((s * np.sin(2 * np.pi * r["k"] * n / 37)).sum()), abs=1e-9)
    power = sum(r["a"] ** 2 + r["b"] ** 2 for r in rows)
    assert power == pytest.approx(37 * float((s ** 2).sum()))


def test_fft_across_axes(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "x double, y double, z double")
    r = fft_across_axes(df, ["x", "y", "z"]).first()
    assert (r["a0"], r["a1"], r["a2"]) == pytest.approx((6, -1.5, -1.5))


def test_rake_degrees(spark):
    df = spark.createDataFrame([(1, "fast data engine and data")], "d long, t string")
    got = {r["word"]: (r["degree"], r["first_pos"]) for r in rake_keywords(df, ["d"], "t", ["and"]).collect()}
    assert got == {"fast": (3, 0), "data": (4, 1), "engine": (3, 2)}


def test_rake_counts_each_phrase_once_per_word(spark):
    df = spark.createDataFrame([(1, "data data, data")], "d long, t string")
    got = {r["word"]: (r["degree"], r["first_pos"]) for r in rake_keywords(df, ["d"], "t", []).collect()}
    assert got == {"data": (3, 0)}


def test_rake_cuts_at_punctuation(spark):
    df = spark.createDataFrame([(1, "Big data, small data.")], "d long, t string")
    got = {r["word"]: r["degree"] for r in rake_keywords(df, ["d"], "t", []).collect()}
    assert got == {"big": 2, "data": 4, "small": 2}


def test_tfidf_cosine_and_recommendations(spark):
    docs = spark.createDataFrame([("a", "aa bb"), ("b", "aa cc"), ("c", "dd")], "t string, kw string")
    w = smoothed_tfidf(docs, "t", "kw", n_max=1, stop_words=())
    pairs = {(r["t_a"], r["t_b"]): r["score"] for r in cosine_pairs(w, "t").collect()}
    assert pairs == {("a", "b"): pytest.approx(0.366447, abs=1e-6), ("b", "a"): pytest.approx(0.366447, abs=1e-6)}
    norms = w.groupBy("t").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(r["s"] == pytest.approx(1) for r in norms)
    recs = top_matches(w.withColumnRenamed("t", "query_t"), w, 10, "query_t", "t").collect()
    assert sorted((r["query_t"], r["rank"], r["t"]) for r in recs) == [
        ("a", 1, "a"), ("a", 2, "b"), ("b", 1, "b"), ("b", 2, "a"), ("c", 1, "c")]


def test_hot_term_salting_keeps_scores(spark):
    rows = [(f"d{i}", "common", 0.5) for i in range(30)] + [(f"d{i}", f"own{i % 4}", 0.5) for i in range(30)]
    w = spark.createDataFrame(rows, "t string, term string, weight double")
    a = sorted(tuple(r) for r in cosine_pairs(w, "t", hot_term_rows=4).collect())
    b = sorted(tuple(r) for r in cosine_pairs(w, "t", hot_term_rows=1 << 20).collect())
    assert len(a) == 30 * 29
    assert [r[:2] for r in a] == [r[:2] for r in b]
    assert [r[2] for r in a] == pytest.approx([r[2] for r in b])


def test_cluster_accuracy_either_naming(spark):
    df = spark.createDataFrame(list(zip([0, 0, 1, 1], [1, 1, 0, 1])), "label int, cluster int")
    assert cluster_accuracy(df, "label", "cluster").first()["accuracy"] == pytest.approx(0.75)


def test_weighted_matrix_product_sum(spark):
    def cells(m):
        return spark.createDataFrame([(i, j, float(v)) for i, row in enumerate(m) for j, v in enumerate(row) if v],
                                     "i long, j long, v double")
    u, s, w = [[1, 2], [3, 4]], [[0, 1], [1, 0]], [[1, 0], [2, 1]]
    us = matrix.multiply(cells(u), cells(s))
    total = matrix.cell_sum(matrix.multiply(matrix.transpose(cells(u)), matrix.hadamard(cells(w), us))).first()[0]
    expect = (np.array(u).T @ (np.array(w) * (np.array(u) @ np.array(s)))).sum()
    assert total == pytest.approx(expect) and expect == 83


def test_gram_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 3, size=(40, 6)).astype(float)
    df = spark.createDataFrame([(row.tolist(),) for row in x], "f array<double>").repartition(3)
    g = np.zeros((6, 6))
    for r in matrix.gram(df, "f", 6).collect():
        g[r["j1"], r["j2"]] = r["v"]
    assert np.allclose(g, x.T @ x)


def test_empty_and_single_row_inputs(spark):
    empty = spark.createDataFrame([], "v double")
    assert moment_profile(empty, ["v"]).first()["n"] == 0
    assert equal_width_histogram(unpivot_measures(empty, ["v"])).count() == 0
    one = _values(spark, [2.5])
    r = box_stats(unpivot_measures(one, ["v"])).first()
    assert (r["q1"], r["median"], r["q3"], r["n_outliers"]) == (2.5, 2.5, 2.5, 0)


def test_column_names_with_symbols(spark):
    df = spark.createDataFrame([Row(**{"# Of Positions": 3.0}), Row(**{"# Of Positions": 5.0})])
    assert moment_profile(df, ["# Of Positions"]).first()["mean"] == 4.0


def test_relational_and_feature_helpers(spark):
    from kestrel.operators.features import argmax, one_hot, split_features_label, vector_components
    from kestrel.operators.relational import (complete_cases, shift_time, union_distinct,
                                              zip_by_position)
    df = spark.createDataFrame([(1, 2.0, None), (2, float("nan"), 3.0), (3, 1.0, 1.0)], "k long, a double, b double")
    assert sorted(r["k"] for r in complete_cases(df, ["a", "b"]).collect()) == [2, 3]
    left = spark.createDataFrame([(i, i) for i in range(100)], "t long, x long")
    right = spark.createDataFrame([(i, 99 - i) for i in range(100)], "t long, y long")
    zipped = zip_by_position([left, right], [["t"], ["y"]], ["x", "y"]).collect()
    assert all(r["x"] == r["position"] and r["y"] == r["position"] for r in zipped) and len(zipped) == 100
    u = union_distinct([df.select("k"), df.select("k")])
    assert u.count() == 3
    arr = spark.createDataFrame([([0.5, 3.0, 3.0, 1.0], 2)], "v array<double>, c int")
    r = arr.select(one_hot("c", 4).alias("h"), argmax("v").alias("m"), *vector_components("v", ["p", "q"]),
                   *[c.alias(n) for c, n in zip(split_features_label("v", 3), ["f", "l"])],
                   shift_time(F.lit(1000), 500).alias("t")).first()
    assert r["h"] == [0.0, 0.0, 1.0, 0.0] and r["m"] == 1 and (r["p"], r["q"]) == (0.5, 3.0)
    assert r["f"] == [0.5, 3.0, 3.0] and r["l"] == 1.0 and r["t"] == 1500


def test_weighted_product_sum_uses_row_sums(spark):
    def cells(m):
        return spark.createDataFrame([(i, j, float(v)) for i, row in enumerate(m) for j, v in enumerate(row) if v],
                                     "i long, j long, v double")
    got = matrix.weighted_product_sum(cells([[1, 2], [3, 4]]), cells([[0, 1], [1, 0]]), cells([[1, 0], [2, 1]]))
    assert got.first()["total"] == 83


def test_matrix_conversions(spark):
    table = spark.createDataFrame([(0, 1.0, 0.0), (1, 2.0, 3.0)], "i long, a double, b double")
    cells = matrix.to_matrix(table, "i", ["a", "b"])
    assert cells.count() == 3
    back = matrix.from_matrix(cells, 2).orderBy("i").collect()
    assert [(r["c0"], r["c1"]) for r in back] == [(1.0, 0.0), (2.0, 3.0)]
    cos = matrix.matrix_map(cells, F.cos, shape=(2, 2)).orderBy("i", "j").collect()
    assert [round(r["v"], 6) for r in cos] == [round(math.cos(v), 6) for v in (1.0, 0.0, 2.0, 3.0)]


def test_min_max_scale_and_pca(spark):
    from kestrel.operators.features import min_max_scale, pca_project
    df = spark.createDataFrame([(1, 0.0, 5.0), (1, 10.0, 5.0), (2, 4.0, 1.0), (2, 8.0, 3.0)], "g long, a double, b double")
    scaled, bounds = min_max_scale(df, ["a", "b"], by=["g"])
    got = sorted((r["g"], r["a"], r["b"]) for r in scaled.collect())
    assert got == [(1, 0.0, 0.0), (1, 1.0, 0.0), (2, 0.0, 0.0), (2, 1.0, 1.0)] and bounds.count() == 2
    rng = np.random.default_rng(9)
    x = rng.normal(size=(50, 4)) @ np.diag([5, 2, 1, 0.1])
    pdf = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    out = np.array([[r["pc1"], r["pc2"]] for r in pca_project(pdf, ["a", "b", "c", "d"], k=2).collect()])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    comps = vecs[:, np.argsort(vals)[::-1][:2]]
    for c in range(2):
        if comps[np.argmax(np.abs(comps[:, c])), c] < 0:
            comps[:, c] *= -1
    assert np.allclose(out, x @ comps, atol=1e-9)


def test_min_max_scale_without_groups(spark):
    from kestrel.operators.features import min_max_scale
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "a double")
    scaled, _ = min_max_scale(df, ["a"])
    assert sorted(r["a"] for r in scaled.collect()) == [0.0, 0.5, 1.0]


def test_similarity_for_requested_queries_only(spark):
    docs = spark.createDataFrame([("a", "aa bb"), ("b", "aa cc"), ("c", "bb cc dd"), ("d", "ee")], "t string, kw string")
    w = smoothed_tfidf(docs, "t", "kw", n_max=1, stop_words=())
    full = {(r["t_a"], r["t_b"]): r["score"] for r in cosine_pairs(w, "t").collect() if r["t_a"] == "a"}
    q = spark.createDataFrame([("a",)], "t string")
    part = {(r["t_a"], r["t_b"]): r["score"] for r in cosine_pairs(w, "t", queries=q).collect()}
    assert part == full


def test_matches_in_blocks_equal_numpy(spark, monkeypatch):
    """Ties, a term that every item holds, and several query blocks."""
    rng = np.random.default_rng(5)
    table = np.round(rng.random((60, 9)) * (rng.random((60, 9)) < 0.4), 1)
    table[:, 0], table[7], table[8] = 0.5, table[3], 0
    rows = [(i, f"t{j}", float(v)) for i, r in enumerate(table) for j, v in enumerate(r) if v]
    w = spark.createDataFrame(rows, "item long, term string, weight double")
    scores = table @ table.T
    expected = [(i, rank, j, pytest.approx(scores[i, j])) for i in range(60) for rank, j in enumerate(
        sorted((j for j in range(60) if scores[i, j] > 0), key=lambda j: (-round(scores[i, j], 9), j))[:10], 1)]
    for block in (1_000_000, 50):
        monkeypatch.setattr(text, "QUERY_BLOCK_ROWS", block)
        assert sorted(map(tuple, top_matches(w.withColumnRenamed("item", "query"), w).collect())) == expected


def test_connected_components_match_union_find(spark):
    from kestrel.operators.relational import connected_components
    rng = np.random.default_rng(11)
    n = 60
    edges = [(int(a), int(b)) for a, b in rng.integers(0, n, size=(45, 2)) if a != b]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for v in range(n):
        want.setdefault(find(v), []).append(v)
    expect = {v: min(members) for members in want.values() for v in members}
    nodes = spark.createDataFrame([(v,) for v in range(n)], "v long")
    e = spark.createDataFrame(edges, "a long, b long")
    got = {r["v"]: r["component"] for r in connected_components(nodes, e, "v", "a", "b").collect()}
    assert got == expect
