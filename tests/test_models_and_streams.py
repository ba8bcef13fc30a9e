"""Invariants of the learned, streamed and exported results."""

import io
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import network as nn
from kestrel.plans import accel, digits, postings, vibration, washer
from kestrel.sources.files import read_csv, read_signal_files, signal_file_errors, signal_samples, write_csv
from kestrel.sources.tables import read_table
from kestrel.streaming import scoring


def test_network_gradients_match_finite_differences():
    spec = nn.NetworkSpec(inputs=5, hidden=[4, 3], outputs=3, activation="tanh", output="softmax", seed=3)
    params = nn.init_params(spec)
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(6, 5)), rng.integers(0, 3, 6)
    grads = nn.gradients(spec, params, x, y, None)

    def loss(ps):
        probs, _, _ = nn.forward(spec, ps, x)
        return nn.loss_and_hits(spec, probs, y)[0] / len(y)

    for t in range(len(params)):
        for idx in [(0,) * params[t].ndim, tuple(s - 1 for s in params[t].shape)]:
            plus = [p.copy() for p in params]
            minus = [p.copy() for p in params]
            plus[t][idx] += 1e-6
            minus[t][idx] -= 1e-6
            assert grads[t][idx] == pytest.approx((loss(plus) - loss(minus)) / 2e-6, abs=1e-6)


def test_sigmoid_output_gradients():
    spec = nn.NetworkSpec(inputs=4, hidden=[3], outputs=1, activation="relu", output="sigmoid", seed=1)
    params = nn.init_params(spec)
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(5, 4)), rng.integers(0, 2, 5).astype(float)
    grads = nn.gradients(spec, params, x, y, None)

    def loss(ps):
        probs, _, _ = nn.forward(spec, ps, x)
        return nn.loss_and_hits(spec, probs, y)[0] / len(y)

    plus = [p.copy() for p in params]
    plus[-2][0, 0] += 1e-6
    minus = [p.copy() for p in params]
    minus[-2][0, 0] -= 1e-6
    assert grads[-2][0, 0] == pytest.approx((loss(plus) - loss(minus)) / 2e-6, abs=1e-6)


def test_max_norm_caps_incoming_weights():
    spec = nn.NetworkSpec(inputs=3, hidden=[2], outputs=2, max_norm={0: 0.5}, optimizer="sgd")
    params = [np.full((3, 2), 3.0), np.zeros(2), np.ones((2, 2)), np.zeros(2)]
    nn.apply_update(spec, params, [], [np.zeros_like(p) for p in params], 1)
    assert np.allclose(np.sqrt((params[0] ** 2).sum(axis=0)), 0.5, atol=1e-6)


def test_gbt_beats_pass_mark(spark, mid_dir):
    preds = accel.gbt_classification(spark, mid_dir)
    acc = preds.agg(F.avg((F.col("class") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > 0.55
    assert preds.count() == preds.select("recording_id", "sample_no").distinct().count()


def test_kmeans_laws(spark, mid_dir):
    pdf = accel.kmeans_clusters(spark, mid_dir).toPandas()
    samples = accel.distinct_samples(spark, mid_dir).toPandas()
    merged = pdf.merge(samples, on=["recording_id", "sample_no"])
    assert set(merged["cluster"]) == {0, 1}
    centres = merged.groupby("cluster")[["cx", "cy", "cz"]].first().sort_index().to_numpy()
    means = merged.groupby("cluster")[["x", "y", "z"]].mean().sort_index().to_numpy()
    assert np.allclose(centres, means, rtol=1e-4)
    pts = merged[["x", "y", "z"]].to_numpy()
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), merged["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)
    acc = accel.cluster_agreement(spark, mid_dir).first()["accuracy"]
    assert 0.5 <= acc <= 1


def test_spectral_forest_and_split_by_recording(spark, mid_dir):
    preds = accel.spectral_classification(spark, mid_dir).toPandas()
    assert preds.groupby("recording_id")["split"].nunique().max() == 1
    train = preds[preds["split"] == "train"]
    assert (train["label"] == train["prediction"]).mean() > 0.8


def test_window_pca_matches_numpy(spark, mid_dir):
    feats = washer.window_features(spark, mid_dir).toPandas().sort_values("reading_id")
    x = feats[list(washer.WINDOW_FEATURES)].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    comps = vecs[:, np.argsort(vals)[::-1][:3]]
    for c in range(3):
        if comps[np.argmax(np.abs(comps[:, c])), c] < 0:
            comps[:, c] *= -1
    expect = x @ comps
    got = washer.window_pca(spark, mid_dir).toPandas().sort_values("reading_id")[["pc1", "pc2", "pc3"]].to_numpy()
    for c in range(3):
        assert np.allclose(got[:, c], expect[:, c], atol=1e-6 * np.abs(expect[:, c]).max())


def test_digit_model_roundtrip_and_scores(spark, mid_dir):
    rt = digits.digit_model_roundtrip(spark, mid_dir)
    assert rt.count() > 0 and rt.where(~F.col("same")).count() == 0
    scores = digits.digit_batch_scoring(spark, mid_dir).toPandas()
    sums = scores["probabilities"].apply(lambda p: sum(p))
    assert np.allclose(sums, 1, atol=1e-6)
    assert all(int(np.argmax(p)) == k for p, k in zip(scores["probabilities"], scores["prediction"]))


def test_digit_stream_equals_batch(spark, mid_dir):
    path, _, _ = digits.save_softmax(spark, mid_dir)
    batch = digits.digit_batch_scoring(spark, mid_dir, model_path=path).toPandas().set_index("image_id").sort_index()
    stream = scoring.digit_stream_scoring(spark, mid_dir, model_path=path).toPandas()
    assert stream["image_id"].is_unique
    stream = stream.set_index("image_id").sort_index()
    assert list(stream.index) == list(batch.index)
    assert (stream["prediction"] == batch["prediction"]).all()
    diff = max(np.abs(np.array(a) - np.array(b)).max() for a, b in zip(stream["probabilities"], batch["probabilities"]))
    assert diff < 1e-9


def test_health_stream_equals_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    path, scored = vibration.train_health_model(spark, data_dir)
    batch = scored.toPandas().set_index("recording_id").sort_index()
    stream = scoring.vibration_health_stream_scoring(spark, data_dir, model_path=path).toPandas()
    assert stream["recording_id"].is_unique
    stream = stream.set_index("recording_id").sort_index()
    assert list(stream.index) == list(batch.index)
    assert np.allclose(stream["score"], batch["score"], atol=1e-9)
    assert ((batch["score"] >= 0) & (batch["score"] <= 1)).all()


def test_health_features_lie_in_unit_interval(spark, mid_dir):
    pdf = vibration.health_features(spark, mid_dir).toPandas()
    assert len(pdf) % 3 == 0
    arr = np.stack(pdf["features"].to_numpy())
    assert arr.shape[1] == vibration.LENGTH and arr.min() >= 0 and arr.max() <= 1


def test_recommendations_rank_and_symmetry(spark, mid_dir):
    pairs = postings.title_cosine_pairs(spark, mid_dir).toPandas()
    forward = {(a, b): s for a, b, s in pairs.itertuples(index=False)}
    assert all(abs(forward[(b, a)] - s) < 1e-12 for (a, b), s in forward.items())
    assert pairs["score"].between(0, 1 + 1e-9).all()
    recs = postings.title_recommendations(spark, mid_dir).toPandas()
    assert recs.groupby("query_title")["rank"].max().max() <= 10
    overlap = postings.recommendation_overlap(spark, mid_dir).toPandas()
    assert overlap["overlap"].dropna().between(0, 1 + 1e-12).all()


def test_keyword_documents_one_per_title(spark, mid_dir):
    docs = postings.title_keyword_documents(spark, mid_dir)
    assert docs.count() == docs.select("title").distinct().count()


def test_csv_round_trip_keeps_quotes_commas_and_breaks(spark, scratch):
    # Made-up rows for the test, with the awkward characters a text export must survive.
    rows = [("1", 'say "hi", then\nleave', "  padded  "), ("2", None, ""), ("3", "plain", "a,b")]
    df = spark.createDataFrame(rows, "id string, text string, other string")
    path = os.path.join(scratch, "csv_round_trip")
    write_csv(df, path, files=1)
    back = read_csv(spark, path)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_array_files_round_trip(spark, mid_dir, scratch):
    folder = os.path.join(scratch, "arrays")
    os.makedirs(folder)
    pdf = read_table(spark, mid_dir, "vibration_samples").toPandas()
    for rid, grp in pdf.groupby("recording_id"):
        buf = io.BytesIO()
        np.save(buf, grp.sort_values("sample_no")[["x", "y", "z"]].to_numpy(dtype=float))
        with open(os.path.join(folder, f"{rid}.npy"), "wb") as fh:
            fh.write(buf.getvalue())
    # Made-up bytes that are not an array.
    with open(os.path.join(folder, "12345.npy"), "wb") as fh:
        fh.write(b"not an array")
    parsed = read_signal_files(spark, folder)
    got = signal_samples(parsed).toPandas().sort_values(["recording_id", "sample_no"]).reset_index(drop=True)
    want = pdf.sort_values(["recording_id", "sample_no"]).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got["sample_no"].to_numpy() == want["sample_no"].to_numpy()).all()
    assert got[["x", "y", "z"]].isna().equals(want[["x", "y", "z"]].isna())
    assert signal_file_errors(parsed).count() == 1


def test_json_export_round_trip(spark, small_dir):
    back = accel.json_export(spark, small_dir)
    table = read_table(spark, small_dir, "accel_samples")
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_multi_partition_training_learns(spark):
    # Made-up, linearly separable points for the test.
    rng = np.random.default_rng(4)
    x = rng.normal(size=(800, 4))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(int)
    df = spark.createDataFrame([(row.tolist(), int(label)) for row, label in zip(x, y)],
                               "features array<double>, label int")
    data = nn.prepare(df, "label", sparse=False, partitions=4)
    assert data.rdd.getNumPartitions() > 1
    spec = nn.NetworkSpec(inputs=4, hidden=[8], outputs=2, activation="relu", optimizer="adam",
                          learning_rate=0.02, epochs=8, batch_size=16)
    params, history = nn.train(spark, data, spec, history=True)
    assert [r["epoch"] for r in history] == list(range(1, 9))
    assert history[-1]["loss"] < history[0]["loss"]
    assert nn.evaluate(spark, data, spec, params, sparse=False)[1] > 0.9


def test_health_stream_across_batches_in_any_order(spark, mid_dir, scratch):
    path, scored = vibration.train_health_model(spark, mid_dir)
    batch = scored.toPandas().set_index("recording_id")["score"].sort_index()
    pdf = read_table(spark, mid_dir, "vibration_samples").toPandas().sample(frac=1.0, random_state=7)
    folder = os.path.join(scratch, "shuffled_samples")
    os.makedirs(folder)
    for k, part in enumerate(np.array_split(pdf, 5)):
        spark.createDataFrame(part, schema=read_table(spark, mid_dir, "vibration_samples").schema) \
            .coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))
    flat = os.path.join(scratch, "shuffled_flat")
    os.makedirs(flat)
    for k, f in enumerate(files):
        os.link(f, os.path.join(flat, f"batch{k}.parquet"))
    from kestrel.sources.tables import SCHEMAS
    stream = spark.readStream.schema(SCHEMAS["vibration_samples"]).option("maxFilesPerTrigger", 1).parquet(flat)
    out, ck = os.path.join(scratch, "health_out"), os.path.join(scratch, "health_ck")
    for _ in range(2):
        scoring.run_available(scoring.health_stream(spark, stream, path), out, ck)
    got = spark.read.parquet(out).toPandas()
    assert got["recording_id"].is_unique
    got = got.set_index("recording_id")["score"].sort_index()
    assert list(got.index) == list(batch.index)
    assert np.allclose(got.to_numpy(), batch.to_numpy(), atol=1e-9)


def test_quality_at_larger_scale(spark, data_root):
    big = os.path.join(data_root, "sf0.1")
    preds = digits.digit_softmax_training(spark, big)
    n_train = digits.images(spark, big).where((F.col("subset") == "train") & F.col("label").isNotNull()).count()
    acc = preds.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    if n_train >= 800:
        assert acc >= 0.9
    scored = vibration.health_training(spark, big).toPandas()
    test = scored[(scored["split"] == "test") & scored["healthy"].notna()]
    healthy, broken = test[test["healthy"] == 1]["score"], test[test["healthy"] == 0]["score"]
    if len(test) >= 10:
        pairs = [1.0 if h > b else 0.5 if h == b else 0.0 for h in healthy for b in broken]
        assert sum(pairs) / len(pairs) >= 0.9


def test_ingest_merges_and_reruns_idempotently(spark, small_dir, scratch):
    target = os.path.join(scratch, "washer_tables")
    raw = read_table(spark, small_dir, "washer_readings")
    first = washer.ingest(spark, small_dir, target=target)
    n_clean = first.count()
    assert n_clean == first.select("reading_id").distinct().count()
    quarantine = spark.read.parquet(os.path.join(target, "quarantine"))
    n_bad = quarantine.count()
    assert set(r["reason"] for r in quarantine.select("reason").distinct().collect()) <= {
        "no_machine", "no_measure", "received_before_ts"}
    # Rerun on the same input: nothing changes.
    washer.ingest(spark, small_dir, target=target)
    assert spark.read.parquet(os.path.join(target, "clean")).count() == n_clean
    assert spark.read.parquet(os.path.join(target, "quarantine")).count() == n_bad
    # A later batch with new ids and already-known ids adds only the new readings.
    newer = raw.limit(5).withColumn("reading_id", F.col("reading_id") + F.lit(10 ** 12)) \
        .withColumn("machine_id", F.lit(7).cast("long")).withColumn("temperature", F.lit(90.0))
    washer.merge_readings(spark, newer.unionByName(raw.limit(5)), target)
    merged = spark.read.parquet(os.path.join(target, "clean"))
    assert merged.count() == n_clean + newer.where(F.col("received_at") >= F.timestamp_millis("ts")).count()
    assert merged.count() == merged.select("reading_id").distinct().count()


def test_stream_reads_table_folders(spark, mid_dir, scratch):
    folder = os.path.join(scratch, "as_folders")
    read_table(spark, mid_dir, "digit_images").repartition(3).write.parquet(
        os.path.join(folder, "digit_images.parquet"))
    stream = scoring.table_stream(spark, folder, "digit_images", max_files=1)
    out, ck = os.path.join(scratch, "folder_out"), os.path.join(scratch, "folder_ck")
    scoring.run_available(stream.select("image_id"), out, ck)
    assert spark.read.parquet(out).count() == read_table(spark, mid_dir, "digit_images").count()


def test_machine_health_summarises_scored_recordings(spark, mid_dir):
    got = vibration.machine_health(spark, mid_dir).toPandas()
    scored = vibration.health_training(spark, mid_dir).toPandas()
    recs = read_table(spark, mid_dir, "vibration_recordings").toPandas()
    assert got["n_recordings"].sum() == len(scored.merge(recs, on="recording_id"))
    assert got["mean_score"].between(0, 1).all() and got["latest_score"].between(0, 1).all()
    assert (got["n_broken"] <= got["n_recordings"]).all()


def test_spectral_peaks_match_direct_transform(spark, mid_dir):
    got = vibration.spectral_peaks(spark, mid_dir).toPandas()
    pdf = read_table(spark, mid_dir, "vibration_samples").toPandas().dropna(subset=["x", "y", "z"])
    n = np.arange(vibration.LENGTH)
    for rid, grp in pdf.groupby("recording_id"):
        grp = grp.sort_values("sample_no")
        mine = got[got["recording_id"] == rid]
        if len(grp) < vibration.LENGTH:
            assert mine.empty
            continue
        for axis in ("x", "y", "z"):
            s = grp[axis].to_numpy()[:vibration.LENGTH]
            power = [abs(sum(s * np.exp(-2j * np.pi * k * n / vibration.LENGTH))) ** 2
                     for k in range(1, vibration.LENGTH // 2 + 1)]
            best = sorted(range(len(power)), key=lambda i: (-power[i], i))[:3]
            rows = mine[mine["axis"] == axis].sort_values("rank")
            assert list(rows["k"]) == [i + 1 for i in best]
            assert np.allclose(rows["power_share"], [power[i] / sum(power) for i in best])


def test_title_groups_follow_strong_links(spark, mid_dir):
    groups = postings.title_similarity_groups(spark, mid_dir).toPandas()
    assert groups["title"].is_unique
    sizes = groups.groupby("group_title").size()
    assert (groups.set_index("group_title")["group_size"].groupby(level=0).first() == sizes).all()
    pairs = postings.title_cosine_pairs(spark, mid_dir).toPandas()
    strong = pairs[pairs["score"] >= 0.5]
    label = dict(zip(groups["title"], groups["group_title"]))
    assert all(label[a] == label[b] for a, b in zip(strong["title_a"], strong["title_b"]))


def test_confusion_matrix_counts_every_test_image(spark, mid_dir):
    path, _, _ = digits.save_softmax(spark, mid_dir)
    cm = digits.digit_confusion_matrix(spark, mid_dir, model_path=path).toPandas()
    preds = digits.digit_softmax_training(spark, mid_dir).toPandas()
    assert cm["n"].sum() == len(preds)
    assert cm[cm["label"] == cm["prediction"]]["n"].sum() == (preds["label"] == preds["prediction"]).sum()


def test_spectral_importances_sum_to_one(spark, mid_dir):
    imp = accel.spectral_importance(spark, mid_dir).toPandas()
    assert sorted(imp["feature"]) == sorted(["xa", "xb", "ya", "yb", "za", "zb"])
    assert abs(imp["importance"].sum() - 1) < 1e-9 and list(imp["rank"]) == list(range(1, 7))
