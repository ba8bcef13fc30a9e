"""Spectrum changes between recordings and weighted digit templates against NumPy."""

import datetime

import numpy as np
import pytest

from kestrel.plans import digits, vibration
from kestrel.sources.tables import SCHEMAS, read_table


def test_templates_equal_the_matrix_expression(spark, tmp_path):
    rng = np.random.default_rng(2)
    labels = [0, 0, 0, 3, 3, 9]  # digit 9 has one image, most digits have none
    table = rng.integers(0, 256, (6, 784)) * (rng.random((6, 784)) < 0.3)
    rows = [(i, "train", label, p.tolist()) for i, (label, p) in enumerate(zip(labels, table))]
    rows += [(7, "test", 3, [255] * 784), (8, "train", None, [255] * 784), (9, "train", 3, [255] * 783), (10, "train", 3, None)]
    spark.createDataFrame(rows, SCHEMAS["digit_images"]).write.parquet(f"{tmp_path}/digit_images.parquet")
    u, w = table / 255, np.eye(10)[labels]
    s = np.stack([u[w[:, d] == 1].mean(axis=0) if w[:, d].any() else np.zeros(784) for d in range(10)], axis=1)
    weights = w * (u @ s)
    m = u.T @ weights
    got = digits.digit_weighted_templates(spark, str(tmp_path)).collect()
    assert {(r["digit"], r["j"]) for r in got} == {(d, j) for j, d in zip(*np.nonzero(m))}
    for r in got:
        assert r["weighted_sum"] == pytest.approx(m[r["j"], r["digit"]])
        assert r["template"] == pytest.approx(m[r["j"], r["digit"]] / weights[:, r["digit"]].sum()) and 0 < r["template"] <= 1 + 1e-12
        assert r["total"] == pytest.approx(m.sum())
        assert r["digit"] != 9 or r["template"] == pytest.approx(u[5, r["j"]])


def test_change_of_hand_made_recordings(spark, tmp_path):
    """Made-up signals: equal ones, a louder one, a constant one, a short one and other sample rates."""
    rng = np.random.default_rng(4)
    base, other = rng.normal(size=(600, 3)), rng.normal(size=(520, 3))
    signals = {1: base, 2: base, 3: 2 * base, 4: other[:500], 5: other, 6: np.ones((512, 3)), 7: base, 8: base, 9: other}
    machine = {7: (1, 200), 8: (2, 100)}
    start = datetime.datetime(2024, 1, 1)
    recordings = [(i, machine.get(i, (1, 100))[0], start + datetime.timedelta(hours=i // 2), 1, machine.get(i, (1, 100))[1]) for i in range(1, 9)]
    samples = [(i, n, *map(float, v)) for i, s in signals.items() for n, v in enumerate(s)]
    samples.append((2, 600, None, 1.0, 1.0))
    spark.createDataFrame(recordings, SCHEMAS["vibration_recordings"]).write.parquet(f"{tmp_path}/vibration_recordings.parquet")
    spark.createDataFrame(samples, SCHEMAS["vibration_samples"]).repartition(3).write.parquet(f"{tmp_path}/vibration_samples.parquet")
    got = {(r["recording_id"], r["axis"]): r for r in vibration.spectrum_change(spark, str(tmp_path)).collect()}
    assert {(i, r["previous_id"]) for (i, _), r in got.items()} == {(2, 1), (3, 2), (5, 3), (6, 5)} and len(got) == 12
    for i, axis in enumerate("xyz"):
        a, b = (np.abs(np.fft.rfft(s[:512, i])[1:]) for s in (base, other))
        assert (got[2, axis]["correlation"], got[2, axis]["rms_change"]) == (pytest.approx(1), 0)
        assert got[3, axis]["correlation"] == pytest.approx(1) and got[3, axis]["rms_change"] == pytest.approx(np.sqrt((a * a).mean()))
        assert got[5, axis]["correlation"] == pytest.approx(np.corrcoef(2 * a, b)[0, 1])
        assert got[6, axis]["correlation"] is None and got[6, axis]["rms_change"] == pytest.approx(np.sqrt((b * b).mean()))


def test_changes_cover_all_but_first_recordings(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = vibration.spectrum_change(spark, tables).toPandas()
    assert len(got) and not got.duplicated(["recording_id", "axis"]).any() and got["correlation"].between(-1, 1).all()
    with_spectrum = vibration.amplitudes(vibration.samples(spark, tables)).select("recording_id")
    listed = read_table(spark, tables, "vibration_recordings").join(with_spectrum, "recording_id")
    series = listed.select("machine_id", "sample_rate_hz").distinct().count()
    assert got["recording_id"].nunique() == listed.count() - series


def test_short_recordings_have_no_features(spark):
    rows = [(1, n, 0.1 * n, 1.0, float(n % 7)) for n in range(512)] + [(2, n, 1.0, 2.0, 3.0) for n in range(511)]
    features = vibration.feature_rows(spark.createDataFrame(rows, SCHEMAS["vibration_samples"])).collect()
    assert [r["recording_id"] for r in features] == [1, 1, 1]
