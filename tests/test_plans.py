"""Physical plans of the large-table jobs: no cartesian products, no row-at-a-time
Python, no exchange that moves a whole table into one partition, and filters and
column pruning at the scan."""

import contextlib
import io

import pytest

from kestrel.plans import accel, postings, washer


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = {
    "sensor_profile": washer.sensor_profile,
    "global_row_index": washer.global_row_index,
    "window_features": washer.window_features,
    "window_features_global": washer.window_features_global,
    "box_plot_stats": washer.box_plot_stats,
    "title_cosine_pairs": postings.title_cosine_pairs,
    "posting_rake_keywords": postings.posting_rake_keywords,
    "dft_spectrum": accel.dft_spectrum,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_single_partition_or_cartesian(spark, mid_dir, name):
    plan = _plan(JOBS[name](spark, mid_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_global_aggregate_merges_only_partial_results(spark, mid_dir):
    plan = _plan(washer.correlation_matrix(spark, mid_dir))
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    # The one single-partition exchange carries one partial aggregate row per partition.
    assert plan.count("SinglePartition") == 1 and "partial_covar_pop" in plan


def test_time_slice_pushes_range_to_scan(spark, mid_dir):
    plan = _plan(washer.time_slice(spark, mid_dir))
    assert "GreaterThan(ts,1706745600000)" in plan and "LessThanOrEqual(ts,1706749200000)" in plan


def test_profile_reads_only_needed_columns(spark, mid_dir):
    plan = _plan(washer.sensor_profile(spark, mid_dir))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "status" not in scan and "received_at" not in scan
    assert "IsNotNull(machine_id)" in plan
