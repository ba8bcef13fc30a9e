import os

from kestrel.__main__ import main


def test_runner_writes_job_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "cli_time_extent")
    main(["washer.time_extent", small_dir, out])
    got = spark.read.parquet(out)
    assert got.columns == ["machine_id", "n", "first_ts", "last_ts"] and got.count() > 0
