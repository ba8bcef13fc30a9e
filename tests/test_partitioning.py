"""Results of order-dependent and exact jobs do not depend on how the data is partitioned."""

import pytest

from compare import rows
from kestrel.plans import postings, washer


@pytest.mark.parametrize("job", [washer.window_features_global, washer.box_plot_stats, washer.global_row_index,
                                 postings.title_recommendations])
def test_same_result_for_any_partition_count(spark, mid_dir, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows(job(spark, mid_dir).toPandas(), 9))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
