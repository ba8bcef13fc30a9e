"""Hourly figures from streams, merged tables, service stops and readings before an event."""

import datetime
import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.plans import washer
from kestrel.sources.merged import MergedTable, newest
from kestrel.sources.tables import WASHER_MEASURES
from kestrel.streaming import washer as stream
from kestrel.streaming.scoring import table_stream


def _hours(rows):
    return sorted((r["machine_id"], r["hour_start"], r["measure"], r["n"], r["min"], round(r["mean"], 6), r["max"]) for r in rows)


def _add_file(df, folder):
    """Append one file to a table folder, as a delivery does."""
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_hourly_figures_do_not_depend_on_batches(spark, small_dir, scratch, order):
    """Three deliveries that overlap, in several orders, one run after each: repeats never count twice."""
    readings = washer.read_table(spark, small_dir, "washer_readings").where("reading_id % 7 < 5")
    cuts = [readings.where("reading_id % 3 < 2"), readings.where("reading_id % 3 > 0"), readings.where("reading_id % 5 = 0")]
    root = os.path.join(scratch, "hourly-" + "".join(map(str, order)))
    target, checkpoint = f"{root}/hours", f"{root}/checkpoint"
    for i in order:
        _add_file(cuts[i], f"{root}/washer_readings.parquet")
        result = stream.hourly_stream(spark, root, target, checkpoint)
    expected = stream.by_measure(stream.hourly_figures(readings))
    assert _hours(result.collect()) == _hours(expected.collect())
    table = stream.hours_table(spark, target)
    assert len(table.versions()) == 3
    stream.hourly_stream(spark, root, target, checkpoint)
    assert len(table.versions()) == 3, "a run without new readings adds nothing"


def test_lost_progress_of_the_last_batch_changes_nothing(spark, small_dir, scratch):
    """A stop after a batch is written, but before it is recorded, repeats the batch."""
    root = os.path.join(scratch, "hourly-stop")
    readings = washer.read_table(spark, small_dir, "washer_readings")
    _add_file(readings.where("reading_id % 2 = 0"), f"{root}/washer_readings.parquet")
    first = stream.hourly_stream(spark, root, f"{root}/hours", f"{root}/checkpoint").collect()
    os.remove(f"{root}/checkpoint/commits/0")
    os.remove(f"{root}/checkpoint/commits/.0.crc")
    _add_file(readings.where("reading_id % 2 = 1"), f"{root}/washer_readings.parquet")
    result = stream.hourly_stream(spark, root, f"{root}/hours", f"{root}/checkpoint").collect()
    assert len(result) > len(first)
    assert _hours(result) == _hours(stream.by_measure(stream.hourly_figures(readings)).collect())


def test_hourly_counts_sum_to_the_profile(spark, small_dir):
    sums = {(r["machine_id"], r["measure"]): r["n"] for r in
            stream.hourly_stream(spark, small_dir).groupBy("machine_id", "measure").agg(F.sum("n").alias("n")).collect()}
    profile = {(r["machine_id"], r["measure"]): r["n"] for r in washer.sensor_profile(spark, small_dir).collect() if r["n"]}
    assert sums == profile and {m for _, m in sums} == set(WASHER_MEASURES)


def test_merged_table_reads_copies_and_later_versions(spark, scratch):
    schema = spark.createDataFrame([], "k long, v string").schema
    table = MergedTable(spark, os.path.join(scratch, "merged"), schema, newest("k"))
    assert table.read().count() == 0

    def add(*rows, version=None):
        table.add(spark.createDataFrame(list(rows), schema), version)

    add((1, "a"), (2, "b"))
    add((2, "c"), (3, None))
    expected = [(1, "a"), (2, "c"), (3, None)]
    assert sorted(map(tuple, table.read().collect())) == expected
    assert sorted(map(tuple, table.write_whole().collect())) == expected
    add((2, "b"), version=0)  # an old version that is added again stays old
    assert sorted(map(tuple, table.read().collect())) == expected
    add((1, "d"))
    assert sorted(map(tuple, table.read().collect())) == [(1, "d"), (2, "c"), (3, None)]
    os.makedirs(f"{table.path}/whole/9-unfinished")
    assert sorted(map(tuple, table.read().collect())) == [(1, "d"), (2, "c"), (3, None)]
