"""Declared schemas of the raw input tables and a reader that enforces them.

Reading with a declared schema means a producer that changes a column's type
is caught at the scan instead of surfacing as wrong numbers later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WASHER_MEASURES = ("temperature", "hardness", "flowrate", "voltage", "frequency", "speed")

SCHEMAS: dict[str, T.StructType] = {
    "washer_readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *[T.StructField(m, T.DoubleType()) for m in WASHER_MEASURES],
        T.StructField("status", T.StringType()),
    ]),
    "site_readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("power_w", T.DoubleType()),
    ]),
    "accel_samples": T.StructType([
        T.StructField("recording_id", T.LongType()),
        T.StructField("sample_no", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("class", T.IntegerType()),
    ]),
    "vibration_recordings": T.StructType([
        T.StructField("recording_id", T.LongType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("healthy", T.IntegerType()),
        T.StructField("sample_rate_hz", T.IntegerType()),
    ]),
    "vibration_samples": T.StructType([
        T.StructField("recording_id", T.LongType()),
        T.StructField("sample_no", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]),
    "job_postings": T.StructType([
        T.StructField("job_id", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in (
            "agency", "posting_type", "num_positions", "business_title", "civil_service_title",
            "job_category", "full_time_part_time", "salary_range_from", "salary_range_to",
            "salary_frequency", "work_location", "job_description", "minimum_qual_requirements",
            "preferred_skills", "additional_information", "posting_date", "posting_updated")],
    ]),
    "newswires": T.StructType([
        T.StructField("wire_id", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("desk", T.StringType()),
        T.StructField("topic", T.IntegerType()),
        T.StructField("headline", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "wire_topics": T.StructType([
        T.StructField("topic_id", T.IntegerType()),
        T.StructField("topic_name", T.StringType()),
    ]),
    "digit_images": T.StructType([
        T.StructField("image_id", T.LongType()),
        T.StructField("subset", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one table of ``data_dir`` as Parquet.

    With ``check`` the file's own schema must match the declared one by name
    and type (nullability aside); a mismatch raises before any data is read.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    declared = SCHEMAS.get(name)
    if check and declared is not None:
        found = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        wanted = [(f.name, f.dataType.simpleString()) for f in declared.fields]
        if found != wanted:
            raise ValueError(f"{name}: stored schema {found} does not match the declared {wanted}")
    return df
