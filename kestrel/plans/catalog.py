"""Schema inspection of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import SCHEMAS, read_table

TABLES = ("washer_readings", "accel_samples", "vibration_recordings", "vibration_samples",
          "job_postings", "newswires", "wire_topics", "digit_images")


def describe_schema(df: DataFrame, table_name: str) -> list[tuple]:
    """``(table_name, position, column_name, data_type, n_columns)`` for each stored column."""
    fields = df.schema.fields
    return [(table_name, i, f.name, f.dataType.simpleString(), len(fields)) for i, f in enumerate(fields)]


def table_schema_listing(spark: SparkSession, data_dir: str, tables=TABLES) -> DataFrame:
    """Columns of every input table with position, name, SQL type and the table's column count.

    Only Parquet footers are read; names are listed exactly as stored.
    """
    rows = []
    for name in tables:
        rows += describe_schema(read_table(spark, data_dir, name, check=name in SCHEMAS), name)
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, n_columns int")
