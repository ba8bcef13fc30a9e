"""Cleans a table of documents for language-model training and encodes what is left.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; it is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.contamination import is_contaminated, scan_for_benchmark
from kestrel.llm.line_dedup import remove_repeated_lines
from kestrel.llm.near_duplicates import near_duplicate_groups
from kestrel.llm.pieces import encode_pieces, model_bytes
from kestrel.llm.quality import keep_good_documents
from kestrel.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes repeated lines out; a document goes if that leaves it without a line that has a letter or digit."""
    cleaned = remove_repeated_lines(docs, removed="_removed")
    return (cleaned.where((F.col("_removed") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one with the smallest id.

    Documents are told apart by id and text, as ids can be null or repeated.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), "text"), doc_id="key")
    extra = groups.where(F.col("key") != F.col("component_id")).select("key.*").distinct()
    keyed = docs.withColumn("_hash", F.xxhash64("text"))
    kept = keyed.join(extra, (keyed["_hash"] == extra["hash"]) & keyed["doc_id"].eqNullSafe(extra["doc_id"]), "left_anti")
    return kept.dropDuplicates(["doc_id", "_hash"]).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark items make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return scan_for_benchmark(docs, benchmark, into="_leak").where(~is_contaminated("_leak")).select(docs.columns)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers, with the text that they decode to."""
    encoded = encode_pieces(docs.select("doc_id", "text"), model_bytes())
    return encoded.select("doc_id", (F.length("pieces.ids") / 4).cast("long").alias("n_tokens"), "pieces.ids", "pieces.decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the session's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
