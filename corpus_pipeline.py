"""From raw documents to packed training sequences.

STAGES are applied in order. Each takes what the one before it kept, as a DataFrame read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treevote.llm import packing, quality_cnn, secret_forest, shingle_join, winnowing
from treevote.llm.queries import rank_file
from treevote.session import new_output_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the byte network, trained on the labels of the folder, scores at 0.5 or more."""
    net = quality_cnn.train(docs, read_table(spark, data_dir, "labels"))
    return quality_cnn.score_quality(docs, net).where("score >= 0.5").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group that shared shingles connect, the document with the smallest doc_id; equal rows count once.

    Rows without a doc_id belong to no group and stay.
    """
    groups = shingle_join.link_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = winnowing.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in the place of each secret and n_chars counted anew where there was one."""
    path = "source" if "source" in docs.columns else None
    forest = secret_forest.train(secret_forest.label_findings(secret_forest.find_candidates(docs, path)))
    clean = secret_forest.redact(secret_forest.find_secrets(docs, forest, path))
    return clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of 1024 tokens, with their token ids."""
    return packing.pack(docs, rank_file(), keep=["doc_id"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret removal", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder; each result is a table in the work folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
