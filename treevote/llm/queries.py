"""The operators with production settings, each over the whole of its table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treevote.llm import (
    byte_shards,
    exact_whitening,
    license_rules,
    line_crf,
    packing,
    pii_disclosure,
    quality_cnn,
    secret_forest,
    shingle_join,
    warc_chunks,
    winnowing,
)
from treevote.session import new_output_dir, read_table

#: Remainder of crc32(doc_id) by 4 whose labels no model sees.
HELD_OUT = 2


def rank_file() -> str:
    """The rank file of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out() -> Column:
    """Whether a document's labels are set aside for measuring; a null doc_id's are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the byte network, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    net = quality_cnn.train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = quality_cnn.score_quality(docs, net, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether it stays by its share of content lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    field = line_crf.train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return line_crf.keep_content(docs, field, keep=["doc_id"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand inside a passage of a benchmark item, and the items they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = winnowing.find_leaks(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into pieces of training sequences of 1024 tokens, with a checksum of each piece's ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.pack(docs, rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with the confidence of the best one as score."""
    found = license_rules.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    by_phrase = F.transform("phrases", lambda p: p["label"])
    by_rule = F.transform("detections", lambda d: d["label"])
    best = F.array_max(F.transform("detections", lambda d: d["confidence"]))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("phrases", F.lit(0).cast("long"), lambda total, p: total + p["places"]).alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first_word"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["last_word"])).alias("last_word"),
        listed(by_phrase).alias("base_labels"),
        listed(F.concat(by_phrase, by_rule)).alias("labels"),
        F.greatest(F.coalesce(best, F.lit(0.0)), F.when(F.size("phrases") > 0, license_rules.PHRASE_CONFIDENCE).otherwise(0.0)).alias("score"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of candidates and places of likely secrets in every document; the forest learns from clear cases."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    forest = secret_forest.train(secret_forest.label_findings(secret_forest.find_candidates(docs, "source")))
    found = secret_forest.find_secrets(docs, forest, "source")
    return found.select("doc_id", "n_candidates", F.size("secrets").cast("long").alias("n_secrets"), "secrets")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives in the work folder and tells, from the archives, what each record holds."""
    files = warc_chunks.write_archives(warc_chunks.plan_records(read_table(spark, data_dir, "pages")), new_output_dir(spark, "warc"))
    whole = warc_chunks.read_chunks(files).where("last")
    return whole.select("page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, by the smallest doc_id in it."""
    return shingle_join.link_documents(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document by kind, and all spans including the terms that disclose it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii_disclosure.find_personal_data(docs, keep=["doc_id"])
    kinds = F.array(*map(F.lit, pii_disclosure.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] < len(pii_disclosure.KINDS) - 1)
    places = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(places, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(pii_disclosure.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding on its four widest components, each scaled to variance 1, and its exact distance from the mean."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fitted = exact_whitening.fit(rows, count=4)
    values = exact_whitening.whiten(rows, fitted, keep=["vec_id"]).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return values.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(float(fitted.identity_error)).alias("identity_error"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in 40 shards of nearly equal bytes, with a checksum of its text."""
    placed = byte_shards.assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), 40)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
