"""The corpus operators as jobs over stored tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (best_matches, language_id, line_dedup, mixing, near_vectors, ngram_join, packing, quality,
                          repeated_spans, sharding, url_filter)
from lodestar.sources.tables import read_table

#: Host, path and verdict of the rules applied to crawled pages.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when the sources are mixed by the weights 5, 2, 1."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, tokens and rows."""
    shards = sharding.assign_shards(read_table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    judged = quality.judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2,048 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = read_table(spark, data_dir, "documents")
    model = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_join.ngram_join(read_table(spark, data_dir, "documents"))


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat another line of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def repeats_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    found = repeated_spans.cut_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def best_embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the highest product, in steps of 1/64 a component."""
    rows = read_table(spark, data_dir, "embeddings").select(
        "vec_id", best_matches.scaled(F.col("embedding"), 64.0).alias("vector"), (F.col("vec_id") % 20 == 0).alias("is_query"))
    return best_matches.best_matches(rows, k=20)
