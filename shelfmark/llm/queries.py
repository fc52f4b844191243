"""Thin jobs ``(spark, tables_dir) -> DataFrame`` over whole tables: each
applies one operation of this package and derives digest columns from it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import (embedding_duplicates, language_id, mixing, near_duplicates,
                           packing, phrases, quality, repeated_passages, token_counts, url_filter,
                           web_archives)

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_documents(_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 5 : 2 : 1 by source takes of every document."""
    mix = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    pieces = packing.tokenize(_table(spark, tables_dir, "documents"), word_vocabulary())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length",
                                      F.crc32("ids").alias("ids_crc32")))


def word_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), k=4)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    left = repeated_passages.remove_repeated_passages(docs)
    return left.select("document.doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), rules)


def token_count_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram token counts of every document."""
    return token_counts.count_tokens(
        _table(spark, tables_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its WARC record tells it, in order of URL and time."""
    captures = web_archives.archive_pages(_table(spark, tables_dir, "pages"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.filter(~held_out))
    found = language_id.predict(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "accepted")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return embedding_duplicates.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def mined_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))
