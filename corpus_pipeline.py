"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. All but the last return the columns of ``docs``. ``run``
writes each stage's result to the shared folder and reads it back.

Rows that share both doc_id and text are one document: they are kept or dropped
together. Other texts under the same doc_id, or without one, are documents of
their own. NULL texts count as empty, and columns beyond doc_id, text, lang, source and
n_chars pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import mixing, near_duplicates, packing, quality, repeated_passages
from shelfmark.llm.queries import word_vocabulary
from shelfmark.sources.store import cut_lineage


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` whole, as ``document``, with ``key``: one number for each pair of doc_id and text.

    It is the doc_id itself, save for further texts under the same doc_id and for
    rows without one: they get hashes from 2^62 on, behind the usual ids.
    """
    rows = docs.select(F.struct("*").alias("document")).withColumn("id", F.col("document.doc_id").cast("long")).withColumn(
        "hash", F.xxhash64(F.coalesce("document.text", F.lit(""))))
    further = F.shiftrightunsigned(F.xxhash64("id", "hash"), 2).bitwiseOR(F.lit(1 << 62))
    shared = cut_lineage(rows.filter("id is not null").groupBy("id").agg(
        F.min("hash").alias("first"), F.max("hash").alias("last")).filter("first < last").drop("last"), "shared-ids")
    if shared.isEmpty():
        return rows.select("document", F.coalesce("id", further).alias("key"))
    own = F.col("id").isNotNull() & F.coalesce(F.col("first") == F.col("hash"), F.lit(True))
    return rows.join(shared, "id", "left").select("document", F.when(own, F.col("id")).otherwise(further).alias("key"))


def _by_key(keyed: DataFrame) -> DataFrame:
    """What the operators read of a document, under its key as doc_id."""
    return keyed.select(F.col("key").alias("doc_id"), "document.text", "document.lang", "document.source")


def _of_keys(keyed: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is among the doc_ids of ``decided``."""
    return keyed.join(decided.select(F.col("doc_id").alias("key")).distinct(), "key", "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    keyed = _keyed(docs)
    return _of_keys(keyed, quality.judge_documents(_by_key(keyed)).filter("kept")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near-duplicates."""
    keyed = _keyed(docs)
    kept = cut_lineage(near_duplicates.near_duplicates(_by_key(keyed)).filter("kept").groupBy("doc_id").agg(
        F.count("*").alias("rows")), "kept-documents")
    again = kept.filter("rows > 1")
    once = _of_keys(keyed, kept.filter("rows = 1"))
    if not again.isEmpty():
        once = once.unionByName(_of_keys(keyed, again).dropDuplicates(["key"]))
    return once.select("document.*")


def _whole_characters(kept: Column) -> Column:
    """The text of UTF-8 bytes, without bytes of characters that were cut apart."""
    character = r"([\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})|[\x80-\xFF]"
    one_by_byte = F.regexp_replace(F.decode(kept, "ISO-8859-1"), character, "$1")
    return F.decode(F.encode(one_by_byte, "ISO-8859-1"), "UTF-8")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that stand in several places; characters cut in half go too."""
    cut = repeated_passages.remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, _whole_characters(F.col("kept"))).otherwise(F.col("document.text"))
    out = cut.select("document", text.alias("left"))
    changed = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("left").cast(docs.schema["n_chars"].dataType)
    return out.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents so that the sources reach their target weights."""
    keyed = _keyed(docs)
    copies = mixing.mix_sources(_by_key(keyed)).groupBy(F.col("doc_id").alias("key")).agg(
        F.max("copies").alias("copies")).filter("copies > 0")
    return keyed.join(copies, "key").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every piece of a document, and its place in a sequence."""
    return packing.tokenize_and_pack(docs, word_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
