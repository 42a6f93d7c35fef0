"""Prepares a text corpus for training: selects, deduplicates, decontaminates and encodes its documents.

Each stage takes the documents that the one before kept.  Between stages the
documents are written as Parquet, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.decontamination import find_leaks
from cardmart.llm.jobs import table, tokenizer_file
from cardmart.llm.line_dedup import drop_repeated_lines
from cardmart.llm.near_duplicates import near_duplicate_classes
from cardmart.llm.quality import accept_quality
from cardmart.llm.sentence_pieces import encode_documents
from cardmart.session import scratch_dir


def keep(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose doc_id is (left_semi) or isn't (left_anti) among the ids; a null id equals a null."""
    ids = ids.select(F.col("doc_id").alias("_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_id"]), how)


def select_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of low quality.  Null and empty texts stay, as do all documents if no labels of both kinds exist."""
    return keep(docs, accept_quality(docs, table(spark, sf_dir, "labels")))


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes passages that an earlier document has, and documents of which no word is left then.

    Null and empty texts, and rows that repeat one document, stay as they are.  ``n_chars`` follows a shorter text.
    """
    cut = drop_repeated_lines(docs).filter(F.when(F.col("removed_lines") > 0, F.col("text").rlike(r"[\p{L}\p{N}]")).otherwise(True))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates, once when its row is repeated.

    Where passages were deleted before, a near copy may have little left that resembles its original.  So documents with
    another text than the stored one are compared in both forms, and either form can make them a duplicate.  Null and empty texts and rows
    without doc_id are never duplicates.
    """
    stored, digest = table(spark, sf_dir, "documents").select("doc_id", "text"), F.xxhash64("text").alias("digest")
    was, now = stored.select("doc_id", digest), docs.select("doc_id", digest)
    shorter = was.join(now, "doc_id").filter(was["digest"] != now["digest"]).select("doc_id")
    folder = scratch_dir(spark, "stored-texts")  # found once, read twice
    stored.join(shorter, "doc_id", "left_semi").write.parquet(folder)
    both = docs.select("doc_id", "text", F.lit(0).alias("form")).union(spark.read.schema(stored.schema).parquet(folder).withColumn("form", F.lit(1)))
    name = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "form")).alias("doc_id")
    classes = near_duplicate_classes(both.select(name, "text"))
    later = classes.filter(F.col("class_id.doc_id") < F.col("doc_id.doc_id")).select("doc_id.doc_id").distinct()
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("own")
    # Joined by doc_id alone, the rows needn't move again for the repeated ones to meet.
    kept = docs.join(later, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), digest, own)
    return kept.dropDuplicates(["id", "digest", "own"]).select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item; null and empty texts hold none."""
    return keep(docs, find_leaks(docs, table(spark, sf_dir, "benchmark")), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to; a null or empty text has the end id only."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", select_good),
    ("line dedup", drop_repeats),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; an empty table stays empty."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
