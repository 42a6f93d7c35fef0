"""Named corpus jobs over a data folder.

Each takes the session and a folder with the Parquet tables ``documents`` (doc_id,
text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id,
embedding), and returns a DataFrame over all documents or vectors.  Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .centroids import cluster_vectors
from .decontamination import find_leaks
from .exact_dedup import find_exact_copies
from .language import fit_languages, label_languages
from .licenses import scan_licenses
from .line_dedup import drop_repeated_lines
from .near_duplicates import near_duplicate_classes
from .personal_data import find_personal_data
from .quality import select_quality
from .ranked_search import rank_documents
from .sentence_pieces import encode_documents
from .token_counts import count_tokens
from .toxicity import fit_toxicity, score_toxicity

#: Kinds of personal data that are always looked for.
BASE_KINDS = ("email", "ip", "card", "phone")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2048."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in each document, its spans, and a digest of the spans of the base kinds."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda some: F.array_join(F.transform(some, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    base = F.filter(spans, lambda x: x["kind"].isin(*BASE_KINDS))
    found = find_personal_data(table(spark, data_dir, "documents"))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(text(base), 256).alias("base_sha256"), text(spans).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document, named by its first document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document, with the places of the phrases that name them."""
    found = scan_licenses(table(spark, data_dir, "documents"))
    named = F.filter("spans", lambda x: x["phrase"])
    labels = lambda some: F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda x: x["label"]))), ",")
    starts = F.transform(named, lambda x: x["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("spans")).alias("labels"), F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth whose labels are kept for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four fifths."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id")))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the SentencePiece ids of each document, and a digest of the text decoded from them."""
    encoded = encode_documents(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages that an earlier one has, and how many lines went."""
    return drop_repeated_lines(table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that importance resampling chooses for their quality, with their weights."""
    return select_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy that stays of all with the same text."""
    return find_exact_copies(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or with other numbers, names or units."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, learned from the stored languages of two thirds; a document without doc_id isn't held out."""
    docs = table(spark, data_dir, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = label_languages(docs, fit_languages(docs.filter(~held)))
    return found.select("doc_id", held.alias("held_out"), F.col("lang").alias("lang_pred"), F.col("share").alias("score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster, its squared distance, the inertia of its cluster and of all, and a digest of the centroid."""
    found = cluster_vectors(table(spark, data_dir, "embeddings"))
    clusters = found.groupBy("cluster", "centroid").agg(F.sum("distance").alias("cluster_inertia")).drop("centroid")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    total = found.agg(F.sum("distance")).scalar()
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), digest.alias("centroid_sha256"))  # a row a cluster
