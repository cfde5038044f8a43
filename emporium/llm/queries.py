"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (decontamination, divergence, exact_dedup, language_id, near_dedup, piecewise_hash, pieces,
                          quality, ranked_search, token_counts, token_ids)
from emporium.llm.storage import stored
from emporium.session import run_folder


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 3


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, start (word) and similarity."""
    return decontamination.find_leaks(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def text_quality(spark: SparkSession, source: str) -> DataFrame:
    """Perplexity of every document and whether it is good enough to keep.

    Trusted text is what the labels call good and not toxic.
    """
    docs = _table(spark, source, "documents")
    # Sorted ids take little room, so that the planner can see how small the table is.
    trusted = stored(_table(spark, source, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
                     .orderBy("doc_id"), "trusted-ids")
    scored = quality.classify_quality(docs, docs.join(trusted, "doc_id", "left_semi"))
    return scored.select("doc.doc_id", "perplexity", "threshold", F.col("good").alias("kept"))


def piece_ids(spark: SparkSession, source: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    coded = pieces.encode_documents(_table(spark, source, "documents").select("doc_id", "text"), model)
    return coded.select("doc.doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                        pieces.decode_ids(F.col("token_ids"), model).alias("decoded"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones; ``und`` if none is."""
    docs = _table(spark, source, "documents")
    model = language_id.fit_if_labelled(docs.where(_remainder() != 1))
    found = docs.select("doc_id", language_id.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", F.coalesce(_remainder() == 1, F.lit(False)).alias("held_out"),
                        F.col("found.language").alias("lang_pred"), "found.score")


def token_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Totals for every context limit, from the token counts of all documents."""
    count = token_counts.token_count(F.col("text"), _tokenizer("word_bpe_49k.json"))
    return token_counts.length_report(_table(spark, source, "documents").select(count.alias("n_tokens")))


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    groups = exact_dedup.exact_copies(_table(spark, source, "documents").select("doc_id", "text"))
    return groups.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document's component of texts that share 85 % of their shingles."""
    found = near_dedup.near_copies(_table(spark, source, "documents"), 0.85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def token_id_files(spark: SparkSession, source: str) -> DataFrame:
    """Write the token ids of all documents, and describe each document from the files."""
    folder = run_folder(spark, "token-ids")
    token_ids.write_token_ids(_table(spark, source, "documents"), _tokenizer("word_bpe_49k.json"), folder)
    return token_ids.read_token_ids(spark, folder)


def ranked_documents(spark: SparkSession, source: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.best_documents(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def source_divergence(spark: SparkSession, source: str) -> DataFrame:
    """Distances between the sources of each language, and the words each source favours."""
    return divergence.source_divergence(_table(spark, source, "documents"))


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return piecewise_hash.edit_tolerance(_table(spark, source, "documents"))
