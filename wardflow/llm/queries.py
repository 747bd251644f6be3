"""Corpus queries with production settings; each takes ``(spark, base_dir)`` and reads whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import session
from wardflow.llm import (counts, leaks, maintext, merkle, mixing, neardup, packing, personal, ranking, repeats,
                          tokenfile, topk, toxicity)
from wardflow.llm.tables import table
from wardflow.llm.tokens import tokenizer_path


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on labels outside the held-out third."""
    docs = table(spark, base_dir, "documents")
    return toxicity.toxicity_scores(docs, toxicity.fit(docs, table(spark, base_dir, "labels")))


def repeated_paragraphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paragraphs that occur in several places, and which occurrences to remove."""
    return repeats.repeated_paragraphs(table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, word replacements included."""
    return leaks.leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 2048 tokens."""
    return packing.pack(table(spark, base_dir, "documents"), tokenizer_path())


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document, plain or disguised."""
    return personal.personal_data(table(spark, base_dir, "documents"))


def token_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to a Simple-8b file and describe each document read back."""
    target = session.new_run_dir(spark, "token_file")
    tokenfile.write(table(spark, base_dir, "documents"), target, tokenizer_path())
    return tokenfile.checksums(tokenfile.read(spark, target))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector, by integer inner product."""
    return topk.nearest(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return maintext.page_texts(table(spark, base_dir, "pages"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return counts.token_counts(table(spark, base_dir, "documents"), tokenizer_path())


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles overlap by 80 percent or more."""
    return neardup.near_duplicates(table(spark, base_dir, "documents"), width=2)


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle manifest of all documents, and whether a copy with edited texts still verifies.

    In the checked copy, one document in five has its text's A-Z lower-cased.
    """
    docs = table(spark, base_dir, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    edited = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    copy = F.when(edited, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    proofs = merkle.manifest(merkle.document_leaves(docs, claimed={"text": copy}))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), ""), 256)
        .alias("proof_sha256"),
        merkle.fold(F.col("claimed"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    return ranking.best_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return mixing.text_scores(table(spark, base_dir, "documents"), held_out)
