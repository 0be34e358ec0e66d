"""Runnable jobs over the corpus tables: each takes a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.llm import decontamination, language_id, personal_data, pieces, repeated_text, simhash, suffix_tree_lm, token_files, top_k, toxicity, warc


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer(file: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def piece_round_trip(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.piece_digests(_table(spark, base, "documents"), _tokenizer("piece_bpe_32k.model", tokenizers))


def token_id_files(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token-id files and list them as read back."""
    return token_files.token_files(_table(spark, base, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as compressed WARC files and list the records as read back."""
    return warc.archive_pages(_table(spark, base, "pages"))


def toxicity_model(spark: SparkSession, base: str, documents: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled ``documents``, without the held-out fold."""
    return toxicity.fit(documents, _table(spark, base, "labels").where(~toxicity.held_out()))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those the model never learned from."""
    documents = _table(spark, base, "documents")
    scored = toxicity.score_documents(documents, toxicity_model(spark, base, documents))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "starts", "ends")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, base, "documents"), shingle=3, max_bits=3)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, with up to a fifth of its words edited."""
    return decontamination.find_items(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a model of those that are not held out."""
    documents = _table(spark, base, "documents")
    held_out = suffix_tree_lm.held_out()
    scored = suffix_tree_lm.score(documents, *suffix_tree_lm.fit(documents.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, base: str, every: int = 50) -> DataFrame:
    """The five best matches among all vectors for those whose id is divisible by ``every``."""
    vectors = top_k.quantized(_table(spark, base, "embeddings"))
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k=5)


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed forms, and all spans."""
    return personal_data.span_report(_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes and more from earlier ones."""
    return repeated_text.without_repeats(_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; ``held_out`` marks those the models never learned from."""
    documents = _table(spark, base, "documents")
    models = language_id.fit(documents.where(~language_id.held_out()))
    return language_id.identify(documents, models).select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "rejected")
