"""The corpus jobs: each reads tables under ``data_root`` and runs one operator over all of them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.llm import (
    chat, decontaminate, filter_audit, language_model, mixing, quality, secret_scan, simhash, token_alignment, tokens, toxicity, warc,
)
from verdure.llm import language_id as languages
from verdure.llm.common import crc_remainder
from verdure.sources.tables import read_table


def quality_rules(spark: SparkSession, data_root: str) -> DataFrame:
    """Text counts and quality verdict of every document."""
    return quality.quality_report(read_table(spark, data_root, "documents"), read_table(spark, data_root, "labels"))


def credential_spans(spark: SparkSession, data_root: str) -> DataFrame:
    """Positions of credentials in every document."""
    return secret_scan.secret_report(read_table(spark, data_root, "documents"))


def simhash_groups(spark: SparkSession, data_root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.similar_documents(read_table(spark, data_root, "documents"))


def token_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Tokens of every document in the vocabulary of ``word_bpe_49k.json``, found in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.count_tokens(read_table(spark, data_root, "documents"), path)


def benchmark_overlap(spark: SparkSession, data_root: str) -> DataFrame:
    """Documents that hold benchmark items, with the edit distance of each."""
    return decontaminate.find_items(read_table(spark, data_root, "documents"), read_table(spark, data_root, "benchmark"))


def language_model_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Log probability of every document under a model of the documents that are not held out."""
    docs = read_table(spark, data_root, "documents")
    held_out = crc_remainder(F.col("doc_id"), 5) == 1
    model = language_model.train(docs.where(~held_out))
    scored = language_model.with_scores(docs.select("doc_id", "text"), model)
    return scored.select("row.doc_id", "n_tokens", "n_known", "base_score", "score").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that are not held out."""
    docs, labels = read_table(spark, data_root, "documents").select("doc_id", "text"), read_table(spark, data_root, "labels")
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    model = toxicity.learn(docs, labels.where(~held_out))
    scored = toxicity.with_toxicity(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_id(spark: SparkSession, data_root: str) -> DataFrame:
    """Language of every document, learnt from the documents that are not held out."""
    docs = read_table(spark, data_root, "documents").select("doc_id", "text", "lang")
    held_out = crc_remainder(F.col("doc_id"), 3) == 1
    samples = languages.sample_languages(docs.where(~held_out))
    found = languages.with_language(docs.select("doc_id", "text"), samples).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def chat_perspectives(spark: SparkSession, data_root: str) -> DataFrame:
    """Every conversation as a training text for each of its speakers."""
    return chat.rotate_perspectives(read_table(spark, data_root, "conversations"))


def source_mixing(spark: SparkSession, data_root: str) -> DataFrame:
    """Which documents a training run uses in which epoch and order, small sources up to twice."""
    docs = read_table(spark, data_root, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).drop("text")


def vocabulary_alignment(spark: SparkSession, data_root: str) -> DataFrame:
    """How the tokens of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` overlap in every document; both lie in TOKENIZER_DIR."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    slices = token_alignment.align_texts(read_table(spark, data_root, "documents"), *paths, hashed=True)
    found = token_alignment.with_counts(slices, token_alignment.write_pairs(token_alignment.count_pairs(slices)))
    return found.select(F.col("id").alias("doc_id"), *token_alignment.FOUND, F.col("groups").alias("groups_sha256"))


def page_archives(spark: SparkSession, data_root: str) -> DataFrame:
    """Write all pages to web archives, read these back, and describe the payload of every record."""
    pages = read_table(spark, data_root, "pages")
    records = warc.payload_summary(warc.read_archives(warc.write_archives(pages, "page_id", "url", "html")))
    number = lambda name: F.col(name).cast(pages.schema["page_id"].dataType)
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "intact"
    )


def filter_interactions(spark: SparkSession, data_root: str) -> DataFrame:
    """What five text filters remove at each step of all their orders, per language."""
    facts = filter_audit.text_filters(read_table(spark, data_root, "documents"), read_table(spark, data_root, "labels"))
    return filter_audit.audit(facts, {name: F.col(name) for name in "ABCDE"}, F.col("part"), F.col("good"), F.col("toxic"))
