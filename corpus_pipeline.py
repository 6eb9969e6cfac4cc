"""Clean and mix a text corpus: the stages that turn the table of documents into training data.

Every stage takes (spark, docs, data_root) and returns a table.  ``run`` writes each result to the
shared folder and hands it to the next stage, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdure.llm import decontaminate, mixing, quality, secret_scan, simhash
from verdure.llm.common import stored
from verdure.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents that pass the base rules and the learnt cutoffs."""
    return quality.keep_good(docs, read_table(spark, data_root, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_items(docs, read_table(spark, data_root, "benchmark"))


def secret_removal(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """All documents, with credentials replaced."""
    return secret_scan.redact(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Every document as often as its source's weight asks for, with epoch and position."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret removal", secret_removal),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the documents under ``data_root``."""
    docs = read_table(spark, data_root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_root), name.replace(" ", "-"))
    return docs
