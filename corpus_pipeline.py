"""Clean a training corpus in five stages and turn it into tokens.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; ``run`` writes every
stage's result as Parquet and hands the reread table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm import decontaminate, near_dedup, pieces, secrets, toxicity
from panelspark.sources.store import job_root, written
from panelspark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return toxicity.without_toxic(docs, read_table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.keep_one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return decontaminate.without_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mask."""
    return secrets.with_masked_text(docs, f"{job_root(spark, source_dir, 'corpus_secrets')}/ledger")


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return pieces.encoded(docs, pieces.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_contamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, source_dir))
    return docs
