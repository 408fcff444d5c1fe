"""From raw documents to packed training sequences.

The stages drop toxic documents, exact copies, near copies and documents that hold
benchmark passages; the last one packs what is left. Each stage reads what the one
before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrends.llm import exact, leaks, near, packing, toxicity
from casetrends.llm.tables import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.without_toxic(spark, docs, data_dir)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact.distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return leaks.without_leaks(spark, docs, data_dir)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table after all stages: a row for each piece of a training sequence."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
