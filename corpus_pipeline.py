"""From raw documents to packed training sequences.

Each stage takes what the one before kept, and its result is written before
the next one starts, so a failure costs one stage at most. All stages but the
last return the columns of the documents table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from registrar.llm.inputs import SMALL_TASKS, read, save
from registrar.llm.mixing import mixed_rows
from registrar.llm.ngram_join import keep_one_per_group
from registrar.llm.packing import pack_documents
from registrar.llm.quality_classifier import keep_predicted
from registrar.llm.quality_rules import keep_good


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_tasks(stage: Stage) -> Stage:
    """Keep the memory of tasks small, also while the stage's result is written.

    One executor runs all stages, so what one leaves behind adds to the next.
    """

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for name, value in SMALL_TASKS.items():
            spark.conf.set(name, value)
        return stage(spark, docs, sf_dir)

    return run


@in_small_tasks
def drop_predicted_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return keep_predicted(docs, read(spark, sf_dir, "labels"))


@in_small_tasks
def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a quality rule rejects."""
    return keep_good(docs)


@in_small_tasks
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its five-word shingles."""
    return keep_one_per_group(docs, width=5, per_cent=80)


@in_small_tasks
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that the sources come to their target weights."""
    return mixed_rows(docs)


@in_small_tasks
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality-classifier", drop_predicted_poor),
    ("quality-rules", drop_by_rules),
    ("near-copies", drop_near_copies),
    ("source-mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take all documents through the stages and return the packed sequences."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
