"""The corpus pipeline: from raw documents to a clean mix for training.

Every stage takes the documents that the one before it kept, written as a
table in between, and returns documents with the same columns; the last adds
how many copies the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrid.llm import decontamination, language, mixing, ngram_join, personal_data
from swellgrid.llm.batches import keep_batches_small, read_table, unused
from swellgrid.plans.publish import publish


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or a prediction likelier wrong than right."""
    keep_batches_small(spark)
    model = language.fit_sample(docs, ~language.held_out())
    names = tuple(unused(docs.columns, name) for name in ("lang_pred", "score", "rejected"))
    return language.identify(docs, model, docs.columns, names=names).where(~F.col(names[-1])).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return ngram_join.one_of_each_class(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_items(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the mix takes, with their number of ``copies``."""
    return mixing.with_copies(docs)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each over the written result of the last."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = publish(spark, stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
