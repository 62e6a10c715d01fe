"""From raw documents to token ids for training, in five stages.

Each stage works on everything the one before it kept: toxic documents go, one
document of each near-duplicate group stays, documents with benchmark passages
go, personal data is masked, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebatekit.llm import (decontamination, near_duplicates, personal_data, tasks, toxicity,
                           word_bpe)
from rebatekit.sources.tables import durable_checkpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, toxicity.learn_from_tables(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the stored benchmark."""
    return decontamination.drop_contaminated(docs, tasks.read_documents(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, their count and digests."""
    return word_bpe.encode_documents(docs, word_bpe.vocabulary_path(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the stored documents; each result is stored before the next stage."""
    docs = tasks.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = durable_checkpoint(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
