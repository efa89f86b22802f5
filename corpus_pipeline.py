"""Prepare a text corpus for training: language, near-duplicates, personal data, source mix, token ids.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is
stored before the next one reads it. All stages but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.language import keep_known_languages, train
from lodgekit.llm.mixing import draw_mix
from lodgekit.llm.neardup import keep_one_of_each
from lodgekit.llm.personal import mask_personal_data
from lodgekit.llm.pieces import encode_documents
from lodgekit.operators.materialize import materialize


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled documents teach, such as empty ones."""
    return keep_known_languages(docs, train(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring the stored length up to date."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return draw_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts for training."""
    return encode_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir))
    return docs
