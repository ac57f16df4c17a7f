"""Turning the raw documents table into token ids for language-model training.

Each stage takes the documents that the one before kept, decides on all of
them and returns those to go on with. `run` applies the stages in order and
writes every stage's result to the shared folder, so that a lost executor
costs a stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm import decontamination, language_id, pieces, secret_scan, similar_documents
from shelfscope.plans.workspace import save


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language isn't recognised."""
    return language_id.keep_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of copies and near copies."""
    return similar_documents.keep_first_of_groups(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return decontamination.drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of every credential."""
    return secret_scan.redact_secrets(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn each text into the ids that a model is trained on."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("known languages", known_languages),
    ("one of each group", one_of_each_group),
    ("without benchmarks", without_benchmarks),
    ("without secrets", without_secrets),
    ("as pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns (doc_id, n_pieces, piece_ids) of those that are left.

    A null text, and one without a letter, has no recognised language, so it
    goes. Repeated rows of one doc_id stay or go together; of different ids
    with equal or similar texts the smallest stays. Other columns are carried
    to the last stage. An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save(spark, stage(spark, docs, sf_dir), "corpus")
    return docs
