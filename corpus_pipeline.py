"""From raw documents to token ids: the steps a corpus goes through before training.

Every stage takes the session, the documents its predecessor kept and the folder of
tables. What a stage returns is written as Parquet and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.llm.bpe import encode_texts
from wipflow.llm.decontaminate import drop_leaks
from wipflow.llm.resampling import keep_selected
from wipflow.llm.secrets import hide_secrets
from wipflow.llm.simhash import keep_first
from wipflow.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents and those unlike the ones that reviewers labelled as good."""
    return keep_selected(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.col("quality") == 1, F.col("toxic") == 1)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return keep_first(docs)


def without_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold questions of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return hide_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left."""
    return encode_texts(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_questions),
    ("secrets", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of every document that all stages keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
