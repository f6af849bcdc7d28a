"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept.  :func:`run` writes every stage as Parquet and reads it back, so a
stage never recomputes an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.llm.compression_quality import fit_quality_model, keep_good
from credscope.llm.mixture import mix_sources, repeat_to_mixture
from credscope.llm.near_duplicates import near_duplicates
from credscope.llm.packing import pack_documents
from credscope.llm.secrets import redact_secrets
from credscope.session import fresh_work_dir

LEAST_QUALITY = 0.5
"""A document is rejected if it is more likely bad than good."""


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that compress like those labelled good."""
    model = fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return keep_good(docs, model, LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word shingles.

    Rows are told apart by number, so repeated and null ids are rows like all others.
    """
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    groups = near_duplicates(numbered, "__row").select("__row", "component_id")
    copies = groups.where("component_id <> __row")
    members = groups.join(copies.select("component_id").distinct(), "component_id", "left_semi") \
        .join(numbered.select("__row", "doc_id"), "__row")
    kept = members.groupBy("component_id").agg(F.min(order)["__row"].alias("__row"))
    dropped = members.select("__row").join(kept, "__row", "left_anti")
    return numbered.join(dropped, "__row", "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return repeat_to_mixture(docs, mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", filter_by_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixture", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
