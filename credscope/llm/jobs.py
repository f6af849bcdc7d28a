"""One ``job(spark, data_dir) -> DataFrame`` per operator, with the parameters used in production.

``data_dir`` holds the tables ``documents``, ``pages``, ``labels`` and
``embeddings`` as Parquet.  Each job runs its operator over the whole table.
Tokenizer files are taken from the folder in the environment variable
``TOKENIZER_DIR``, which must be set alike on all workers.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.llm.compression_quality import fit_quality_model, score_quality
from credscope.llm.licenses import license_report, scan_licenses
from credscope.llm.main_text import extract_main_text
from credscope.llm.mixture import mix_sources, mixture_totals
from credscope.llm.near_duplicates import near_duplicates
from credscope.llm.neighbours import nearest_neighbours
from credscope.llm.packing import pack_documents
from credscope.llm.quality_rules import apply_quality_rules, measure_quality
from credscope.llm.repeated_lines import drop_repeated_lines
from credscope.llm.secrets import scan_secrets, secret_report
from credscope.llm.token_files import read_token_files, write_token_files
from credscope.session import fresh_work_dir

ACCEPTED_SCORE = 0.7
"""Least probability of being good at which a text counts as good."""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page without its surroundings, and its length in code points."""
    text = extract_main_text(_table(spark, data_dir, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names, versions and sentences in every document, with a confidence."""
    return license_report(scan_licenses(_table(spark, data_dir, "documents")))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources to their target weights takes of every document."""
    return mixture_totals(mix_sources(_table(spark, data_dir, "documents")))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, weak candidates only where complementary parts are near."""
    return secret_report(scan_secrets(_table(spark, data_dir, "documents")))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it passes them."""
    judged = apply_quality_rules(measure_quality(_table(spark, data_dir, "documents")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=90)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training, so that scores can be checked on it: a quarter, by hash of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learnt without the held-out quarter of the labels."""
    docs = _table(spark, data_dir, "documents")
    model = fit_quality_model(docs, _table(spark, data_dir, "labels").where(~is_held_out()))
    return score_quality(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                             (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in id order and list what reading them back gives."""
    path = fresh_work_dir(spark, "tokens")
    write_token_files(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and list their pieces."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "window", "step")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses to the others that share them, and the digest of what it keeps."""
    kept = drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "most_docs")
