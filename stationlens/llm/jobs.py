"""Entry points of the text jobs: each takes (spark, root) and returns a DataFrame.

root is the folder that holds documents.parquet and the tables beside it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm import (
    bpe,
    decontamination,
    language_model,
    near_duplicates,
    nearest_vectors,
    personal_data,
    quality,
    repeated_bytes,
    repeated_passages,
    secret_spans,
    vector_codes,
    whitening,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A vocabulary file in folder, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    return personal_data.personal_data_report(table(spark, root, "documents"))


def encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    return bpe.encoding_digests(table(spark, root, "documents"), tokenizer_file())


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates.near_duplicate_classes(table(spark, root, "documents"))


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    return decontamination.leaked_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def nearest_vectors_of_every_fiftieth(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of all vectors for each row whose vec_id is divisible by 50."""
    return nearest_vectors.nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages_report(spark: SparkSession, root: str) -> DataFrame:
    return repeated_passages.repeated_passages(table(spark, root, "documents"))


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    return secret_spans.secrets_report(table(spark, root, "documents"))


def repeated_bytes_report(spark: SparkSession, root: str) -> DataFrame:
    return repeated_bytes.repeated_bytes_report(table(spark, root, "documents"))


def codes_of_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vector_codes.vector_codes(table(spark, root, "embeddings"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading components of every embedding; deviation as a long, null where it doesn't fit."""
    return whitening.whitened_vectors(table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document scored by a model of the six sevenths that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.language_scores(table(spark, root, "documents"), held_out)
