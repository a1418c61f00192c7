"""Readers for the corpus tables and default preprocessing settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.vocabulary import Vocabulary

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"

CLEAN_GRADE = 2
PIECE_MODEL = "piece_bpe_32k.model"
# Source weights at the start, middle and end of training, with means of 5, 2 and 1. High-weight
# sources dominate early, and low-weight sources gain share towards the end.
CURRICULUM = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 0.75, 2.0))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with their text and, where known, language and source."""
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir}/documents.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as a `grade`: 0 for low quality, 1 for toxic, 2 for clean, otherwise null."""
    labels = spark.read.schema(LABELS).parquet(f"{data_dir}/labels.parquet")
    grade = f"CASE quality WHEN 0 THEN 0 WHEN 1 THEN {CLEAN_GRADE} - toxic END"
    return labels.selectExpr("doc_id", f"{grade} AS grade")


def read_vocabulary(model_dir: str | None = None) -> Vocabulary:
    """Load the default tokenizer model from `model_dir`, falling back to `$TOKENIZER_DIR`."""
    return Vocabulary.load(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
