"""Queries that run each corpus operator with standard settings on a data directory's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import corpus
from orderloom.llm.exact_dedup import exact_duplicates
from orderloom.llm.language_id import fit_language_model, identify_languages
from orderloom.llm.line_dedup import drop_repeated_lines
from orderloom.llm.mixing import (
    PLAN_COLUMNS,
    plan_mixture,
    assign_schedules_round_robin,
)
from orderloom.llm.near_dedup import MinHash, near_duplicates
from orderloom.llm.personal_data import KINDS, find_personal_data
from orderloom.llm.pieces import encode_pieces
from orderloom.llm.quality_model import fit_quality_model, grade_documents
from orderloom.llm.quality_rules import MEASURES, check_quality
from orderloom.llm.secret_scan import SECRET_PATTERNS, scan_secrets


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret pattern match counts, a hash of those matches, and all spans."""
    scanned_df = scan_secrets(corpus.read_documents(spark, data_dir))
    pattern_spans = F.filter("secrets", lambda span: span["entropy"].isNull())
    return _span_report(
        scanned_df,
        F.col("secrets"),
        pattern_spans,
        [pattern.kind for pattern in SECRET_PATTERNS],
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document unobfuscated PII counts by kind, a hash of those spans, and all spans."""
    scanned_df = find_personal_data(corpus.read_documents(spark, data_dir))
    unobfuscated_spans = F.filter("personal_data", lambda span: ~span["disguised"])
    return _span_report(
        scanned_df, F.col("personal_data"), unobfuscated_spans, list(KINDS)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by two-word shingles at a similarity threshold of 0.8."""
    return near_duplicates(
        corpus.read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = corpus.read_documents(spark, data_dir)
    docs = docs.withColumn("held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2"))
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, marking it `kept` if more likely clean than not."""
    docs = corpus.read_documents(spark, data_dir)
    model = fit_quality_model(docs, corpus.read_ratings(spark, data_dir))
    graded_df = grade_documents(docs, model, min_grade=corpus.CLEAN_GRADE)
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into sampled piece IDs and report whether decoding is lossless."""
    encoded_df = encode_pieces(
        corpus.read_documents(spark, data_dir), corpus.read_vocabulary()
    )
    n_pieces = F.array_size("piece_ids").alias("n_pieces")
    return encoded_df.select("doc_id", "piece_ids", n_pieces, "lossless")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes all heuristic rules."""
    checked_df = check_quality(corpus.read_documents(spark, data_dir))
    return checked_df.select("doc_id", *MEASURES, "base_failed", "kept")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences (three lines, or over 50 words) from each text."""
    deduplicated_df = drop_repeated_lines(corpus.read_documents(spark, data_dir))
    n_removed = F.size("removed_lines").alias("n_removed")
    return deduplicated_df.select(
        "doc_id", "text", "n_lines", n_removed, "removed_lines"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and identify the one to keep."""
    groups_df = exact_duplicates(corpus.read_documents(spark, data_dir))
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def curriculum_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard curriculum's sampling plan for each document, ordered by first use."""
    docs = corpus.read_documents(spark, data_dir)
    plan_df = plan_mixture(docs, assign_schedules_round_robin(docs, corpus.CURRICULUM))
    first_position = F.get("positions", 0).asc_nulls_last()
    return plan_df.select("doc_id", *PLAN_COLUMNS).orderBy(first_position, "doc_id")


def _span_report(
    docs: DataFrame, spans: Column, base: Column, kinds: list[str]
) -> DataFrame:
    def serialize_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base, lambda span: span["kind"] == kind)).cast("bigint")

    return docs.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(base), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    )
