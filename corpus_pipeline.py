"""Preprocess raw documents into token ids in training order.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
process full texts and return an empty DataFrame for empty input. All but the last return input
rows unchanged, preserving any extra columns regardless of their names.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.columns import Workspace
from orderloom.llm.corpus import CURRICULUM, read_documents, read_vocabulary
from orderloom.llm.exact_dedup import drop_exact_duplicates
from orderloom.llm.language_id import LETTER, fit_language_model, filter_by_language
from orderloom.llm.mixing import (
    plan_mixture,
    assign_schedules_round_robin,
    training_order,
    with_stored_order,
)
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.pieces import encode_pieces
from orderloom.session import build_session
from orderloom.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop texts with no clear language.

    Null texts and texts without letters are dropped. Unlabelled rows can pass, and duplicates are
    kept or dropped together. If there are no labels to train on, all texts with a letter are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    return filter_by_language(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest text, then the smallest id.

    Null and blank texts form one group. Null ids sort last in ties; identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, similarity threshold 0.8).

    Rows with a null id or no words are kept. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the curriculum and sort them into training order.

    Null is treated as a separate source. Texts with no words are dropped. Rows with null or
    duplicate ids are counted individually.
    """
    workspace = Workspace(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    plan = plan_mixture(workspace.rows, assign_schedules_round_robin(docs, CURRICULUM))
    return workspace.finish(training_order(plan))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id` and sampled `piece_ids`, verified by round-trip decoding.

    `sequence` is the row's position in the stored training order. Null text yields null token ids.
    Rows with the same `doc_id` (including null) and text get the same tokens.
    """
    encoded = encode_pieces(with_stored_order(docs), read_vocabulary())
    n_pieces = F.array_size("piece_ids").alias("n_pieces")
    return encoded.select(
        "doc_id", "lang", "source", "sequence", "piece_ids", n_pieces, "lossless"
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
