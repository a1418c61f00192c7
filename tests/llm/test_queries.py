"""Test the predefined queries and the pipeline on a small synthetic corpus with injected edge cases."""

import zlib
from collections import Counter
from hashlib import sha256
from random import Random
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm import corpus, duckdb_sql, queries
from orderloom.llm.pieces import decode_pieces
from orderloom.llm.quality_model import fit_quality_model, grade_documents
from orderloom.sources.scratch import materialize
from tests.llm.support import collect_by_doc_id, generate_text
from tests.support import create_arrow_table, bag, create_dataframe, collect_rows

CLEAN_DOC_COUNT = 60
COPY, NEAR_COPY, NO_LETTER, NO_TEXT, LEAK = range(CLEAN_DOC_COUNT, CLEAN_DOC_COUNT + 5)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, languages = Random(1), ["aa", "bb"] * (CLEAN_DOC_COUNT // 2)
    texts = [
        "\n".join(generate_text(rng, 40, lang) for _ in range(4)) for lang in languages
    ]
    sensitive_text = f"é token='0f3a9c71deadbeef52b8' a@b.example c [at] d.example {generate_text(rng, 90)}"
    texts += [
        texts[0].replace("\n", ""),
        f"{texts[1]}\nachen",
        "1 2 3",
        None,
        sensitive_text,
    ]
    languages += ["aa", "bb", "aa", None, None]
    return [(n, text, languages[n], f"s{n % 3}", None) for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(rows, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        create_arrow_table(corpus.DOCUMENTS, rows), path / "documents.parquet"
    )
    flags = {"quality": [0, 0, 1, 1, 1, None], "toxic": [1, None, 1, 0, None, 0]}
    labels = {name: pa.array(values, pa.int32()) for name, values in flags.items()}
    pq.write_table(pa.table({"doc_id": range(6), **labels}), path / "labels.parquet")
    return str(path)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_reports_count_and_hash_plain_spans_and_list_all_spans(spark, folder):
    secrets = {
        row[0]: row[1:] for row in queries.secret_report(spark, folder).collect()
    }
    pattern_spans = "assign:2:29,hex:9:29"
    assert secrets.pop(LEAK) == (
        1,
        0,
        1,
        digest(pattern_spans),
        f"{pattern_spans},entropy_hex:9:29",
    )
    assert set(secrets.values()) == {(0, 0, 0, digest(""), "")} and len(secrets) == LEAK

    pii = {
        row[0]: row[1:] for row in queries.personal_data_report(spark, folder).collect()
    }
    assert pii.pop(LEAK) == (
        1,
        0,
        0,
        0,
        digest("email:31:42"),
        "email:31:42,email:43:59",
    )
    assert set(pii.values()) == {(0, 0, 0, 0, digest(""), "")} and len(pii) == LEAK


@pytest.mark.parametrize(
    ("query", "is_caught", "caught"),
    [
        (queries.exact_duplicate_groups, "NOT kept", {COPY}),
        (queries.near_duplicate_components, "NOT kept", {COPY, NEAR_COPY}),
        (queries.texts_without_repeated_lines, "n_removed > 0", {NEAR_COPY}),
        (queries.quality_verdicts, "NOT kept", {NO_LETTER, NO_TEXT}),
        (queries.language_predictions, "lang_pred = 'und'", {NO_LETTER, NO_TEXT}),
        (queries.sampled_pieces, "n_pieces IS NULL OR NOT lossless", {NO_TEXT}),
        (queries.curriculum_mixture, "size = 0 OR taken > 3 * size", {NO_TEXT}),
    ],
)
def test_query_returns_one_row_per_document_and_flags_injected_cases(
    spark, folder, query, is_caught, caught
):
    actual = bag(query(spark, folder).selectExpr("doc_id", is_caught))
    assert actual == Counter((n, n in caught) for n in range(LEAK + 1))


@pytest.mark.parametrize(
    "name", ["exact_duplicate_groups", "texts_without_repeated_lines"]
)
def test_query_matches_duckdb_sql(spark, folder, sample_dir, name):
    for data_dir in (folder, sample_dir):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
                "documents"
            )
            expected = connection.sql(
                getattr(duckdb_sql, name.upper())
            ).to_arrow_table()
        actual = getattr(queries, name)(spark, data_dir)
        assert actual.columns == expected.column_names
        assert sorted(collect_rows(actual)) == sorted(collect_rows(expected))


def test_held_out_labels_do_not_leak_into_language_classifier(
    spark, rows, folder, tmp_path
):
    held_out_ids = {n for n, *_ in rows if zlib.crc32(str(n).encode()) % 4 == 2}
    mislabelled_rows = [
        (n, text, "zz" if n in held_out_ids else lang, *rest)
        for n, text, lang, *rest in rows
    ]
    pq.write_table(
        create_arrow_table(corpus.DOCUMENTS, mislabelled_rows),
        tmp_path / "documents.parquet",
    )
    predictions = bag(queries.language_predictions(spark, folder))
    assert bag(queries.language_predictions(spark, str(tmp_path))) == predictions
    assert {row[0] for row in predictions if row[1]} == held_out_ids


def test_maps_labels_to_grades(spark, folder):
    grades = collect_by_doc_id(corpus.read_ratings(spark, folder), "grade")
    assert grades == dict(enumerate([0, 0, 1, 2, None, None]))
    assert queries.quality_grades(spark, folder).dropna().count() == LEAK + 1


def test_models_are_accurate_on_held_out_sample_documents(spark, sample_dir):
    docs = corpus.read_documents(spark, sample_dir)
    ratings = corpus.read_ratings(spark, sample_dir)
    held_out_df = queries.language_predictions(spark, sample_dir).filter("held_out")
    assert (
        held_out_df.join(docs, "doc_id")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.99
    )

    model = fit_quality_model(docs, ratings.filter("doc_id % 4 > 0"))
    graded_df = grade_documents(
        docs.filter("doc_id % 4 = 0"), model, corpus.CLEAN_GRADE
    )
    is_correct = f"kept = (grade = {corpus.CLEAN_GRADE})"
    assert (
        graded_df.join(ratings, "doc_id")
        .selectExpr(f"avg(int({is_correct}))")
        .first()[0]
        > 0.9
    )


def test_pipeline_token_ids_decode_to_retained_texts(spark, rows, folder):
    result = decode_pieces(
        corpus_pipeline.run(spark, folder), corpus.read_vocabulary()
    ).collect()
    assert all(
        row.lossless and row.decoded_text == rows[row.doc_id][1] for row in result
    )
    assert not {row.doc_id for row in result} & {COPY, NEAR_COPY, NO_LETTER, NO_TEXT}
    source_counts = Counter(row.source for row in result)
    assert [source_counts[f"s{n}"] for n in range(3)] == pytest.approx(
        [38, 15, 7.6], abs=1
    )
    assert sorted(row.sequence for row in result) == list(range(len(result)))
    early_mean, steady_mean, late_mean = (
        fmean(row.sequence for row in result if row.source == f"s{n}") for n in range(3)
    )
    assert early_mean < steady_mean < late_mean


def test_each_stage_drops_expected_rows_and_preserves_extra_columns(
    spark, rows, folder
):
    edge_cases = [
        rows[2],
        (None, generate_text(Random(2), 160), None, "s0", None),
        (None,) * 5,
    ]
    conflicting_cols = [
        "score",
        "kept",
        "node",
        "size",
        "position",
        "text_sha256",
        "piece_ids",
    ]
    docs = create_dataframe(spark, corpus.DOCUMENTS, rows + edge_cases).withColumns(
        dict.fromkeys(conflicting_cols, F.lit(7))
    )
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    for stage, dropped_ids in zip(
        stages, [[NO_LETTER, NO_TEXT, None], [COPY, 2], [NEAR_COPY]]
    ):
        input_rows, docs = bag(docs), materialize(stage(spark, docs, folder), "test")
        assert Counter(
            row[0] for row in (input_rows - bag(docs)).elements()
        ) == Counter(dropped_ids)
        assert bag(docs) <= input_rows
    mixed_df = stages[3](spark, docs, folder)
    assert mixed_df.columns == docs.columns and bag(mixed_df).keys() < bag(docs).keys()
    assert (
        stages[4](spark, mixed_df, folder).filter("lossless").count()
        == mixed_df.count()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        create_arrow_table(corpus.DOCUMENTS, []), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
