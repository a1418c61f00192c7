"""Test ordinal regression on known parameters and held-out texts. Spam and toxic texts are synthetic."""

from random import Random

import numpy as np
import pytest

from orderloom.llm.ordinal import SparseRows, fit_cumulative_link
from orderloom.llm.quality_model import fit_quality_model, grade_documents
from tests.llm.support import documents, words
from tests.support import create_dataframe, collect_rows

RATINGS_SCHEMA = "doc_id bigint, grade bigint"
GRADES = [1, 3, 4, 4] * 200


def generate_text_for_grade(rng: Random, grade: int) -> str:
    tokens = words(rng, rng.randint(40, 400))
    if grade == 3:
        tokens += rng.choices(["nitwit", "dolt", "oaf"], k=3)
        rng.shuffle(tokens)
    return ("$$$ " if grade == 1 else " ").join(tokens)


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    return documents(spark, [generate_text_for_grade(rng, grade) for grade in GRADES])


@pytest.fixture(scope="module")
def model(spark, docs):
    ratings = [*enumerate(GRADES[:600]), (0, GRADES[0]), (None, 9), (5, None), (-1, 9)]
    return fit_quality_model(docs, create_dataframe(spark, RATINGS_SCHEMA, ratings))


def test_fit_recovers_shared_weights_and_thresholds():
    rng, num_rows = np.random.default_rng(0), 20_000
    weights = np.array([1.5, -1, 0])
    thresholds = np.array([-1, 0.2, 2])
    features = rng.normal(size=(num_rows, 3))
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=num_rows)
    )
    rows = SparseRows(
        np.full(num_rows, 3), np.tile(np.arange(3), num_rows), features.ravel()
    )
    fitted = fit_cumulative_link(rows, levels, np.full(3, 10.0), iterations=100)
    np.testing.assert_allclose(fitted, [weights, thresholds], atol=0.06)


def test_held_out_texts_are_graded_and_selected(docs, model):
    assert list(model.grades) == [1, 3, 4] and model.thresholds[0] < model.thresholds[1]
    for min_grade in (1, 2, 4, 5):
        graded = grade_documents(
            docs.filter("doc_id >= 600"), model, min_grade
        ).collect()
        assert (
            np.mean([abs(row.expected_grade - GRADES[row.doc_id]) for row in graded])
            < 0.1
        )
        assert (
            np.mean([row.kept == (GRADES[row.doc_id] >= min_grade) for row in graded])
            > 0.98
        )
        assert all(row.kept == (0.5 <= row.tail_probability <= 1) for row in graded)


def test_grades_null_as_empty_and_long_texts_in_full(spark, model):
    rng = Random(2)
    spam_with_clean_prefix = " ".join(words(rng, 2000)) + "$$$ ".join(
        words(rng, 100_000)
    )
    graded_df = grade_documents(
        documents(spark, [None, "", spam_with_clean_prefix]), model, 3
    )
    null_row, empty_row, spam_row = collect_rows(
        graded_df.orderBy("doc_id").drop("doc_id", "text")
    )
    assert null_row == empty_row and 1 <= empty_row[0] <= 4 and spam_row[0] < 1.5


def test_bounded_sample_is_independent_of_partitioning(spark, docs):
    ratings = create_dataframe(spark, RATINGS_SCHEMA, enumerate(GRADES))
    baseline = fit_quality_model(docs, ratings, max_rows=50)
    repartitioned = fit_quality_model(
        docs.repartition(5), ratings.repartition(3), max_rows=50
    )
    np.testing.assert_array_equal(baseline.weights, repartitioned.weights)
    assert len(fit_quality_model(docs, ratings, max_rows=1).grades) == 1


def test_samples_one_text_per_key(spark):
    ratings = create_dataframe(spark, RATINGS_SCHEMA, [(0, 1), (1, 2)])
    texts = [(0, "junk"), *((1, f"w{i}") for i in range(1000, 3000))]
    baseline, duplicated = (
        fit_quality_model(documents(spark, rows), ratings)
        for rows in (texts[:2], texts)
    )
    assert np.count_nonzero(abs(duplicated.weights) > 1e-9) == np.count_nonzero(
        abs(baseline.weights) > 1e-9
    )


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(0, 2)], (2, 0, False))]
)
def test_fit_handles_zero_or_one_distinct_grade(spark, ratings, expected):
    docs = documents(spark, ["a text"])
    model = fit_quality_model(docs, create_dataframe(spark, RATINGS_SCHEMA, ratings))
    assert collect_rows(grade_documents(docs, model, 3)) == [(0, "a text", *expected)]
