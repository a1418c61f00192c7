"""Test every operator with empty input and with column names that collide with its internal ones."""

import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom import llm
from orderloom.llm.corpus import CURRICULUM, read_vocabulary
from orderloom.llm.exact_dedup import exact_duplicates
from orderloom.llm.language_id import fit_language_model, identify_languages
from orderloom.llm.line_dedup import drop_repeated_lines
from orderloom.llm.mixing import plan_mixture, assign_schedules_round_robin
from orderloom.llm.near_dedup import near_duplicates
from orderloom.llm.personal_data import find_personal_data
from orderloom.llm.pieces import decode_pieces, encode_pieces
from orderloom.llm.quality_model import fit_quality_model, grade_documents
from orderloom.llm.quality_rules import check_quality
from orderloom.llm.secret_scan import scan_secrets
from tests.llm.support import generate_text
from tests.support import bag, create_dataframe


def graded(docs):
    ratings = docs.selectExpr("doc_id", "doc_id % 2 AS grade")
    return grade_documents(docs, fit_quality_model(docs, ratings), 1)


def round_trip(docs):
    vocabulary = read_vocabulary()
    return decode_pieces(encode_pieces(docs, vocabulary), vocabulary)


OPERATORS = {
    "secret_scan": scan_secrets,
    "personal_data": find_personal_data,
    "near_dedup": near_duplicates,
    "language_id": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "quality_model": graded,
    "pieces": round_trip,
    "quality_rules": check_quality,
    "line_dedup": drop_repeated_lines,
    "exact_dedup": exact_duplicates,
    "mixing": lambda docs: plan_mixture(
        docs, assign_schedules_round_robin(docs, CURRICULUM)
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    text = "\n".join(generate_text(Random(seed), 20) for seed in range(4))
    rows = [
        (1, text, "aa", "x"),
        (2, text, None, None),
        (3, generate_text(Random(5), 60, "bb"), "bb", "x"),
    ]
    rows += [rows[0], (4, "", "aa", "y"), (None, None, None, None)]
    return create_dataframe(
        spark, "doc_id bigint, text string, lang string, source string", rows
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_column_name_collisions_and_empty_input(docs, name):
    baseline = OPERATORS[name](docs)
    source_code = (Path(llm.__file__).parent / f"{name}.py").read_text()
    internal_names = {
        word.lower() for word in re.findall(r'(?:"|AS )([a-z_0-9]+)[" ,]', source_code)
    }
    extra_columns = sorted(
        (internal_names | {*baseline.columns, "_carried_0", "arguments"})
        - set(docs.columns)
    )
    extra_columns = [column.upper() for column in extra_columns] + ["a.b", "c`d"]
    result = OPERATORS[name](
        docs.select(*(F.lit("own").alias(column) for column in extra_columns), "*")
    )

    row_json = F.to_json(F.struct(*baseline.columns))
    expected = bag(baseline.select(row_json))
    assert bag(result.select(row_json)) == expected and expected.total() == docs.count()
    if "source" in baseline.columns:
        passthrough = {
            column: "own"
            for column in extra_columns
            if column.lower() not in baseline.columns
        }
        assert result.drop(*baseline.columns).first().asDict() == passthrough

    empty_result = OPERATORS[name](docs.limit(0))
    assert empty_result.collect() == [] and empty_result.dtypes == baseline.dtypes
