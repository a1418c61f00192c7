"""Test winnowing-based line deduplication against a brute-force reference implementation."""

from collections import Counter
from itertools import product

import pytest

from orderloom.llm.columns import WHITESPACE
from orderloom.llm.line_dedup import drop_repeated_lines
from tests.llm.support import collect_by_doc_id, documents, generate_random_strings
from tests.support import bag


def brute_force_line_dedup(
    texts: list, min_run: int, passage_words: int = 50
) -> Counter:
    seen, rows = set(), Counter()
    for doc_id, text in enumerate(texts):
        lines = text.split("\n") if text else []
        non_blank = [i for i, line in enumerate(lines) if line.strip(WHITESPACE)]
        removed = set()
        for start, length in product(range(len(non_blank)), range(1, min_run + 1)):
            if len(line_numbers := non_blank[start : start + length]) < length:
                continue
            window = tuple(lines[i].strip(WHITESPACE) for i in line_numbers)
            is_run = length == min_run or len(" ".join(window).split()) > passage_words
            if is_run and window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        rows[doc_id, text and deduped_text, len(lines), str(sorted(removed))] += 1
    return rows


@pytest.mark.parametrize(("min_run", "gram"), [(3, 2), (1, 1), (4, 1), (6, 3), (5, 5)])
def test_line_dedup_matches_brute_force_across_window_sizes(spark, min_run, gram):
    texts = generate_random_strings(
        ["a\n", "b\n", "c\n", " a\r\n", "é\n", "\n", "b"], 150, 30
    ) + [None, "\n\n"]
    deduped_df = drop_repeated_lines(documents(spark, texts), min_run, gram)
    actual = bag(
        deduped_df.selectExpr("doc_id", "text", "n_lines", "string(removed_lines)")
    )
    assert actual == brute_force_line_dedup(texts, min_run)
    assert 10 < sum(row[3] != "[]" for row in actual) < len(texts)


@pytest.mark.parametrize(
    ("min_run", "gram", "passage_words"), [(3, 2, 5), (5, 2, 7), (2, 1, 3)]
)
def test_removes_short_runs_above_word_threshold(spark, min_run, gram, passage_words):
    texts = generate_random_strings(
        ["a\n", "b c\n", "d ", "e\tf g h\n", " i j k\r\n", "\n", "é l "], 150, 12
    )
    deduped_df = drop_repeated_lines(
        documents(spark, texts), min_run, gram, passage_words
    )
    actual = bag(
        deduped_df.selectExpr("doc_id", "text", "n_lines", "string(removed_lines)")
    )
    assert (
        actual
        == brute_force_line_dedup(texts, min_run, passage_words)
        != brute_force_line_dedup(texts, min_run)
    )


def test_removes_repeated_passage_over_fifty_words_at_any_wrap_position(spark):
    def make_wrapped_passage(word_count: int, wrap_at: int) -> str:
        words = [f"w{word_count}-{wrap_at}-{n}" for n in range(word_count)]
        return f"{' '.join(words[:wrap_at])}\n{' '.join(words[wrap_at:])}"

    long, short = (
        [make_wrapped_passage(count, wrap_at) for wrap_at in range(1, 50)]
        for count in (51, 50)
    )
    repeats = [
        f"before {n}\n{passage}\nafter {n}" for n, passage in enumerate(long + short)
    ]
    stripped = [f"before {n}\nafter {n}" for n in range(len(long))]
    deduped_df = drop_repeated_lines(documents(spark, long + short + repeats))
    assert collect_by_doc_id(deduped_df, "text") == dict(
        enumerate(long + short + stripped + repeats[len(long) :])
    )


def test_match_extends_exactly_to_boundaries_of_long_run(spark):
    run = "\n".join(f"line {n}" for n in range(20_000))
    texts = [
        f"one\n{run}\ntwo",
        f"three\n{run}\nfour",
        "line 5\nline 6\nfive",
        "same\n" * 5000,
    ]
    assert collect_by_doc_id(
        drop_repeated_lines(documents(spark, texts)), "text"
    ) == dict(enumerate([texts[0], "three\nfour", texts[2], "same\n"]))


def test_single_line_over_fifty_words_counts_as_run(spark):
    short = " é\tb" * 25 + " "
    long = " é\tb" * 25 + " c"
    texts = [f"{short}\n{long}", f"{long} \nown\n{short}", long]
    docs = documents(spark, texts)
    assert collect_by_doc_id(drop_repeated_lines(docs), "text") == {
        0: texts[0],
        1: f"own\n{short}",
        2: "",
    }
    assert collect_by_doc_id(
        drop_repeated_lines(docs, passage_words=None), "text"
    ) == dict(enumerate(texts))


def test_duplicate_rows_count_as_one_document_and_null_keys_sort_last(spark):
    run = "a\nb\nc"
    docs = documents(
        spark, [(None, run), (7, run), (7, run), (9, f"{run}\nd"), (9, f"e\n{run}")]
    )
    assert bag(drop_repeated_lines(docs).select("doc_id", "text")) == Counter(
        [(None, ""), (7, run), (7, run), (9, "d"), (9, "e")]
    )
