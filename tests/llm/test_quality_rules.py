"""Test rule ordering, and quality metrics against brute-force counts. Low-quality texts are synthetic."""

import re
from collections import Counter
from random import Random

from orderloom.llm.quality_rules import (
    MEASURES,
    RULES,
    apply_cascade,
    check_quality,
    profile_rules,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_random_strings,
    generate_text,
    words,
)
from tests.support import bag, get_final_plan


def brute_force_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def test_metrics_match_brute_force(spark):
    texts = generate_random_strings(
        ["a ", "b ", "a\n", "é", "😀", "#", "<", "\n", "\r", "\x0c", "\u00a0"], 500, 150
    )
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        generate_text(Random(1), 100_000),
        "same " * 100_000,
    ]
    metrics_df = check_quality(documents(spark, texts)).select(
        "doc_id", *MEASURES, "base_failed"
    )
    assert bag(metrics_df) == Counter(
        (n, *brute_force_quality_metrics(text)) for n, text in enumerate(texts)
    )


def test_each_rule_rejects_matching_text_and_clean_text_passes(spark):
    clean_words = words(Random(2), 100)
    text_by_rule = {
        None: " ".join(clean_words),
        "base": " ".join(clean_words[:49]),
        "word_length": " ".join(word * 5 for word in clean_words),
        "symbols": "## ".join(clean_words),
        "duplicate_lines": "".join(f"{word}\nmenu\n" for word in clean_words),
        "bullets": "".join(f"-{word}{n}\n" for n, word in enumerate(clean_words)),
        "ellipses": "".join(f"{word}{n}...\n" for n, word in enumerate(clean_words)),
        "shouting": " ".join(clean_words).upper(),
        "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(clean_words)),
        "placeholder": " ".join(["Lorem ipsum", *clean_words]),
        "broken_encoding": " ".join(clean_words).replace("o", "\ufffd"),
    }
    assert text_by_rule.keys() == {None, "base", *RULES}
    result_df = check_quality(documents(spark, list(text_by_rule.values())))
    assert bag(result_df.select("doc_id", "rejected_by", "kept")) == Counter(
        (n, rule, rule is None) for n, rule in enumerate(text_by_rule)
    )


def test_rules_are_ordered_by_rejection_rate_per_unit_cost(spark):
    rng = Random(3)
    docs = documents(
        spark, [generate_text(rng, 40 + n) for n in range(210)]
    ).repartition(1)
    rules = {
        "idle": "n_words < 0",
        "slow": "sha2(repeat(text, 2000), 512) > 'g' OR n_words >= 100",
        "quick": "n_words >= 150",
    }
    profiles = profile_rules(docs, rules)
    rejection_rates = [(rule.name, rule.rejected_share) for rule in profiles]
    assert rejection_rates == [("quick", 0.5), ("slow", 0.75), ("idle", 0)]


def test_cascade_short_circuits_on_first_rejection(spark):
    docs = documents(spark, ["too short", generate_text(Random(4), 60)]).repartition(1)
    rules = {
        "unsure": "boolean(NULL)",
        "all": "n_words > 0",
        "trap": "raise_error(text) IS NULL",
    }
    assert collect_by_doc_id(apply_cascade(docs, rules), "rejected_by") == {
        0: "base",
        1: "all",
    }
    assert collect_by_doc_id(check_quality(docs, rules={}), "kept") == {
        0: False,
        1: True,
    }


def test_quality_filter_computes_metrics_once_without_python_udf_or_shuffle(spark):
    plan = get_final_plan(
        check_quality(spark.range(3).selectExpr("string(id) AS text")).filter("kept")
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("sort_array") == 1
    )
