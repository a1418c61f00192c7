"""Test near-duplicate detection against a brute-force pairwise comparison."""

import re
import string
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import linking
from orderloom.llm.near_dedup import (
    BlockSizes,
    MinHash,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.support import documents, words
from tests.support import bag, create_dataframe, count_rows_written

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set:
    tokens = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_near_dedup(texts: list, width: int) -> Counter:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    labels = find_connected_components(range(len(texts)), edges)
    return Counter(
        (n, len(shingle_sets[n]), label, n == label) for n, label in labels.items()
    )


def corpus() -> list:
    """Generate star clusters, a chain and shared-passage texts, above and below the similarity threshold."""
    rng = Random(1)

    def replace_random_words(tokens: list[str], num_edits: int) -> list[str]:
        edit_positions = rng.sample(range(len(tokens)), num_edits)
        return [
            f"new{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(tokens)
        ]

    token_lists = []
    for _ in range(4):
        original = words(rng, 100)
        token_lists += [
            replace_random_words(original, rng.randint(0, 7)) for _ in range(25)
        ]
    for _ in range(30):
        token_lists.append(replace_random_words(token_lists[-1], 2))
    passage = words(rng, 60)
    token_lists += [passage + words(rng, rng.randint(3, 30)) for _ in range(60)]
    token_lists += [words(rng, 40) for _ in range(30)]
    texts = [" ".join(tokens) for tokens in token_lists]
    texts += [
        texts[0].upper().replace(" ", "\t\n"),
        "Word",
        "word ",
        "É",
        "é",
        "",
        " ",
        None,
        None,
    ]
    texts += ["a b c d e", "a b c d e f", "a\u00a0b", "a b"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "blocks"), [(5, BlockSizes()), (2, BlockSizes(signatures=4, texts=4))]
)
def test_components_match_brute_force_across_block_sizes(spark, width, blocks):
    texts = corpus()
    components_df = near_duplicates(
        documents(spark, texts), MinHash(width), blocks=blocks
    )
    assert bag(components_df) == brute_force_near_dedup(texts, width)


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    for overlap in (0, 100, 160, 200):
        estimates = []
        for trial in range(30):
            pair = [range(200), range(200 - overlap, 400 - overlap)]
            texts = pa.array(
                [" ".join(f"{trial}-{n}" for n in numbers) for numbers in pair]
            )
            signatures = minhash.sketch(texts)[2]
            assert len(signatures[0]) == -(-minhash.hashes * bits // 64) * 8
            estimates.append(
                minhash.estimate(*(np.frombuffer(s, np.uint64) for s in signatures))
            )
        assert np.mean(estimates) == pytest.approx(overlap / (400 - overlap), abs=0.035)


def test_large_fully_connected_group_emits_linear_edge_count(spark):
    members = spark.range(3000).selectExpr(
        "7L group", "id node", "0.01D load", "0 centrality"
    )
    payloads = members.selectExpr("node", "binary('') AS payload")
    edges = linking.link_within_groups(
        members, payloads, lambda _: lambda member, candidates: candidates >= 0
    )
    assert edges.count() == 2999 and edges.select("b").distinct().count() == 1


def test_shared_boilerplate_scales_linearly_without_missing_duplicates(spark):
    rng, rows_written = Random(3), []
    passage = words(rng, 70)
    for count in (150, 600):
        texts = [" ".join(passage + words(rng, 25)) for _ in range(count)]
        docs, dropped = documents(spark, [*texts, f"{texts[7]} more"]), []

        def run() -> None:
            components_df = near_duplicates(
                docs, blocks=BlockSizes(signatures=2, texts=2)
            )
            dropped.extend(
                components_df.filter("NOT kept")
                .select("doc_id", "component_id")
                .collect()
            )

        rows_written.append(count_rows_written(spark, run))
        assert dropped == [(count, 7)]
    assert rows_written[1] < 4.5 * rows_written[0]


def test_star_cluster_scales_linearly(spark):
    rng, rows_written = Random(4), []
    original = [f"word{i}" for i in range(304)]

    def make_variant(num_edits: int) -> str:
        edit_positions = rng.sample(range(4, 300, 5), num_edits)
        return " ".join(
            str(rng.random()) if n in edit_positions else w
            for n, w in enumerate(original)
        )

    for count in (150, 600):
        # Jaccard similarity to the original is 0.82 after six edits and 0.79 after seven.
        texts = [*(make_variant(6 + i % 2) for i in range(count)), " ".join(original)]
        docs, actual = documents(spark, texts), Counter()

        def run() -> None:
            actual.update(bag(near_duplicates(docs, blocks=BlockSizes(texts=2))))

        rows_written.append(count_rows_written(spark, run))
        assert actual == brute_force_near_dedup(texts, 5)
    assert rows_written[1] < 4.5 * rows_written[0]


@pytest.mark.parametrize("bridged", [False, True])
def test_prunes_comparisons_between_large_clusters_below_threshold(
    spark, monkeypatch, bridged
):
    def make_page(start: int) -> str:
        return " ".join(f"word{i}" for i in range(start, start + 204))

    # The two pages have a similarity of 0.74; the bridge page has a similarity of 0.86 to each.
    texts = [f"{make_page(30 * (i % 2))} visitor{i}" for i in range(200)]
    texts += [make_page(15)] * bridged
    original_visits = linking._visits
    visit_counts = []

    def spy_on_visits(*tables):
        visit_counts.append(original_visits(*tables).count())
        return original_visits(*tables)

    monkeypatch.setattr(linking, "_visits", spy_on_visits)
    components_df = near_duplicates(documents(spark, texts), blocks=BlockSizes(texts=4))
    assert bag(components_df) == brute_force_near_dedup(texts, 5)
    # Only the few documents in the bridge page's block need cross-block comparisons.
    assert sum(visit_counts) <= (3 * len(texts) if bridged else 0)


def test_components_are_correct_when_edges_span_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(linking, "EDGES_PER_TASK", 40)
    rng = Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges_df = create_dataframe(spark, "a bigint, b bigint", edges)
    labelled_df = linking.label_connected_components(
        spark.range(300).toDF("node"), edges_df, "label"
    )
    assert dict(labelled_df.collect()) == find_connected_components(range(300), edges)


@pytest.mark.parametrize("broadcast_limit", [-1, 100])
def test_drop_near_duplicates_compares_full_text_and_keeps_null_keys(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("orderloom.llm.near_dedup.MAX_BROADCAST_IDS", broadcast_limit)
    prefix, suffix_a, suffix_b = (
        " ".join(words(Random(seed), 30_000)) for seed in range(3)
    )
    expected = [
        (1, f"{prefix} {suffix_a}"),
        (3, f"{prefix} {suffix_b}"),
        (None, "same"),
        *[(5, "same")] * 2,
    ]
    duplicates = [(2, f"{prefix} and {suffix_a}"), (6, "same"), (6, "same")]
    assert bag(
        drop_near_duplicates(documents(spark, expected + duplicates))
    ) == Counter(expected)
