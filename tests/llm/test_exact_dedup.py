"""Test exact deduplication and its radix trie against pure-Python reference implementations."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm.exact_dedup import (
    TRIE_BYTES,
    drop_exact_duplicates,
    exact_duplicates,
)
from orderloom.llm.radix_trie import RadixTrie
from tests.llm.support import collect_by_doc_id, documents, generate_random_strings
from tests.support import bag, count_shuffle_bytes, configured, get_final_plan

LONG = "x" * 500_000
TEXTS = generate_random_strings(
    ["a", "A", "é", "😀", " ", "\t", "\x0b", "\r\n", "\u00a0", "\0"], 1500, 4
)
TEXTS += [None, None, LONG + "a", LONG + "b", LONG + " a"]


def brute_force_exact_dedup(texts: list) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(doc_id)
    rows = Counter()
    for content, doc_ids in groups.items():
        keep_id = min(doc_ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        digest = sha256(content.encode()).hexdigest()
        rows.update(
            (doc_id, keep_id, len(doc_ids), doc_id == keep_id, digest)
            for doc_id in doc_ids
        )
    return rows


@pytest.mark.parametrize("trie_bytes", [TRIE_BYTES, 2000])
def test_matches_reference_with_and_without_spilling(spark, trie_bytes):
    result = exact_duplicates(
        documents(spark, TEXTS).repartition(3), trie_bytes=trie_bytes
    )
    assert bag(result.drop("text")) == brute_force_exact_dedup(TEXTS)


def test_compares_text_bytes_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(
        "orderloom.llm.exact_dedup.xxh3_64_digest", lambda content: bytes(8)
    )
    assert bag(
        exact_duplicates(documents(spark, TEXTS)).drop("text")
    ) == brute_force_exact_dedup(TEXTS)


def test_identical_rows_are_counted_but_kept_once_and_null_ids_rank_last(spark):
    docs = documents(
        spark, [(4, "a"), (4, "a"), (None, "a"), (None, "b"), (-1, ""), (-2, None)]
    )
    result = exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept")
    assert bag(result) == Counter(
        [(4, 4, 3, True)] * 2
        + [
            (None, 4, 3, False),
            (None, None, 1, True),
            (-1, -2, 2, False),
            (-2, -2, 2, True),
        ]
    )
    assert bag(drop_exact_duplicates(docs)) == Counter(
        [(4, "a"), (None, "b"), (-2, None)]
    )


def test_drop_duplicates_shuffles_rows_once(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(drop_exact_duplicates(documents(spark, ["a", "a", "b"])))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert shuffle_keys == ["claim", "claim", "partition"]


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_unique_texts_are_not_shuffled(spark, operator):
    # Use random data so that compression cannot hide shuffled text.
    texts = [Random(seed).randbytes(10_000).hex() for seed in range(200)]
    docs = documents(spark, [*texts, f" {texts[0]}"])
    shuffle_bytes = count_shuffle_bytes(
        spark, lambda: operator(docs).drop("text").collect()
    )
    assert shuffle_bytes < sum(map(len, texts)) / 10


@pytest.mark.parametrize("broadcast_limit", [-1, 10_000])
def test_drop_duplicates_keeps_canonical_docs_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("orderloom.llm.exact_dedup.MAX_BROADCAST_TAGS", broadcast_limit)
    expected = Counter(
        (doc_id, TEXTS[doc_id])
        for doc_id, _, _, kept, _ in brute_force_exact_dedup(TEXTS)
        if kept
    )
    assert bag(drop_exact_duplicates(documents(spark, TEXTS))) == expected


def test_priority_selects_canonical_doc(spark):
    docs = documents(spark, ["a  b", "ab", "a b"])
    result = exact_duplicates(docs, priority=F.expr("nullif(doc_id, 2)"))
    assert collect_by_doc_id(result, "keep_id") == {0: 1, 1: 1, 2: 1}


@given(
    st.lists(st.text("abc", min_size=1, max_size=6).map(str.encode)),
    st.integers(0, 5000),
)
def test_trie_spills_whole_subtrees_without_data_loss(strings, max_bytes):
    trie = RadixTrie()
    for i, string in enumerate(strings):
        trie.insert(string, (i,))
    subtrees = list(trie.spill(max_bytes))
    assert trie.size <= max_bytes
    subtrees += trie.spill()
    assert len(subtrees) == len({string[0] for string in strings})
    assert sorted(entry for subtree in subtrees for entry in subtree) == [
        (string, (strings.index(string),), strings.count(string))
        for string in sorted(set(strings))
    ]
