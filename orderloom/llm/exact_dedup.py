"""Exact deduplication that uses Patricia tries to select the surviving row for each text.

Normalized texts are partitioned by content hash and length. A text with a unique partition key has
no duplicates, so it is not shuffled. Each task inserts the remaining texts into a trie to combine
duplicates map-side, spilling whole subtrees to the shuffle when the trie exceeds its memory budget.
The shuffle output is sorted by partition key, and a second trie merges the partial results by
exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from orderloom.llm.batches import (
    annotate,
    as_bytes,
    to_record_batch,
    map_batches,
    iter_rows,
)
from orderloom.llm.columns import WHITESPACE, Workspace, column, text_or_empty
from orderloom.llm.radix_trie import RadixTrie
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

TRIE_BYTES = 2**25
MAX_BROADCAST_TAGS = 2_000_000

_IGNORED_BYTES = WHITESPACE.encode()
# Content hash and length. They prefix every trie key to keep the subtrees balanced.
_PARTITION_BYTES = 8 + 4
_TAGGED_SCHEMA = pa.schema({"partition": pa.binary(), "tag": pa.int64()})
_SURVIVOR_FIELDS = dict.fromkeys(("keep_priority", "keep_id", "group_size"), pa.int64())
_PARTIAL_SCHEMA = pa.schema(
    {"partition": pa.binary(), "content": pa.binary()} | _SURVIVOR_FIELDS
)
_FINAL_SCHEMA = pa.schema({"text_sha256": pa.string()} | _SURVIVOR_FIELDS)


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    priority: Column | None = None,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Add `keep_id`, `group_size`, `kept` and `text_sha256` to every row.

    Texts are duplicates if they are identical after removing ASCII whitespace, and `text_sha256`
    is the digest of that normalized form. Each group keeps the row with the highest integer
    `priority`, which defaults to the original text length. Ties go to the smallest integer `key`.

    Null, empty and blank texts are all duplicates of each other. Null keys and priorities rank
    last. Duplicates with the same key and priority are each counted and get the same result. Empty
    input gives empty output. Other columns pass through unless they share an output column's name.
    """
    workspace = _build_workspace(docs, key, text, priority)
    candidates = workspace.rows.join(
        _find_candidate_tags(workspace.rows), "tag", "semi"
    )
    annotated = lookup(
        _with_digest(workspace.rows),
        _select_survivors(candidates, trie_bytes),
        ["text_sha256"],
    )
    output_exprs = {
        "keep_id": "IF(group_size IS NULL, id, keep_id)",
        "group_size": "coalesce(group_size, 1)",
        "kept": "group_size IS NULL OR (id <=> keep_id AND priority <=> keep_priority)",
    }
    annotated = annotated.withColumns(
        {name: F.expr(sql) for name, sql in output_exprs.items()}
    )
    return workspace.finish(annotated, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    priority: Column | None = None,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return one unchanged row per `exact_duplicates` group, even if its survivor is repeated."""
    workspace = _build_workspace(docs, key, text, priority)
    tags = _find_candidate_tags(workspace.rows)
    unique_rows = workspace.rows.join(tags, "tag", "anti")
    candidates = materialize(workspace.rows.join(tags, "tag", "semi"), "contested")
    # The join key includes the row's own key, which spreads duplicates across tasks to avoid skew.
    # Using a plain string lets the join reuse the shuffle from dropDuplicates.
    join_key_template = "format_string('%s %s %s', text_sha256, {}, {}) AS claim"
    keyed_candidates = _with_digest(candidates).selectExpr(
        "*", join_key_template.format("id", "priority")
    )
    survivor_keys = _select_survivors(candidates, trie_bytes).selectExpr(
        join_key_template.format("keep_id", "keep_priority")
    )
    survivors = keyed_candidates.dropDuplicates(["claim"]).join(survivor_keys, "claim")
    return workspace.finish(unique_rows).union(workspace.finish(survivors))


def _build_workspace(
    docs: DataFrame, key: str, text: str, priority: Column | None
) -> Workspace:
    priority = F.length(text_or_empty(text)) if priority is None else priority
    row_id = column(key).cast("bigint")
    tag = F.xxhash64(row_id, text_or_empty(text))
    return Workspace(
        docs,
        text=text_or_empty(text),
        priority=priority.cast("bigint"),
        id=row_id,
        tag=tag,
    )


def _find_candidate_tags(df: DataFrame) -> DataFrame:
    """Return the tags of rows that share a partition key. Only these rows can have duplicates.

    Tag collisions are harmless: a row with the same tag as a candidate is also added to the tries.
    """

    def compute_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = (
                text.translate(None, _IGNORED_BYTES) for text in as_bytes(batch["text"])
            )
            partition_keys = [
                xxh3_64_digest(text) + len(text).to_bytes(4) for text in contents
            ]
            yield pa.record_batch([partition_keys, batch["tag"]], schema=_TAGGED_SCHEMA)

    keyed_tags = materialize(
        map_batches(df.select("text", "tag"), compute_partition_keys, _TAGGED_SCHEMA),
        "partitions",
    )
    duplicate_keys = keyed_tags.groupBy("partition").count().filter("count > 1")
    tags = materialize(
        lookup(keyed_tags, duplicate_keys, ["partition"], "semi")[["tag"]].distinct(),
        "tags",
    )
    return F.broadcast(tags) if tags.count() <= MAX_BROADCAST_TAGS else tags


def _with_digest(df: DataFrame) -> DataFrame:
    def compute_digests(texts: pa.Array) -> list[list[str]]:
        return [
            [
                sha256(text.translate(None, _IGNORED_BYTES)).hexdigest()
                for text in as_bytes(texts)
            ]
        ]

    return annotate(df, [F.col("text")], "text_sha256 string", compute_digests)


def _select_survivors(df: DataFrame, trie_bytes: int) -> DataFrame:
    """Return one row per distinct text with its digest, survivor and group size."""

    def aggregate_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie()
        for text, priority, row_id in iter_rows(batches):
            content = text.translate(None, _IGNORED_BYTES)
            partition_key = xxh3_64_digest(content) + len(content).to_bytes(4)
            trie.insert(partition_key + content, _sort_key(priority, row_id))
            if trie.size > trie_bytes:
                yield from map(_to_partial_batch, trie.spill(down_to=trie_bytes // 2))
        yield from map(_to_partial_batch, trie.spill())

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie()
        for partition_key, group in groupby(iter_rows(batches), key=lambda row: row[0]):
            for _, content, priority, row_id, count in group:
                trie.insert(partition_key + content, _sort_key(priority, row_id), count)
            # The input is sorted, so the subtrees built so far are complete and safe to emit.
            if trie.size > trie_bytes:
                yield from map(_to_final_batch, trie.spill())
        yield from map(_to_final_batch, trie.spill())

    texts = df.select(F.col("text").cast("binary"), "priority", "id")
    partials = map_batches(texts, aggregate_partials, _PARTIAL_SCHEMA).repartition(
        "partition"
    )
    return map_batches(
        partials.sortWithinPartitions("partition"), merge_partials, _FINAL_SCHEMA
    )


def _sort_key(priority: int | None, row_id: int | None) -> tuple:
    """Return the sort key that ranks duplicates, ending with the original priority and row ID."""
    return (
        priority is None,
        -(priority or 0),
        row_id is None,
        row_id or 0,
        priority,
        row_id,
    )


def _to_partial_batch(entries: list) -> pa.RecordBatch:
    prefix_len = _PARTITION_BYTES
    rows = [
        (trie_key[:prefix_len], trie_key[prefix_len:], *survivor[-2:], count)
        for trie_key, survivor, count in entries
    ]
    return to_record_batch(rows, _PARTIAL_SCHEMA)


def _to_final_batch(entries: list) -> pa.RecordBatch:
    rows = [
        (sha256(trie_key[_PARTITION_BYTES:]).hexdigest(), *survivor[-2:], count)
        for trie_key, survivor, count in entries
    ]
    return to_record_batch(rows, _FINAL_SCHEMA)
