"""Link the members of each group using a pairwise predicate, without materializing all pairs.

Each group is split into blocks of bounded load, and a task returns only a block's spanning forest.
The most central member, the anchor, is replicated to every block of its group. Members connected
to it are linked across blocks without being compared, so a large group of near-duplicates takes
linear work. Only unanchored members (flagged `loose`) are then replicated to the other blocks,
which makes the result exact. That step is quadratic in their number, so groups with many of them
first get extra anchors, and members that provably have no link outside their current connected
component (`family`) are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import to_record_batch, map_batches, iter_rows
from orderloom.operators.components import label_components
from orderloom.operators.joins import lookup, union_all
from orderloom.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000
# Up to this many blocks of unanchored members, comparing them is cheaper than finding isolated nodes.
MAX_LOOSE_BLOCKS = 8
# Keep adding anchors while the last one connected at least this fraction of unanchored members.
MIN_ANCHORED_SHARE = 0.1

# Takes a tile's payloads and returns a function that, given a member index and candidate indices,
# reports which candidates are linked to that member.
PairTest = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]
# Takes complete groups as `(group, node, family)` and returns `(group, node)` for some members
# that are guaranteed to have no link to another component in their group.
IsolatedNodeSearch = Callable[[DataFrame], DataFrame]


class _TileMember(NamedTuple):
    """A member of a tile: one block of a group plus one bucket (`party`) of replicated members."""

    group: int
    block: int
    party: int
    resident: bool
    node: int
    root: int
    blocks: int
    load: float
    payload: bytes


_EDGES = pa.schema({"a": pa.int64(), "b": pa.int64()})
_FOREST = pa.schema(
    dict.fromkeys(("group", "block", "blocks", "node", "root"), pa.int64())
    | {"load": pa.float64(), "loose": pa.bool_()}
)


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    pair_test: PairTest,
    find_isolated: IsolatedNodeSearch | None = None,
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all linked pairs within groups.

    `members` has the columns `group`, `node`, `load` (the fraction of a block the member occupies)
    and `centrality` (its estimated link count, which affects performance but not the result).
    `payloads` has `node` and the binary `payload` passed to `pair_test`.
    """
    forest = _build_anchor_forest(members, payloads, pair_test)
    edges = _forest_to_edges(forest)
    multi_block_members = forest.filter("blocks > 1")
    if multi_block_members.filter("loose").isEmpty():
        return edges
    if find_isolated and not _find_oversized_groups(multi_block_members).isEmpty():
        edges = union_all(
            [
                edges,
                *_link_to_extra_anchors(
                    members, multi_block_members, payloads, pair_test
                ),
            ]
        )
        multi_block_members = _prune_oversized_groups(
            multi_block_members, edges, find_isolated
        )
    return edges.unionByName(
        _forest_to_edges(
            _build_tile_forests(
                _visits(multi_block_members, payloads), pair_test, across=True
            )
        )
    )


def label_connected_components(
    nodes: DataFrame, edges: DataFrame, name: str
) -> DataFrame:
    """Add column `name` with the smallest `node` in each node's connected component.

    `edges` should be cheap to read twice. Each task first contracts its partition of the edges
    into star graphs, which saves most of the distributed iterations.
    """
    num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    star_edges = map_batches(edges.repartition(num_partitions), _to_star_edges, _EDGES)
    return label_components(nodes, "node", star_edges, name)


def _build_anchor_forest(
    members: DataFrame, payloads: DataFrame, pair_test: PairTest
) -> DataFrame:
    """Build a spanning forest per block, flagging members not connected to the anchor as `loose`."""
    rank = F.struct("centrality", "node")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("load")).alias("blocks"),
        F.max(rank).alias("top"),
    )
    group_members = lookup(
        members, group_stats.filter("size > 1"), ["group"], "inner"
    ).select("group", "node", "load", "blocks", F.expr("node <> top.node AS resident"))
    tile_members = lookup(group_members, payloads, ["node"], "inner").selectExpr(
        "*",
        "explode(IF(resident, array(pmod(xxhash64(node), blocks)), sequence(0, blocks - 1))) block",
        "0L AS party",
        "node AS root",
    )
    return _build_tile_forests(tile_members, pair_test)


def _forest_to_edges(forest: DataFrame) -> DataFrame:
    return forest.filter("node <> root").selectExpr("node AS a", "root AS b")


def _count_loose_blocks(members: DataFrame) -> DataFrame:
    """Count the blocks needed to hold the unanchored members of each group that has any."""
    return (
        members.filter("loose")
        .groupBy("group")
        .agg(F.ceil(F.sum("load")).alias("parties"))
    )


def _find_oversized_groups(members: DataFrame) -> DataFrame:
    return _count_loose_blocks(members).filter(f"parties > {MAX_LOOSE_BLOCKS}")


def _link_to_extra_anchors(
    members: DataFrame, forest: DataFrame, payloads: DataFrame, pair_test: PairTest
) -> Iterator[DataFrame]:
    """Yield edges among the unanchored members of oversized groups.

    The input shrinks geometrically with each pass, so the total work is linear.
    """
    max_unanchored = math.inf
    while True:
        unanchored = lookup(
            forest.filter("loose"), _find_oversized_groups(forest), ["group"], "semi"
        )
        if not 0 < (count := unanchored.count()) <= max_unanchored:
            return
        max_unanchored = count * (1 - MIN_ANCHORED_SHARE)
        forest = _build_anchor_forest(
            members.join(unanchored, ["group", "node"], "semi"), payloads, pair_test
        )
        yield _forest_to_edges(forest)


def _prune_oversized_groups(
    members: DataFrame, edges: DataFrame, find_isolated: IsolatedNodeSearch
) -> DataFrame:
    """Drop isolated nodes from oversized groups.

    In those groups, only members outside the largest component are flagged as `loose`.
    """
    flagged = materialize(
        lookup(members, _find_oversized_groups(members), ["group"]), "members"
    )
    oversized = flagged.filter("parties IS NOT NULL").dropDuplicates(["group", "node"])
    oversized = materialize(
        label_connected_components(oversized, edges, "family"), "members"
    )
    candidates = oversized.join(
        find_isolated(oversized.select("group", "node", "family")),
        ["group", "node"],
        "anti",
    )
    candidates = materialize(candidates, "members")
    component_sizes = candidates.groupBy("group", "family").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.expr("max_by(family, (count, family)) AS largest")
    )
    relabelled = lookup(candidates, largest_components, ["group"]).withColumns(
        {"root": F.col("family"), "loose": F.expr("family <> largest")}
    )
    unchanged = flagged.filter("parties IS NULL")
    return union_all(df.select(members.columns) for df in (unchanged, relabelled))


def _visits(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Build tiles that pair unanchored members, in buckets of bounded load, with all other blocks."""
    members = lookup(members, _count_loose_blocks(members), ["group"], "inner")
    members = lookup(members, payloads, ["node"], "inner")
    resident_tiles_sql = (
        "transform(sequence(0, parties - 1), party -> (block, party, true AS resident))"
    )
    replica_tiles_sql = """transform(
        array_remove(sequence(0, blocks - 1), block),
        block -> (block, pmod(xxhash64(node), parties) AS party, false AS resident))"""
    return members.selectExpr(
        *("group", "node", "root", "blocks", "load", "payload"),
        f"inline(concat({resident_tiles_sql}, IF(loose, {replica_tiles_sql}, array())))",
    )


def _build_tile_forests(
    tile_members: DataFrame, pair_test: PairTest, across: bool = False
) -> DataFrame:
    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(
            map(_TileMember._make, iter_rows(batches)), key=lambda member: member[:3]
        )
        rows = chain.from_iterable(
            _build_tile_forest(list(tile), pair_test, across) for _, tile in tiles
        )
        return (to_record_batch(chunk, _FOREST) for chunk in batched(rows, 10_000))

    partition_cols = _TileMember._fields[:3]
    sort_cols = _TileMember._fields[:5]
    sorted_members = (
        tile_members.select(*_TileMember._fields)
        .repartition(*partition_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return materialize(map_batches(sorted_members, build_forests, _FOREST), "forest")


def _build_tile_forest(
    tile_members: list[_TileMember], pair_test: PairTest, across: bool
) -> Iterator[tuple]:
    """Link each member to the first member of its component, skipping already connected pairs.

    Replicas are sorted before the block's own (`resident`) members. With `across`, only
    replica-resident pairs are compared.
    """
    num_replicas = sum(not member.resident for member in tile_members)
    are_linked = pair_test([member.payload for member in tile_members])
    first_index_by_root: dict[int, int] = {}
    labels = np.array(
        [
            first_index_by_root.setdefault(member.root, index)
            for index, member in enumerate(tile_members)
        ]
    )
    for current in range(num_replicas if across else len(tile_members) - 1):
        start = num_replicas if across else current + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[current])
        if len(candidates) and len(
            linked := candidates[are_linked(current, candidates)]
        ):
            merge_mask = np.zeros(len(tile_members), bool)
            merge_mask[labels[linked]] = merge_mask[labels[current]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
    for member, label in zip(tile_members, labels.tolist()):
        root = tile_members[label].node
        yield member.group, member.block, member.blocks, member.node, root, member.load, label > 0


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to the smallest in its local component."""
    endpoints = [
        np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"a": nodes, "b": nodes[parents]})
