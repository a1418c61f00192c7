"""Near-duplicate detection by b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010).

Documents with identical shingle sets collapse into one node. Nodes that share an LSH band are
compared by packed signature, and likely matches form candidate clusters. Text is then fetched only
for clustered nodes, and every edge is verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from orderloom.llm.batches import annotate, as_bytes, splitmix64
from orderloom.llm.columns import Workspace, column, text_or_empty
from orderloom.llm.linking import label_connected_components, link_within_groups
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize, tracked_scratch

MAX_BROADCAST_IDS = 2_000_000
SHINGLES_PER_PASS = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and text similarity checks.

    The default banding misses a pair with similarity 0.8 about five times in a million, and more
    similar pairs far less often. A lower `threshold` needs fewer `band_rows`. A pair is pruned by
    its estimate only if that is more than `tolerance` standard errors below the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    bits: int = 2
    tolerance: float = 5.0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("bits must be 1, 2, 4 or 8")
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all counts must be positive"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def per_million(self) -> int:
        """The threshold in integer parts per million, so pairs exactly at the threshold match."""
        return round(self.threshold * 10**6)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        shingles = word_hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingles = (
                splitmix64(shingles) + word_hashes[offset : offset + len(shingles)]
            )
        shingles = np.sort(splitmix64(shingles))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def sketch(self, texts: pa.Array) -> tuple[list, list, list, pa.Array]:
        """Return each text's shingle count, shingle set digest, packed signature and band keys."""
        shingle_sets = [self.shingles(text) for text in as_bytes(texts)]
        multipliers = (
            splitmix64(np.arange(1, self.hashes + 1, dtype=np.uint64))[:, None] | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), self.hashes), np.iinfo(np.uint64).max, np.uint64
        )
        for doc_min_hashes, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), SHINGLES_PER_PASS):
                products = multipliers * shingles[start : start + SHINGLES_PER_PASS]
                np.minimum(doc_min_hashes, products.min(axis=1), out=doc_min_hashes)
        # A multiply-shift hash is the upper half of the product.
        min_hashes >>= 32
        band_keys = np.arange(self.bands, dtype=np.uint64) << 32
        for row in range(self.band_rows):
            band_keys = splitmix64(band_keys + min_hashes[:, row :: self.band_rows])
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * self.bands
        return (
            [len(shingles) for shingles in shingle_sets],
            [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [signature.tobytes() for signature in self._pack(min_hashes)],
            pa.ListArray.from_arrays(offsets, band_keys.view(np.int64).ravel()),
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for b-bit collisions."""
        diff_bits = signature ^ candidates
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)
        return 1 - mismatches / self.hashes / (1 - 2.0**-self.bits)

    def signature_test(self, signatures: list[bytes]) -> Callable:
        """Build a predicate for signature pairs whose similarity may meet the threshold."""
        packed = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), -1
        )
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        std_error = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.hashes)
            / no_collision_prob
        )
        min_estimate = self.threshold - self.tolerance * std_error
        return (
            lambda index, candidates: self.estimate(packed[index], packed[candidates])
            >= min_estimate
        )

    def exact_test(self, texts: list[bytes]) -> Callable:
        """Build a predicate for text pairs whose exact Jaccard similarity meets the threshold."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])

        def meets_threshold(index: int, candidates: np.ndarray) -> np.ndarray:
            is_present = np.zeros(len(unique_shingles), bool)
            is_present[shingle_sets[index]] = True
            intersection = np.array(
                [np.count_nonzero(is_present[shingle_sets[i]]) for i in candidates]
            )
            union = sizes[index] + sizes[candidates] - intersection
            return (intersection > 0) & (
                10**6 * intersection >= self.per_million * union
            )

        return meets_threshold

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        hashes_per_word = 64 // self.bits
        low_bits = np.pad(
            min_hashes & (2**self.bits - 1),
            ((0, 0), (0, -self.hashes % hashes_per_word)),
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(len(min_hashes), -1, hashes_per_word) << shifts, axis=2
        )


@dataclass(frozen=True)
class BlockSizes:
    """Block sizes for splitting skewed buckets or clusters. These affect task size, not results."""

    signatures: int = 1024
    texts: int = 256
    shingles: int = 1_000_000


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return the integer `key`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    forms one shingle. Documents share an edge if their exact Jaccard similarity meets the threshold.
    `component_id` is the smallest key in the connected component, and that document is `kept`.

    Null and blank texts have no shingles or edges. A row with a null key has no edges, gets a null
    component and is kept. Rows that share a key are treated as one document and get the same result.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        column(key).cast("bigint").alias("node"), text_or_empty(text).alias("text")
    )
    schema = "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
    sketches = annotate(texts, [F.col("text")], schema, minhash.sketch).drop("text")
    sketches = materialize(sketches, "sketches")
    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    unique_sketches = valid_sketches.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.max("node").alias("last"),
        *(F.first(name).alias(name) for name in ("n_shingles", "signature", "bands")),
    )
    unique_sketches = materialize(unique_sketches, "classes")

    duplicate_digests = unique_sketches.filter("node < last").selectExpr(
        "digest", "node AS b"
    )
    duplicate_edges = lookup(
        valid_sketches.selectExpr("digest", "node AS a"),
        duplicate_digests,
        ["digest"],
        "inner",
    )
    verified_edges = _verify_candidates(
        _find_candidate_clusters(unique_sketches, texts, minhash, blocks),
        texts,
        minhash,
        blocks,
    )
    edges = verified_edges.unionByName(
        materialize(duplicate_edges.select("a", "b"), "copies")
    )
    return label_connected_components(
        sketches.select("node", "n_shingles"), edges, "component_id"
    ).select(
        F.col("node").alias(key),
        "n_shingles",
        "component_id",
        F.expr("node <=> component_id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all their columns."""
    workspace = Workspace(docs, node=column(key).cast("bigint"), text=column(text))
    with tracked_scratch() as cleanup_scratch:
        labeled_df = near_duplicates(workspace.rows, minhash, "node")
    duplicate_nodes = materialize(
        labeled_df.filter("NOT kept").select("node"), "dropped"
    )
    cleanup_scratch()
    return workspace.finish(_filter_by_nodes(workspace.rows, duplicate_nodes, "anti"))


def _find_candidate_clusters(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash, blocks: BlockSizes
) -> DataFrame:
    """Return nodes that share an LSH band with a likely match, with their cluster as `group`."""
    buckets = _find_shared_buckets(sketches).withColumn(
        "load", F.lit(1 / blocks.signatures)
    )
    signatures = sketches.selectExpr("node", "signature AS payload")
    find_isolated = partial(_find_isolated_nodes, texts, minhash)
    candidate_edges = link_within_groups(
        buckets, signatures, minhash.signature_test, find_isolated
    )
    endpoints = candidate_edges.selectExpr("explode(array(a, b)) AS node").distinct()
    centrality_df = buckets.groupBy("node").agg(F.max("centrality").alias("centrality"))
    nodes = (
        sketches.select("node", "n_shingles")
        .join(centrality_df, "node")
        .join(endpoints, "node", "semi")
    )
    return materialize(
        label_connected_components(nodes, candidate_edges, "group"), "clusters"
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return `group` (the band key), `node` and `centrality` for LSH buckets with multiple nodes.

    Centrality is the total size of a node's buckets. An original shares more bands with its edited
    copies than they do with each other, so it has the highest centrality.
    """
    buckets = sketches.select(F.explode_outer("bands").alias("group"), "node")
    bucket_sizes = buckets.groupBy("group").count()
    shared_buckets = lookup(
        buckets, bucket_sizes.filter("count > 1"), ["group"], "inner"
    )
    centrality_sql = "sum(count) OVER (PARTITION BY node) AS centrality"
    return materialize(
        shared_buckets.selectExpr("group", "node", centrality_sql), "buckets"
    )


def _verify_candidates(
    clusters: DataFrame, texts: DataFrame, minhash: MinHash, blocks: BlockSizes
) -> DataFrame:
    load = F.greatest(F.lit(1 / blocks.texts), F.col("n_shingles") / blocks.shingles)
    members = clusters.withColumn("load", F.least(load, F.lit(0.5)))
    payloads = _filter_by_nodes(texts, clusters.select("node"), "semi").selectExpr(
        "node", "CAST(text AS binary) AS payload"
    )
    find_isolated = partial(_find_isolated_nodes, texts, minhash)
    return link_within_groups(
        members, payloads.distinct(), minhash.exact_test, find_isolated
    )


def _find_isolated_nodes(
    texts: DataFrame, minhash: MinHash, members: DataFrame
) -> DataFrame:
    """Find members whose shingle overlap with all other families combined is too small to match.

    At threshold t, sets of a and b shingles need an overlap of at least both t * a and
    t * (a + b) / (1 + t), where b is at least the group's smallest set size. In linear time, this
    prunes groups of unrelated texts with shared boilerplate, edited copies just below the
    threshold, and families of duplicates whose originals are only loosely similar.
    """

    def compute_shingles(batch: pa.Array) -> list[list]:
        return [[minhash.shingles(text).view(np.int64) for text in as_bytes(batch)]]

    member_texts = _filter_by_nodes(
        texts, members.select("node").distinct(), "semi"
    ).distinct()
    shingle_sets = annotate(
        member_texts, [F.col("text")], "shingles array<bigint>", compute_shingles
    ).drop("text")
    shingle_sets = materialize(
        shingle_sets.withColumn("size", F.size("shingles")), "shingles"
    )
    families = members.select("node", "family").distinct()
    node_shingles = shingle_sets.join(families, "node").selectExpr(
        "node", "family", "explode(shingles) AS shingle"
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        F.expr("min(family) < max(family) AS is_common")
    )
    overlap_counts = (
        lookup(node_shingles, shingle_flags.filter("is_common"), ["shingle"], "semi")
        .groupBy("node")
        .count()
    )
    member_sizes = lookup(
        members, shingle_sets.groupBy("node").agg(F.min("size").alias("size")), ["node"]
    )
    min_sizes = member_sizes.groupBy("group").agg(F.min("size").alias("smallest"))
    member_stats = lookup(
        lookup(member_sizes, overlap_counts, ["node"]), min_sizes, ["group"]
    ).fillna({"count": 0})
    threshold = f"{minhash.per_million}L"
    below_min_overlap = f"""count * {10**6} < {threshold} * size
        OR count * ({10**6} + {threshold}) < {threshold} * (size + smallest)"""
    return member_stats.filter(below_min_overlap).select("group", "node")


def _filter_by_nodes(df: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Semi or anti join with `nodes`, broadcast when small enough to avoid shuffling the texts."""
    can_broadcast = nodes.count() <= MAX_BROADCAST_IDS
    return df.join(F.broadcast(nodes) if can_broadcast else nodes, "node", how)
