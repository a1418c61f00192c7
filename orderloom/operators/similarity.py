"""Find all pairs of strings within edit distance 2 without a cross join.

Candidate pairs share a signature (blocking key). Neither signature type has false negatives.

* Coarse: letters and digits are split into eight character classes. Two edits affect at most four
  classes, so removing those four from both strings leaves equal subsequences. This takes 70
  signatures per string, regardless of length. Each uses characters from the whole string, so a
  common suffix such as "Trading Ltd" does not create an oversized bucket.
* Fine: every variant with up to two characters deleted. There are hundreds per string, but strings
  that share one are nearly equal, so the candidate count stays proportional to the result size.

Fine signatures are generated only for strings in oversized coarse buckets. Their count is
quadratic in string length, so the bucket size threshold is higher for long strings.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

MAX_EDITS = 2
# Up to this many strings of typical length, pairwise comparison is cheaper than fine signatures.
BUCKET_SIZE_THRESHOLD = 32
TYPICAL_LENGTH = 32

# Letters by descending frequency, then digits, so round-robin assignment balances the classes.
_ALPHABET = "ETAOINSRHLDCUMFPGWYBVKXJQZ0123456789"
_CLASSES = [_ALPHABET[start::8] for start in range(8)]


def find_similar_pairs(
    df: DataFrame, column: str, bucket_threshold: int = BUCKET_SIZE_THRESHOLD
) -> DataFrame:
    """Return `(text_a, text_b, distance)` for all distinct strings one or two edits apart.

    Each pair has `text_a < text_b`. Results are exact for any text, but uppercase Latin text is
    fastest. `bucket_threshold` only shifts work between coarse and fine signatures and never
    changes the result.
    """
    distinct_texts = (
        df.selectExpr(f"{column} AS text").filter("text IS NOT NULL").distinct()
    )
    # The strings are small but CPU-intensive, so their partitions must not be coalesced by size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coarse_signatures = _coarse_signatures(distinct_texts.repartition(num_partitions))
    size_limit = f"{bucket_threshold} * greatest(1, avg(power(length(text) / {TYPICAL_LENGTH}, 2)))"
    buckets = (
        coarse_signatures.groupBy("signature")
        .agg(
            F.expr("count(*) AS size"), F.expr(f"count(*) > {size_limit} AS is_crowded")
        )
        .filter("size > 1")
        # Spark's size estimates ignore `explode`; without hints it might broadcast signatures.
        .hint("merge")
    )
    shared_signatures = materialize(
        lookup(coarse_signatures, buckets, ["signature"], "inner"), "signatures"
    )

    large_bucket_texts = (
        shared_signatures.filter("is_crowded")
        .select("text")
        .distinct()
        .repartition(num_partitions)
    )
    candidates = _find_candidate_pairs(shared_signatures.filter("NOT is_crowded"))
    if not shared_signatures.filter("is_crowded").isEmpty():
        candidates = candidates.union(
            _find_candidate_pairs(_fine_signatures(large_bucket_texts))
        )
    return _verify_candidates(candidates)


def _coarse_signatures(texts: DataFrame) -> DataFrame:
    """Hash the subsequence of each string for every combination of four character classes.

    A subsequence is determined by the subsequences for each pair of its classes, so 28 passes
    over the string produce all 70 signatures.
    """
    class_ids = range(len(_CLASSES))
    pair_hashes = [
        f"xxhash64(regexp_replace(text, '[^{_CLASSES[a]}{_CLASSES[b]}]+', '')) AS kept_{a}_{b}"
        for a, b in combinations(class_ids, 2)
    ]
    signatures = ", ".join(
        f"xxhash64({subset_id}, {', '.join(f'kept_{a}_{b}' for a, b in combinations(subset, 2))})"
        for subset_id, subset in enumerate(
            combinations(class_ids, len(class_ids) - 2 * MAX_EDITS)
        )
    )
    hashed = texts.selectExpr("text", *pair_hashes)
    return hashed.selectExpr("text", f"explode(array({signatures})) AS signature")


def _fine_signatures(texts: DataFrame) -> DataFrame:
    """Hash each string after deleting position i, then j >= i. Deleting past the end is a no-op."""
    single_deletions = texts.selectExpr(
        "text", "explode(sequence(1, length(text) + 1)) AS i"
    ).selectExpr("text", "i", "overlay(text PLACING '' FROM i FOR 1) AS shorter")
    deletion_pairs = single_deletions.selectExpr(
        "*", "explode(sequence(i, length(shorter) + 1)) AS j"
    )
    return deletion_pairs.selectExpr(
        "text", "xxhash64(overlay(shorter PLACING '' FROM j FOR 1)) AS signature"
    ).distinct()


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return pairs whose lengths differ by at most `MAX_EDITS`, once per shared signature."""
    left = signatures.selectExpr("signature", "text AS text_a")
    right = signatures.selectExpr("signature", "text AS text_b")
    return (
        left.join(right.hint("merge"), "signature")
        .filter(
            f"text_a < text_b AND abs(length(text_a) - length(text_b)) <= {MAX_EDITS}"
        )
        .select("text_a", "text_b")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidate pairs and return those within `MAX_EDITS`, with their edit distance.

    The threshold is wrapped in an aggregate so that `levenshtein` runs after the grouping, once
    per pair rather than once per shared signature.
    """
    distance = F.expr(f"levenshtein(text_a, text_b, max({MAX_EDITS})) AS distance")
    return candidates.groupBy("text_a", "text_b").agg(distance).filter("distance > 0")
