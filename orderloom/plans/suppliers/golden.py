"""Build one golden record per supplier from its variants in staging, the feed and the ledger.

A migration looks up suppliers by name and rejects any order, along with its lines, whose supplier
name matches multiple sets of details. Rewriting staging with golden records removes the ambiguity.

Two names resolve to the same supplier if they

* differ only in case and spacing (a lookup by name cannot distinguish identical names either), or
* are within edit distance 2 and share an email, phone, address or contact person, or
* start with the same word and share an email or phone.

A shared contact alone is not a match, because companies can share a switchboard or bookkeeper.

Different companies may also have the same name. They get one record to keep the lookup unique, but
it is flagged as `conflicting` and takes all its details from a single variant to avoid mixing them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.contacts import is_email, is_phone, supplier_columns
from orderloom.functions.text import name_key
from orderloom.model import SUPPLIERS, SUPPLIER_DETAIL_COLUMNS, SUPPLIER_VALUE_COLUMNS
from orderloom.operators.components import label_components, star_edges
from orderloom.operators.joins import get_latest_per_key, lookup, union_all
from orderloom.operators.similarity import find_similar_pairs
from orderloom.plans.suppliers.identity import CONTACT_MATCH_KEYS
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import empty_as_null

# A value must appear in this many feed entries to count as a real change rather than a typo.
MIN_CONFIRMING_ENTRIES = 2


class GoldenSuppliers(NamedTuple):
    """`records` has one row per supplier; `aliases` maps each `typed_name` to its golden name."""

    records: DataFrame
    aliases: DataFrame

    def of_ledger(self, ledger_suppliers: DataFrame) -> DataFrame:
        """Map each ledger supplier to its golden name and ID, both null if it has no name."""
        records = lookup(self.aliases, self.records, ["supplier_name"]).selectExpr(
            "typed_name AS supplier_name",
            "supplier_name AS golden_name",
            "ledger_supplier_id AS golden_supplier_id",
            "conflicting",
        )
        mapped = lookup(
            ledger_suppliers.select("supplier_id", "supplier_name"),
            records,
            ["supplier_name"],
        )
        return mapped.select("supplier_id", *records.columns)

    def rewrite(self, staging: DataFrame) -> DataFrame:
        """Replace the five supplier columns in `staging` with their golden record values."""
        replacements = lookup(self.aliases, self.records, ["supplier_name"]).selectExpr(
            "typed_name",
            "supplier_name",
            "supp_contact_name",
            "supp_address",
            "nullif(concat_ws(',', supp_contact_1, supp_contact_2), '') AS supp_contact_number",
            "supp_email",
        )
        base_rows = staging.withColumnRenamed("supplier_name", "typed_name")
        base_rows = base_rows.drop(*replacements.columns[1:])
        return lookup(base_rows, replacements, ["typed_name"]).select(staging.columns)


def build_golden_suppliers(
    staging: DataFrame, feed: DataFrame, ledger_suppliers: DataFrame
) -> GoldenSuppliers:
    """Run entity resolution on the suppliers from all three sources.

    Names and emails are unique across records, and every detail fits its column width. Each record
    has the six supplier values, a `conflicting` flag and merge counts. `ledger_supplier_id` is the
    lowest non-conflicting ledger ID; use `of_ledger` to map the remaining IDs.
    """
    variants = materialize(
        _get_supplier_variants(staging, feed, ledger_suppliers), "supplier-variants"
    )
    entities = label_components(
        variants, "name", _build_match_edges(variants), "entity"
    )
    resolved = materialize(
        _flag_conflicts(materialize(entities, "entities")), "resolved-variants"
    )
    entity_stats = resolved.groupBy("entity").agg(
        F.expr(
            "min(ledger_supplier_id) FILTER (WHERE NOT contradicts) AS ledger_supplier_id"
        ),
        F.expr("bool_or(contradicts) AS conflicting"),
        F.expr("count(DISTINCT supplier_name) AS spelling_count"),
        F.expr("count(*) AS variant_count"),
        *(
            F.sum(column).alias(column)
            for column in ("staging_rows", "feed_entries", "ledger_rows")
        ),
    )
    records = materialize(
        _apply_survivorship_rules(resolved).join(entity_stats, "entity"),
        "golden-records",
    )
    spellings = resolved.selectExpr("entity", "supplier_name AS typed_name").distinct()
    aliases = lookup(spellings, records, ["entity"]).select(
        "typed_name", "supplier_name"
    )
    return GoldenSuppliers(records.drop("entity"), aliases)


def _get_supplier_variants(
    staging: DataFrame, feed: DataFrame, ledger_suppliers: DataFrame
) -> DataFrame:
    """Return distinct supplier variants with a normalized `name` and per-source counts."""
    sources = [
        staging.select("src_seq", *supplier_columns()),
        feed.select("entry_id", "entered_at", *supplier_columns()).distinct(),
        empty_as_null(ledger_suppliers.select(SUPPLIERS.columns)),
    ]
    return (
        union_all(sources, fill_missing=True)
        .groupBy(*SUPPLIER_VALUE_COLUMNS)
        .agg(
            F.expr("count(src_seq) AS staging_rows"),
            F.expr("count(entry_id) AS feed_entries"),
            F.expr("count(supplier_id) AS ledger_rows"),
            F.expr("max(entered_at) AS last_entered"),
            F.expr("min(supplier_id) AS ledger_supplier_id"),
        )
        .filter("trim(supplier_name) <> ''")
        .withColumn("name", name_key("supplier_name"))
    )


def _build_match_edges(variants: DataFrame) -> DataFrame:
    """Build edges between normalized names that refer to the same supplier."""

    def explode_match_keys(*key_exprs: str) -> DataFrame:
        exploded = variants.selectExpr(
            "name", f"explode(array({', '.join(key_exprs)})) AS clue"
        )
        return exploded.filter("clue IS NOT NULL").distinct()

    match_keys = explode_match_keys(
        *CONTACT_MATCH_KEYS,
        name_key.sql("supp_address"),
        name_key.sql("supp_contact_name"),
    )
    # Only names that share a match key can be linked, so exclude the rest from fuzzy matching.
    shared_keys = match_keys.groupBy("clue").count().filter("count > 1")
    match_keys = materialize(
        lookup(match_keys, shared_keys, ["clue"], "semi"), "shared-clues"
    )
    fuzzy_matches = (
        find_similar_pairs(match_keys, "name")
        .selectExpr("text_a AS a", "text_b AS b")
        .join(match_keys.toDF("clue", "a"), "a")
        .join(match_keys.toDF("clue", "b"), ["b", "clue"], "semi")
    )
    contacts = explode_match_keys(*CONTACT_MATCH_KEYS).withColumn(
        "leading_word", F.substring_index("name", " ", 1)
    )
    return fuzzy_matches.select("a", "b").union(
        star_edges(contacts, "name", ["leading_word", "clue"])
    )


def _flag_conflicts(variants: DataFrame) -> DataFrame:
    """Flag conflicting variants (`contradicts`) and those eligible for survivorship (`has_a_say`).

    An entity's primary variant is the most frequent one with a valid contact. Another variant
    conflicts with it if at least two of email, phones and address differ and none match, or if both
    are ledger suppliers with different emails. On a conflict, only the primary variant is eligible.
    """
    email, *phones = CONTACT_MATCH_KEYS
    profile_expr = f"""struct(
        {email} AS email,
        nullif(array_compact(array({", ".join(phones)})), array()) AS phones,
        {name_key.sql("supp_address")} AS address,
        ledger_rows > 0 AS is_stored,
        struct({", ".join(SUPPLIER_DETAIL_COLUMNS)}) AS details)"""
    rank_expr = f"""struct(
        coalesce({", ".join(CONTACT_MATCH_KEYS)}) IS NOT NULL,
        staging_rows + feed_entries + ledger_rows,
        profile)"""
    profiled = variants.withColumn("profile", F.expr(profile_expr))
    primary_variants = profiled.groupBy("entity").agg(
        F.expr(f"max({rank_expr}).profile AS leader")
    )
    matches_expr = """array_compact(array(
        profile.email = leader.email,
        arrays_overlap(profile.phones, leader.phones),
        profile.address = leader.address))"""
    conflict_expr = f"""size({matches_expr}) >= 2 AND NOT array_contains({matches_expr}, true)
        OR (profile.is_stored AND leader.is_stored AND profile.email <> leader.email) IS TRUE"""
    compared = lookup(profiled, primary_variants, ["entity"]).withColumn(
        "contradicts", F.expr(conflict_expr)
    )
    conflicting_entities = (
        compared.filter("contradicts")
        .selectExpr("entity", "true AS is_disputed")
        .distinct()
    )
    eligible_expr = (
        "is_disputed IS NULL OR profile.details = leader.details AS has_a_say"
    )
    flagged = lookup(compared, conflicting_entities, ["entity"])
    return flagged.selectExpr(*variants.columns, "contradicts", eligible_expr)


def _apply_survivorship_rules(resolved: DataFrame) -> DataFrame:
    """Select each of an entity's six values independently from its eligible variants.

    Prefer well-formed values, then the detail most recently confirmed in the feed (suppliers can
    relocate), then the most frequent value.
    """
    stack_args = ", ".join(
        f"'{f.name}', {f.width}, {f.name}" for f in SUPPLIERS.fields[1:]
    )
    well_formed_expr = f"""CASE
        WHEN field = 'supp_email' THEN {is_email.sql("value")}
        WHEN field IN ('supp_contact_1', 'supp_contact_2') THEN {is_phone.sql("value")}
        ELSE octet_length(value) <= width
    END"""
    confirmed_expr = (
        f"field <> 'supplier_name' AND sum(feed_entries) >= {MIN_CONFIRMING_ENTRIES}"
    )
    candidates = (
        resolved.selectExpr(
            "*",
            f"stack({len(SUPPLIER_VALUE_COLUMNS)}, {stack_args}) AS (field, width, value)",
        )
        .filter(
            "trim(value) <> '' AND (octet_length(value) <= width OR field = 'supplier_name')"
        )
        .filter("has_a_say OR field = 'supplier_name'")
        .groupBy("entity", "field", "width", "value")
        .agg(
            F.expr(f"{well_formed_expr} AS well_formed"),
            F.expr(f"IF({confirmed_expr}, max(last_entered), NULL) AS confirmed_at"),
            F.expr("sum(staging_rows + feed_entries + ledger_rows) AS votes"),
            F.expr("sum(ledger_rows) AS ledger_rows"),
        )
    )
    # Assign a shared email to the entity that owns it in the ledger, or else the one using it most.
    emails = get_latest_per_key(
        candidates.filter("field = 'supp_email'"),
        ["value"],
        ["ledger_rows", "votes", "entity"],
    )
    rank_expr = "struct(well_formed, confirmed_at, votes, ledger_rows, value)"
    golden_values = (
        candidates.filter("field <> 'supp_email'")
        .unionByName(emails)
        .groupBy("entity")
        .agg(
            *(
                F.expr(
                    f"max_by(value, {rank_expr}) FILTER (WHERE field = '{column}') AS {column}"
                )
                for column in SUPPLIER_VALUE_COLUMNS
            )
        )
    )
    return golden_values.withColumn(
        "supp_contact_2", F.expr("nullif(supp_contact_2, supp_contact_1)")
    )
