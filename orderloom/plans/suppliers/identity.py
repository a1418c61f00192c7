"""Match supplier names by shared contact details or edit distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.contacts import is_email, is_phone, supplier_columns
from orderloom.functions.text import ascii_lower, name_key
from orderloom.operators.components import label_components, star_edges
from orderloom.operators.joins import lookup, union_all
from orderloom.operators.similarity import find_similar_pairs
from orderloom.sources.scratch import materialize

# Email and phone match keys. Malformed values become null so they cannot link unrelated suppliers.
CONTACT_MATCH_KEYS = (
    f"IF({is_email.sql('supp_email')}, {ascii_lower.sql('supp_email')}, NULL)",
    f"IF({is_phone.sql('supp_contact_1')}, supp_contact_1, NULL)",
    f"IF({is_phone.sql('supp_contact_2')}, supp_contact_2, NULL)",
)


def build_identity_clusters(staging: DataFrame) -> DataFrame:
    """Assign each raw supplier name to a cluster based on shared emails and phones.

    Matching is transitive. Each cluster takes its ID and name from its earliest staging row.
    """
    contact_rows = (
        staging.filter("supplier_name IS NOT NULL")
        .select("src_seq", *supplier_columns())
        .selectExpr(
            "src_seq",
            "supplier_name",
            f"explode(array({', '.join(CONTACT_MATCH_KEYS)})) AS contact",
        )
    )
    min_src_seq = F.expr("min(src_seq) AS src_seq")
    contacts = materialize(
        contact_rows.groupBy("supplier_name", "contact").agg(min_src_seq), "contacts"
    )
    names = label_components(
        contacts.groupBy("supplier_name").agg(min_src_seq),
        "supplier_name",
        star_edges(contacts, "supplier_name", ["contact"]),
        "component",
    )
    clusters = names.groupBy("component").agg(
        F.expr("min(src_seq) AS cluster_id"),
        F.expr("min_by(supplier_name, src_seq) AS cluster_name"),
        F.expr("count(*) AS name_count"),
    )
    return lookup(names, clusters, ["component"], "inner").drop("component", "src_seq")


def find_similar_names(*tables: DataFrame) -> DataFrame:
    """Return all supplier name pairs with edit distance 1 or 2, ignoring case and spacing."""
    raw_names = union_all(table.select("supplier_name") for table in tables).distinct()
    normalized_names = raw_names.select(name_key("supplier_name").alias("name"))
    return find_similar_pairs(normalized_names, "name").toDF(
        "name_a", "name_b", "distance"
    )
