"""Duplicate detection and entity resolution for people and companies with multiple customer IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from lastro.codes import PLACEHOLDER_BIRTH_DATE
from lastro.functions import text, times
from lastro.operators.columns import evaluate_once
from lastro.operators.graph import connected_components
from lastro.operators.joins import lookup
from lastro.operators.similarity import find_similar_pairs
from lastro.sources.tables import read_table
from lastro.storage.workspace import checkpoint


def find_duplicate_candidates(customers: DataFrame) -> DataFrame:
    """Find customer pairs with the same birth date and names within edit distance 2, ignoring case and accents."""
    normalized_customers = checkpoint(
        evaluate_once(customers, "block", times.calendar_day("data_nascimento"))
        .where(f"block <> DATE '{PLACEHOLDER_BIRTH_DATE}'")
        .select(
            col("cod_cliente").alias("id"),
            "block",
            text.normalize_name(text.full_name()).alias("text"),
        )
    )
    return find_similar_pairs(normalized_customers.where("text <> ''")).selectExpr(
        "id_a AS cod_cliente_a",
        "id_b AS cod_cliente_b",
        "block AS data_nascimento",
        "bigint(distance) AS name_distance",
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group customers transitively linked by tax ID or email.

    Return each customer with its group ID (the smallest customer ID in the group) and group size.
    """
    # Emails contain an @ and tax IDs do not, so they can share a column without collisions.
    identifiers = array(text.normalize_tax_id("cpfcnpj"), text.normalize_email("email"))
    customer_identifiers = customers.select(
        col("cod_cliente").alias("node"), explode(identifiers).alias("identifier")
    ).where("identifier IS NOT NULL")
    # Link each customer to the smallest ID sharing its identifier, so the edge count is linear rather than quadratic.
    identifier_stats = customer_identifiers.groupBy("identifier").agg(
        F.min("node").alias("peer"), count("*").alias("holders")
    )
    edges = lookup(
        customer_identifiers,
        identifier_stats.where("holders > 1"),
        "identifier",
        how="inner",
    ).where("node <> peer")

    components = connected_components(edges)
    group_sizes = components.groupBy(col("component").alias("group_id")).agg(
        count("*").alias("others")
    )
    customer_groups = lookup(
        customers, components.withColumnRenamed("node", "cod_cliente"), "cod_cliente"
    ).selectExpr("cod_cliente", "coalesce(component, cod_cliente) AS group_id")
    return lookup(customer_groups, group_sizes, "group_id").selectExpr(
        *customer_groups.columns, "coalesce(others, 0) + 1 AS group_size"
    )


def customer_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by exact birth date and fuzzy name matching."""
    return find_duplicate_candidates(read_table(spark, data_dir, "clientes"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are transitively linked by shared tax IDs or email addresses."""
    return resolve_identities(read_table(spark, data_dir, "clientes"))
