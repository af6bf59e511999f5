"""Entity resolution for dimension rows that differ but are likely the same person or company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.components import edges_by_shared_key, with_components
from tillhouse.operators.edit_distance import two_edit_patterns
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.dimensions import numbered_members
from tillhouse.plans.staging import read_staging
from tillhouse.runtime.scratch import materialize
from tillhouse.schema.members import CUSTOMERS, SUPPLIERS

# Recorded by the point-of-sale system when a customer provides no email address.
PLACEHOLDER_EMAIL = "none@unknown.example"

NAME_ADDRESS_KEY = (
    "customer_first_name",
    "customer_last_name",
    "customer_country",
    "customer_postal_code",
)


def cluster_customers(customers: DataFrame) -> DataFrame:
    """Cluster customer ids that share an email address, or a name, country and postal code."""
    email = F.lower("customer_email")
    customers_with_email = customers.filter(
        email.contains("@") & (email != PLACEHOLDER_EMAIL)
    )
    email_keys = customers_with_email.select("id", F.array(email).alias("key"))
    name_address_keys = customers.dropna(subset=NAME_ADDRESS_KEY).select(
        "id", F.array(*NAME_ADDRESS_KEY).alias("key")
    )
    edges = edges_by_shared_key(email_keys.unionByName(name_address_keys))
    return with_components(customers.select("id", "customer_email"), edges).selectExpr(
        "id AS customer_id",
        "customer_email AS email",
        "component AS cluster_id",
        "component_size AS cluster_size",
    )


def group_suppliers(suppliers: DataFrame) -> DataFrame:
    """Group supplier ids in the same city whose names are within edit distance 2, ignoring case.

    Names are deduplicated before comparison, each represented by its lowest supplier id.
    """
    names = suppliers.filter("supplier_name <> ''").selectExpr(
        "id",
        "struct(supplier_country, supplier_city) AS block",
        "lower(supplier_name) AS text",
    )
    distinct_names = materialize(
        names.groupBy("block", "text").agg(F.min("id").alias("id")), "names"
    )
    exact_match_edges = lookup_join(
        names, distinct_names.withColumnRenamed("id", "b")
    ).selectExpr("id AS a", "b")
    edges = exact_match_edges.unionByName(
        edges_by_shared_key(two_edit_patterns(distinct_names))
    )
    return with_components(suppliers.select("id", "supplier_name"), edges).selectExpr(
        "id AS supplier_id",
        "supplier_name",
        "component AS group_id",
        "component_size AS group_size",
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staged customers by person or household, including transitive matches."""
    return cluster_customers(numbered_members(read_staging(spark, data_dir), CUSTOMERS))


def supplier_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged suppliers that are likely the same company under different spellings."""
    return group_suppliers(numbered_members(read_staging(spark, data_dir), SUPPLIERS))
