"""Screen queries as jobs: pages, searches, lists and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import browse
from ..sources.tables import Tables


def sales_page(spark: SparkSession, root: str, page=1, size: int = 20) -> DataFrame:
    """One page of delivery lines in transaction-number order."""
    return browse.sales_page(Tables(spark, root).delivery_ledger, page, size)


def search_sales(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Delivery lines matching a LIKE pattern on customer, numbers, product or supplier."""
    return browse.search_sales(Tables(spark, root).delivery_ledger, query)


def search_any_column(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Delivery lines where any column's text contains the query, ignoring case."""
    return browse.search_any_column(Tables(spark, root).delivery_ledger, query)


def search_customers(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Customers whose name or company name contains the query, ignoring case."""
    return browse.search_customers(Tables(spark, root).accounts, query).select(
        "customer_id", "customer_name", "company_name")


def search_targets(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Targets whose customer name contains the trimmed query, ignoring case."""
    return browse.search_targets(Tables(spark, root).fee_targets, query).select(
        "id", "customer_name", "target", "data_fee")


def list_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids and names for pickers."""
    return Tables(spark, root).accounts.select("customer_id", "customer_name")


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with all fields, as stored."""
    return Tables(spark, root).accounts


def lookup_customers(spark: SparkSession, root: str) -> DataFrame:
    """The first customer record for every name that has a target."""
    t = Tables(spark, root)
    names = (t.fee_targets.filter(F.col("customer_name").isNotNull())
             .select(F.col("customer_name").alias("requested_name")).distinct())
    return browse.first_by_name(t.accounts, names, "customer_name", "customer_id",
                                ["customer_id", "customer_name", "company_name", "rep_name"])


def list_groups(spark: SparkSession, root: str) -> DataFrame:
    """Buying-group memberships with the parent customer's name."""
    t = Tables(spark, root)
    return browse.list_groups(t.store_links, t.accounts)


def list_members(spark: SparkSession, root: str) -> DataFrame:
    """Member store names of every group-flagged customer."""
    t = Tables(spark, root)
    return browse.list_members(t.store_links, browse.group_parent_ids(t.accounts)).select(
        "parent_customer_id", "member_name")


def lookup_memberships(spark: SparkSession, root: str) -> DataFrame:
    """The first buying group listing each store name seen on delivery lines."""
    t = Tables(spark, root)
    names = (t.delivery_ledger.select(F.col("customer_name").alias("requested_name"))
             .filter(F.col("requested_name").isNotNull()).distinct())
    return browse.first_by_name(t.store_links, names, "member_name", "parent_customer_id",
                                ["parent_customer_id"]).select("requested_name",
                                                               "parent_customer_id")


def member_customers(spark: SparkSession, root: str) -> DataFrame:
    """Full customer records of each buying group's member stores."""
    t = Tables(spark, root)
    return browse.member_customers(t.accounts, t.store_links).select(
        "parent_customer_id", "customer_id", "customer_name", "company_name",
        "telephone_number", "rep_name")


def list_wholesalers(spark: SparkSession, root: str) -> DataFrame:
    """Wholesalers with their fee switch (on only for status exactly Activated)."""
    return browse.list_wholesalers(Tables(spark, root).wholesalers)


def list_tiers(spark: SparkSession, root: str) -> DataFrame:
    """The fee tier ladder."""
    return Tables(spark, root).fee_tiers.select("id", "tier_name", "minimum_purchase",
                                                "tier_percentage")


def list_adhoc_rules(spark: SparkSession, root: str) -> DataFrame:
    """Ad-hoc product rules, newest first."""
    return browse.list_adhoc_rules(Tables(spark, root).adhoc_rules).select(
        "position", "id", "product", "quantity_to_qualify", "data_fee", "created_at",
        "updated_at")


def list_targets(spark: SparkSession, root: str) -> DataFrame:
    """Customer targets."""
    return Tables(spark, root).fee_targets.select("id", "customer_name", "target", "data_fee")


def list_products(spark: SparkSession, root: str) -> DataFrame:
    """The whole product catalogue."""
    return Tables(spark, root).catalogue


def company_details(spark: SparkSession, root: str, company_id: int | None = 1) -> DataFrame:
    """One billing company's details."""
    return browse.company_details(Tables(spark, root).company_profiles, company_id)
