"""Fee reports over a folder of stored tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame with fixed output columns. They are thin: the logic lives in
:mod:`rebatekit.operators.fees` and :mod:`rebatekit.operators.invoices`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import FEE_TYPE, SALES_TYPE
from ..operators import buyers, fee_breakdowns
from ..operators import fees as fee_ops
from ..operators import invoices as inv_ops
from ..operators.fees import FEE_COLUMNS, FeeInputs, FeeModel, FeeOptions
from ..functions.names import match_key
from ..sources.archives import UNKNOWN_REP
from ..sources.tables import Tables

def load_fee_inputs(spark: SparkSession, root: str) -> FeeInputs:
    return fee_inputs(Tables(spark, root))

def fee_inputs(t: Tables) -> FeeInputs:
    """What the fee calculation reads of the tables."""
    return FeeInputs(ledger=t.delivery_ledger, accounts=t.accounts, links=t.store_links,
                     wholesalers=t.wholesalers, targets=t.fee_targets, tiers=t.fee_tiers,
                     rules=t.adhoc_rules)

def fee_model(spark: SparkSession, root: str, options: FeeOptions = FeeOptions(),
              **kw) -> FeeModel:
    """The fee calculation over the tables under ``root`` (see :class:`FeeModel`)."""
    return FeeModel(load_fee_inputs(spark, root), options, **kw)

def _fee_output(df: DataFrame, period: list[str] | None = None) -> DataFrame:
    return df.select(*(period or []), "customer_name",
                     F.col("total_sales").cast(SALES_TYPE).alias("total_sales"),
                     *[F.col(c).cast(FEE_TYPE).alias(c)
                       for c in ("target_fee", "tier_fee", "adhoc_fee", "total_fees")])

# -- building blocks -----------------------------------------------------

def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers enrolled in at least one fee scheme."""
    accounts = Tables(spark, root).accounts
    return fee_ops.active_customers(accounts).select(
        "customer_id", "customer_name", "target_based", "tier_based", "adhoc_based",
        "is_group", "rep_name")

def expand_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every buying group with its member store names (one NULL member when empty)."""
    t = Tables(spark, root)
    return fee_ops.expand_groups(t.accounts, t.store_links).select(
        "parent_customer_id", "parent_name", "member_name")

def attribute_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery line labelled with every customer it counts for."""
    t = Tables(spark, root)
    return fee_ops.attribute_sales(t.delivery_ledger, t.accounts, t.store_links)

def eligible_sales(spark: SparkSession, root: str) -> DataFrame:
    """Attributed lines not bought from a wholesaler with fees switched off."""
    t = Tables(spark, root)
    return fee_ops.eligible_sales(
        fee_ops.attribute_sales(t.delivery_ledger, t.accounts, t.store_links), t.wholesalers)

def total_sales(spark: SparkSession, root: str) -> DataFrame:
    """Eligible sales value per attributed customer."""
    return fee_model(spark, root).customer_sales().select("customer_name", "total_sales")

def target_fees(spark: SparkSession, root: str) -> DataFrame:
    """Target fee per customer, flag and target row."""
    return fee_model(spark, root).target_fees().select(
        "customer_name", "target_based", "target", "data_fee", "total_sales", "target_fee")

def tier_fees(spark: SparkSession, root: str) -> DataFrame:
    """Tier fee per customer and tier flag, at the largest percentage reached."""
    return fee_model(spark, root).tier_fees().select(
        "customer_name", "tier_based", "total_sales", "highest_tier_percentage", "tier_fee")

def adhoc_fee_pools(spark: SparkSession, root: str) -> DataFrame:
    """Ad-hoc pools: products with equal rule terms qualify together."""
    return fee_model(spark, root).adhoc_fee_pools().select(
        "customer_name", "adhoc_based", "quantity_to_qualify", "data_fee", "total_quantity",
        "total_value", "adhoc_fee")

def adhoc_fees(spark: SparkSession, root: str) -> DataFrame:
    """Ad-hoc fee per customer, the sum of its pools."""
    return fee_model(spark, root).adhoc_fees().select("customer_name", "adhoc_fee")

def adhoc_fees_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Ad-hoc fee per customer when each product qualifies on its own quantity."""
    model = fee_model(spark, root, FeeOptions(adhoc_per_product=True))
    return model.adhoc_fees().select("customer_name", "adhoc_fee")

# -- totals and variants -------------------------------------------------

def fee_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each enrolled customer's target, tier and ad-hoc fees over all history."""
    return _fee_output(fee_model(spark, root).fee_totals())

def fee_totals_null_as_zero(spark: SparkSession, root: str) -> DataFrame:
    """Fee totals where a missing tier or rate counts as zero instead of dropping the row."""
    return _fee_output(fee_model(spark, root, FeeOptions(null_fee_as_zero=True)).fee_totals())

def fee_totals_deduped_rules(spark: SparkSession, root: str) -> DataFrame:
    """Fee totals with exact repeats of targets, rules, links and customer names counted once."""
    return _fee_output(fee_model(spark, root, FeeOptions(dedupe_rules=True)).fee_totals())

def dropped_fee_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose fee row is dropped because one part is NULL, with what they lose."""
    rows = fee_ops.dropped_fee_rows(fee_model(spark, root).fee_rows())
    return rows.select(*[c for c in FEE_COLUMNS if c != "total_fees"], "reason", "lost_fees")

def billing_scope(spark: SparkSession, root: str, start=None, end=None,
                  customer_ids: DataFrame | None = None) -> DataFrame:
    """Fee totals over an inclusive period, for the chosen customer ids only.

    ``start``/``end`` of None leave that side open; ``customer_ids`` of None
    keeps every customer. Groups still count all their members' lines.
    """
    model = fee_model(spark, root, start=start, end=end)
    fees = model.fee_totals()
    if customer_ids is not None:
        fees = fee_ops.restrict_customers(fees, model.inputs.accounts, customer_ids)
    return _fee_output(fees)

def monthly_fee_totals(spark: SparkSession, root: str) -> DataFrame:
    """Fee totals computed separately for every calendar month of delivery history."""
    month = F.trunc("transaction_date", "month").cast("date")
    model = fee_model(spark, root, period_columns={"month": month})
    return _fee_output(model.fee_totals(), ["month"])

# -- parties and VAT -----------------------------------------------------

def attach_parties(spark: SparkSession, root: str, company_id: int | None = 1) -> DataFrame:
    """Fee rows with the billing company's and the customer's invoice details."""
    t = Tables(spark, root)
    rows = inv_ops.attach_parties(fee_model(spark, root).fee_totals(), t.accounts,
                                  t.company_profiles, company_id)
    return rows.select("customer_name", "total_fees", "supplier_name_invoiced_from",
                       "supplier_vat_number", "customer_id", "customer_name_invoiced_to",
                       "customer_vat_number", "customer_email")

def fee_totals_with_parties_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Fee totals paired with every billing company, as an unrestricted company join gives."""
    t = Tables(spark, root)
    rows = inv_ops.attach_parties(fee_model(spark, root).fee_totals(), t.accounts,
                                  t.company_profiles, company_id=None)
    return rows.select("customer_name", "total_fees", "company_id",
                       F.col("supplier_name_invoiced_from").alias("registered_company_name"),
                       "customer_id")

def add_vat(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's fee with net, 15% VAT and gross, rounded half-up to cents."""
    return inv_ops.add_vat(fee_model(spark, root).fee_totals()).select(
        "customer_name", "fee", "net", "vat", "gross")

def rep_fee_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fees per sales rep and month: customers billed and their fee total.

    A customer's rep is the rep of the lowest account id with its name; a
    missing or empty rep reads ``UnknownRep``, as in the invoice archives.
    """
    month = F.trunc("transaction_date", "month").cast("date")
    model = fee_model(spark, root, period_columns={"month": month})
    fees = model.fee_totals()
    reps = (Tables(spark, root).accounts
            .groupBy(match_key("customer_name").alias("customer_key"))
            .agg(F.min_by("rep_name", "customer_id").alias("rep_name")))
    rep = F.when(F.coalesce(F.col("rep_name"), F.lit("")) == "", F.lit(UNKNOWN_REP)
                 ).otherwise(F.col("rep_name"))
    return (fees.join(reps, "customer_key", "left").withColumn("rep_name", rep)
            .groupBy("month", "rep_name")
            .agg(F.count_distinct("customer_key").alias("customers"),
                 F.sum("total_fees").cast(FEE_TYPE).alias("total_fees")))

# -- breakdowns ----------------------------------------------------------

def supplier_exclusion_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each customer loses in sales and fees to each wholesaler that is not activated."""
    return fee_breakdowns.exclusion_impact(load_fee_inputs(spark, root))

def fee_totals_by_basket(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's fees split by catalogue basket."""
    return fee_breakdowns.fees_by_basket(load_fee_inputs(spark, root),
                                         Tables(spark, root).catalogue)

def unmatched_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Buyers that no customer or member store is named after, with the nearest known name."""
    t = Tables(spark, root)
    return buyers.unmatched_buyers(t.delivery_ledger, t.accounts, t.store_links)
