"""What fees are made of: what an excluded wholesaler costs, and which baskets earn them.

Both start from one pass over the ledger, summed by buyer and product with one
more column: the wholesaler that is left out, or the catalogue basket.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import FEE_TYPE, SALES_TYPE, percent_of
from ..functions.names import match_key
from ..sources.tables import durable_checkpoint
from .fees import (EXCLUDED_STATUS, FeeInputs, FeeModel, adhoc_fee, keep_eligible, sum_purchases,
                   zero_fee)

#: Stands for fees with no wholesaler reinstated; name keys never end in a space.
AS_THINGS_STAND = " "


def exclusion_impact(inputs: FeeInputs) -> DataFrame:
    """``customer_name, wholesaler_name, lost_sales, lost_fees`` for each excluded wholesaler.

    There is a row for each active customer who counts lines bought from it.
    ``lost_fees`` is what the customer's fees would gain if this one wholesaler
    were activated. All scenarios share one stored summary of the ledger, and
    only customers who bought from a wholesaler are billed anew for it.
    """
    key = match_key("wholesaler_name")
    excluded = inputs.wholesalers.groupBy(key.alias("excluded_key")).agg(
        F.min_by("wholesaler_name", "wholesaler_id").alias("wholesaler_name"),
        F.max(F.coalesce(match_key("fees_status") == EXCLUDED_STATUS, F.lit(False))).alias("off"),
    ).where("off")
    # An excluded wholesaler without a name bars all lines, whoever is reinstated.
    barred = excluded.agg(F.count("*") > F.count("excluded_key")).scalar()
    # Lines without a supplier only count if no wholesaler is excluded.
    alone = excluded.agg(F.count("*") == 1).scalar()
    supplied = inputs.ledger.join(excluded.select("excluded_key"),
                                  match_key("supplier") == F.col("excluded_key"), "left")
    summary = sum_purchases(supplied, [F.col("excluded_key"),
                                       F.col("supplier").isNull().alias("unnamed")], inputs.rules)
    model = FeeModel(dataclasses.replace(
        inputs, summary=durable_checkpoint(summary, "purchases-by-supplier")))
    active = inputs.active_accounts().select(match_key("customer_name").alias("customer_key"))
    bought = durable_checkpoint(
        model.attributed_summary().join(active.distinct(), "customer_key", "left_semi"),
        "sales-by-supplier")
    lost = durable_checkpoint(
        bought.where("excluded_key is not null").groupBy(
            "customer_key", "customer_name", "excluded_key").agg(
            F.coalesce(F.sum("value"), F.lit(0)).cast(SALES_TYPE).alias("lost_sales")),
        "lost-sales")

    counted = bought.where(F.col("excluded_key").isNull() & ~barred)
    cases = lost.select("customer_key", F.col("excluded_key").alias("reinstated"))
    standing = cases.select("customer_key", F.lit(AS_THINGS_STAND).alias("reinstated")).distinct()
    scenarios = (
        counted.where(~F.col("unnamed")).join(cases.union(standing), "customer_key")
        .unionByName(counted.where(F.col("unnamed") & alone).join(cases, "customer_key"))
        .unionByName(bought.where(F.col("excluded_key").isNotNull() & ~barred)
                     .withColumn("reinstated", F.col("excluded_key"))))
    fees = FeeModel(dataclasses.replace(inputs, attributed=scenarios),
                    period_columns={"reinstated": F.col("reinstated")}).fee_totals()
    totals = durable_checkpoint(fees.groupBy("customer_key", "reinstated").agg(
        F.sum("total_fees").cast(FEE_TYPE).alias("fees")), "fees-if-reinstated")
    now = totals.where(F.col("reinstated") == AS_THINGS_STAND).select(
        "customer_key", F.col("fees").alias("fees_now"))
    then = totals.withColumnRenamed("reinstated", "excluded_key")
    gain = F.coalesce("fees", zero_fee()) - F.coalesce("fees_now", zero_fee())
    return (lost.join(then, ["customer_key", "excluded_key"], "left")
            .join(now, "customer_key", "left")
            .join(excluded.select("excluded_key", "wholesaler_name"), "excluded_key")
            .select("customer_name", "wholesaler_name", "lost_sales",
                    gain.cast(FEE_TYPE).alias("lost_fees")))


def fees_by_basket(inputs: FeeInputs, catalogue: DataFrame) -> DataFrame:
    """Each customer's fee totals split by the catalogue basket of the products bought.

    Whether a target, tier or pool pays is decided on all of the customer's
    sales. The percentage it pays then applies to each basket's own share, so
    every amount adds up to that of the customer's fee rows. Products that the
    catalogue lacks have the basket NULL; of products with one name the lowest
    id gives the basket.
    """
    baskets = catalogue.groupBy(match_key("product_name").alias("listed_key")).agg(
        F.min_by("basket", "product_id").alias("basket"))
    lines = keep_eligible(inputs.ledger, inputs.wholesalers).join(
        baskets, match_key("product") == F.col("listed_key"), "left")
    summary = durable_checkpoint(sum_purchases(lines, [F.col("basket")], inputs.rules),
                                 "purchases-by-basket")
    model = FeeModel(dataclasses.replace(inputs, summary=summary))

    # How often, and at which percentages in all, a customer's fee rows count its sales.
    rates = model.fee_totals().groupBy("customer_key").agg(
        F.count("*").alias("fee_rows"), F.sum("sales_times").alias("sales_times"),
        F.sum(F.col("sales_times") * F.col("target_rate")).alias("target_rates"),
        F.sum("tier_rate").alias("tier_rates"))
    sales = model.attributed_summary().groupBy("customer_key", "customer_name", "basket").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast(SALES_TYPE).alias("sales"))
    pools, pool = model.pooled_purchases(["basket"])
    pooled = F.sum("total_quantity").over(Window.partitionBy(*pool))
    adhoc = pools.withColumn("fee", adhoc_fee(pooled)).groupBy(
        "customer_key", F.col("basket").alias("paid_basket")).agg(F.sum("fee").alias("fee"))

    paid = (sales.join(rates, "customer_key").join(
        adhoc.withColumnRenamed("customer_key", "paid_key"),
        (F.col("customer_key") == F.col("paid_key"))
        & F.col("basket").eqNullSafe(F.col("paid_basket")), "left"))
    rows = paid.select(
        "customer_name", "basket",
        (F.col("sales") * F.col("sales_times")).cast(SALES_TYPE).alias("total_sales"),
        percent_of(F.col("sales"), F.col("target_rates")).alias("target_fee"),
        percent_of(F.col("sales"), F.col("tier_rates")).alias("tier_fee"),
        (F.coalesce("fee", zero_fee()) * F.col("fee_rows")).cast(FEE_TYPE).alias("adhoc_fee"))
    return rows.withColumn("total_fees", (F.col("target_fee") + F.col("tier_fee")
                                          + F.col("adhoc_fee")).cast(FEE_TYPE))
