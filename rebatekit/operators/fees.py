"""Target, tier and ad-hoc fees.

A customer is *active* when enrolled in at least one scheme. A delivery line
counts for the active customer whose name it carries and for every buying
group that lists that store (one level, whether or not the group is active).
Lines bought from a wholesaler whose status is ``Not Activated`` do not count,
with SQL ``NOT IN`` rules for NULLs. Then:

* target fee - a percentage of all sales once sales reach the target;
* tier fee - the largest tier percentage whose minimum the sales reach,
  applied to all sales;
* ad-hoc fee - per pool of products with equal rule terms, a percentage of the
  pool's value once its quantity reaches the rule's threshold.

Matching on names, products, suppliers and statuses ignores case and trailing
spaces (:func:`match_key`) and is bag-wise: repeated accounts, links, targets
and rules multiply.

Two rewrites keep the plan cheap at any ledger size. The ledger is scanned
once, filtered on supplier (which does not depend on attribution) and summed
by (buyer, product) before any join, so a store that buys a large share of
all lines is absorbed by the partial aggregation. Every fee then starts from
that summary; joins that multiply lines multiply sums the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import FEE_TYPE, SALES_TYPE, percent_of
from ..functions.names import is_true, match_key
from ..sources.tables import durable_checkpoint

EXCLUDED_STATUS = "not activated"
RATE_TYPE = "decimal(5,2)"


def zero_fee() -> Column:
    return F.lit(0).cast(FEE_TYPE)


def fee_at(sales: Column, rate: Column) -> Column:
    """``rate`` percent of the sales; a rate of 0 pays 0 on missing sales too."""
    return F.when(rate == 0, zero_fee()).otherwise(percent_of(sales, rate))


def adhoc_fee(pooled_quantity: Column) -> Column:
    """Fee of a pool's ``total_value`` if ``pooled_quantity`` reaches the rule's threshold."""
    return F.when(is_true("adhoc_based") & (pooled_quantity >= F.col("quantity_to_qualify")),
                  percent_of(F.col("total_value"), F.col("data_fee"))).otherwise(zero_fee())


@dataclass(frozen=True)
class FeeOptions:
    """Corrections to the billing rules; all off gives the standard rules.

    null_fee_as_zero: a missing tier or rate counts as 0 instead of dropping the row.
    adhoc_per_product: each product qualifies on its own quantity, not pooled
        with products that share the rule terms.
    dedupe_rules: exact repeats of targets, rules and links, and repeated active
        customer names, count once.
    """

    null_fee_as_zero: bool = False
    adhoc_per_product: bool = False
    dedupe_rules: bool = False


@dataclass(frozen=True)
class FeeInputs:
    ledger: DataFrame
    accounts: DataFrame
    links: DataFrame
    wholesalers: DataFrame
    targets: DataFrame | None = None
    tiers: DataFrame | None = None
    rules: DataFrame | None = None
    active: DataFrame | None = None
    # An already eligible purchase summary (buyer_key, product_key, quantity,
    # value), as the streaming form maintains it; replaces the ledger scan.
    summary: DataFrame | None = None
    # Such a summary already relabelled with the customers it counts for
    # (customer_key, customer_name in place of buyer_key).
    attributed: DataFrame | None = None

    def active_accounts(self) -> DataFrame:
        return active_customers(self.accounts) if self.active is None else self.active


# --------------------------------------------------------------------------
# Customers and groups


def active_customers(accounts: DataFrame) -> DataFrame:
    """Accounts enrolled in at least one scheme; NULL flags count as not set."""
    return accounts.filter(
        is_true("target_based") | is_true("tier_based") | is_true("adhoc_based"))


def expand_groups(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Every group-flagged account with its member names; an empty group gives one NULL member."""
    groups = accounts.filter(is_true("is_group")).select(
        F.col("customer_id").alias("parent_customer_id"),
        F.col("customer_name").alias("parent_name"))
    return groups.join(links.select("parent_customer_id", "member_name"),
                       "parent_customer_id", "left")


def canonical_names(accounts: DataFrame) -> DataFrame:
    """One spelling per name key: the lowest customer id's name among accounts sharing the key."""
    return (accounts.filter(F.col("customer_name").isNotNull())
            .groupBy(match_key("customer_name").alias("customer_key"))
            .agg(F.min_by("customer_name", "customer_id").alias("canonical_name")))


def attribution_map(accounts: DataFrame, links: DataFrame,
                    active: DataFrame | None = None) -> DataFrame:
    """Buyer name key -> the customer label(s) a line with that buyer counts for.

    One row per active account (its own name) and one per group membership
    (the parent's name), so repeated accounts or links repeat rows. ``active``
    overrides the active accounts (after deduplication, for example). ``label``
    is the account's own name. Totals use ``customer_key`` and one spelling for
    each key, so that names can be grouping keys rather than aggregated strings.
    """
    active = active_customers(accounts) if active is None else active
    direct = active.select(
        match_key("customer_name").alias("buyer_key"),
        match_key("customer_name").alias("customer_key"),
        F.col("customer_name").alias("label"), F.lit("direct").alias("source"))
    grouped = expand_groups(accounts, links).select(
        match_key("member_name").alias("buyer_key"),
        match_key("parent_name").alias("customer_key"),
        F.col("parent_name").alias("label"), F.lit("group").alias("source"))
    labels = direct.unionByName(grouped).filter(
        F.col("buyer_key").isNotNull() & F.col("customer_key").isNotNull())
    return (labels.join(canonical_names(accounts), "customer_key")
            .withColumnRenamed("canonical_name", "customer_name"))


def excluded_suppliers(wholesalers: DataFrame) -> DataFrame:
    """Name keys of wholesalers whose status is ``Not Activated`` (a NULL name stays NULL)."""
    return wholesalers.filter(match_key("fees_status") == EXCLUDED_STATUS).select(
        match_key("wholesaler_name").alias("excluded_key"))


def keep_eligible(lines: DataFrame, wholesalers: DataFrame) -> DataFrame:
    """Lines whose supplier is not excluded, with the NULL rules of SQL's ``NOT IN``.

    An empty list keeps every line, a NULL name in it keeps none, and only an
    empty one keeps a NULL supplier. Spark runs this as a null-aware anti join
    against the wholesalers, a table of fixed size.
    """
    return lines.filter(~match_key("supplier").isin(excluded_suppliers(wholesalers)))


def in_period(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Lines dated from ``start`` to ``end``, both inclusive; None leaves a side open."""
    if start is not None:
        lines = lines.filter(F.col("transaction_date") >= F.lit(start).cast("date"))
    if end is not None:
        lines = lines.filter(F.col("transaction_date") <= F.lit(end).cast("date"))
    return lines


def sum_purchases(lines: DataFrame, by: list[Column], rules: DataFrame | None = None,
                  every_product: bool = False) -> DataFrame:
    """Lines summed by ``by``, buyer key and product key.

    Products that no rule names pay nothing of their own; they share the NULL
    key, which keeps the sums few. With ``every_product`` each product keeps its
    key, and its lowest and highest unit price are added.
    """
    prices = []
    if every_product:
        lines = lines.withColumn("product_key", match_key("product"))
        prices = [F.min("sep").alias("lowest_price"), F.max("sep").alias("highest_price")]
    elif rules is None:
        lines = lines.withColumn("product_key", F.lit(None).cast("string"))
    else:
        named = rules.select(match_key("product").alias("product_key")).where(
            "product_key is not null").distinct()
        lines = lines.join(named, match_key("product") == named.product_key, "left")
    return lines.groupBy(*by, match_key("customer_name").alias("buyer_key"), "product_key").agg(
        F.sum("delivered_qty").alias("quantity"), F.sum("line_total").alias("value"), *prices)


def with_tier_percentage(sales: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add ``highest_tier_percentage``: the largest of the tiers that ``total_sales`` reaches.

    The tiers become one ladder of minimums with the best percentage up to
    each; halving steps find the last minimum that the sales reach. NULL below all of them.
    """
    # One row for each percentage, of which DECIMAL(5,2) has under 200,000.
    steps = tiers.where("minimum_purchase is not null and tier_percentage is not null").groupBy(
        "tier_percentage").agg(F.min("minimum_purchase").alias("minimum"))
    best = F.max("tier_percentage").over(Window.orderBy("minimum"))
    ladder = steps.select(F.struct("minimum", best.alias("rate")).alias("step")).agg(
        F.array_sort(F.collect_list("step"))).scalar()
    reached = F.aggregate(
        F.array(*[F.lit(1 << bit) for bit in range(17, -1, -1)]), F.lit(0),
        lambda at, step: F.when(F.get("_ladder", at + step - 1)["minimum"] <= F.col("total_sales"),
                                at + step).otherwise(at))
    return sales.withColumn("_ladder", ladder).withColumn(
        "highest_tier_percentage", F.get("_ladder", reached - 1)["rate"]).drop("_ladder")


# --------------------------------------------------------------------------
# Line-level views


def attribute_sales(ledger: DataFrame, accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Each delivery line once per account it counts for, with that account's name and the source."""
    # Stored, the map has a known size, by which Spark decides how to join it.
    amap = durable_checkpoint(attribution_map(accounts, links).select(
        "buyer_key", F.col("label").alias("customer_name"), "source"), "name-map")
    lines = ledger.select("customer_name", "product", "supplier", "delivered_qty",
                          "line_total", "transaction_date")
    return (lines.withColumnRenamed("customer_name", "buyer_name")
            .join(amap, match_key("buyer_name") == amap.buyer_key)
            .select(amap.customer_name, amap.source, "product", "supplier", "delivered_qty",
                    "line_total", "transaction_date"))


def eligible_sales(attributed: DataFrame, wholesalers: DataFrame) -> DataFrame:
    """Attributed lines whose supplier is not excluded (``NOT IN`` semantics)."""
    return keep_eligible(attributed, wholesalers)


# --------------------------------------------------------------------------
# Summary-based fee pipeline


def _dedupe(inputs: FeeInputs) -> FeeInputs:
    active = inputs.active_accounts()
    first_active = (active.groupBy(match_key("customer_name").alias("_k"))
                    .agg(F.min("customer_id").alias("customer_id"))
                    .select("customer_id"))
    return FeeInputs(
        ledger=inputs.ledger, accounts=inputs.accounts,
        active=active.join(first_active, "customer_id", "left_semi"),
        links=inputs.links.select("parent_customer_id", "member_name").distinct(),
        wholesalers=inputs.wholesalers,
        targets=None if inputs.targets is None else
        inputs.targets.select("customer_name", "target", "data_fee").distinct(),
        tiers=inputs.tiers,
        rules=None if inputs.rules is None else
        inputs.rules.select("product", "quantity_to_qualify", "data_fee").distinct(),
        summary=inputs.summary, attributed=inputs.attributed,
    )


class FeeModel:
    """The fee calculation over one set of inputs.

    ``period_columns`` are extra grouping columns computed from each ledger line
    (for example a month); every fee is then computed separately per value.
    ``start`` and ``end`` restrict the lines to an inclusive date range.
    ``every_product`` keeps products apart that no rule names, with their prices.
    """

    def __init__(self, inputs: FeeInputs, options: FeeOptions = FeeOptions(),
                 start=None, end=None, period_columns: dict[str, Column] | None = None,
                 every_product: bool = False):
        self.options = options
        self.inputs = _dedupe(inputs) if options.dedupe_rules else inputs
        self.start = start
        self.end = end
        self.every_product = every_product
        self.period_columns = dict(period_columns or {})
        self.period = list(self.period_columns)
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        """Build a shared sub-plan once per model, so that every fee reuses the same
        plan and Spark can reuse its exchanges."""
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # -- shared building blocks ------------------------------------------

    def _active(self) -> DataFrame:
        return self._once("active", lambda: self.inputs.active_accounts().withColumn(
            "customer_key", match_key("customer_name")))

    def purchase_summary(self) -> DataFrame:
        """Eligible ledger lines summed by (period, buyer key, product key).

        Computed once and stored in the checkpoint folder: every fee reads the
        stored summary, so the ledger is scanned exactly once however many fees
        use it.
        """
        def build() -> DataFrame:
            if self.inputs.summary is not None:
                return self.inputs.summary
            return durable_checkpoint(self._purchase_summary(), "purchase-summary")
        return self._once("summary", build)

    def _purchase_summary(self) -> DataFrame:
        lines = keep_eligible(in_period(self.inputs.ledger, self.start, self.end),
                              self.inputs.wholesalers)
        return sum_purchases(lines, [c.alias(n) for n, c in self.period_columns.items()],
                             self.inputs.rules, self.every_product)

    def attributed_summary(self) -> DataFrame:
        """The summary relabelled with each customer it counts for."""
        return self._once("attributed", self._attributed_summary)

    def _attributed_summary(self) -> DataFrame:
        if self.inputs.attributed is not None:
            return self.inputs.attributed
        amap = durable_checkpoint(
            attribution_map(self.inputs.accounts, self.inputs.links,
                            self.inputs.active_accounts())
            .select("buyer_key", "customer_key", "customer_name"), "name-map")
        return self.purchase_summary().join(amap, "buyer_key")

    def customer_sales(self) -> DataFrame:
        """Eligible sales per attributed customer and period (``total_sales``)."""
        return self._once("sales", lambda: self.attributed_summary()
                .groupBy(*self.period, "customer_key", "customer_name")
                .agg(F.sum("value").cast(SALES_TYPE).alias("total_sales")))

    # -- the three fees -------------------------------------------------

    def target_fees(self) -> DataFrame:
        sales = self.customer_sales()
        active = self._active().select("customer_key", "target_based")
        targets = self.inputs.targets.select(
            match_key("customer_name").alias("customer_key"), "target", "data_fee")
        pairs = (sales.join(active, "customer_key")
                 .join(targets, "customer_key", "left"))
        grouped = pairs.groupBy(*self.period, "customer_key", "customer_name", "target_based",
                                "target", "data_fee").agg(
            F.sum("total_sales").cast(SALES_TYPE).alias("total_sales"),
            F.count("*").alias("sales_times"))
        rate = F.when(is_true("target_based") & (F.col("total_sales") >= F.col("target")),
                      F.col("data_fee")).otherwise(0)
        return grouped.withColumn("target_rate", rate.cast(RATE_TYPE)).withColumn(
            "target_fee", fee_at(F.col("total_sales"), F.col("target_rate")))

    def tier_fees(self) -> DataFrame:
        flags = self._active().select("customer_key", "tier_based").distinct()
        best = with_tier_percentage(self.customer_sales().join(flags, "customer_key"),
                                    self.inputs.tiers)
        rate = F.when(is_true("tier_based"), F.col("highest_tier_percentage")).otherwise(0)
        return best.withColumn("tier_rate", rate.cast(RATE_TYPE)).withColumn(
            "tier_fee", fee_at(F.col("total_sales"), F.col("tier_rate")))

    def pooled_purchases(self, detail: list[str] | None = None) -> tuple[DataFrame, list[str]]:
        """Purchases summed by ad-hoc pool, and the columns that make a pool.

        ``detail`` names further columns of the summary that split the sums.
        """
        detail = detail or []
        per_product = (self.attributed_summary()
                       .groupBy(*self.period, "customer_key", "customer_name", "product_key",
                                *detail)
                       .agg(F.sum("quantity").alias("quantity"), F.sum("value").alias("value")))
        rules = self.inputs.rules.select(
            match_key("product").alias("rule_product_key"), "quantity_to_qualify", "data_fee")
        active = self._active().select("customer_key", "adhoc_based")
        matched = (per_product.join(rules, per_product.product_key == rules.rule_product_key,
                                    "left")
                   .join(active, "customer_key"))
        pool = [*self.period, "customer_key", "customer_name", "adhoc_based",
                "quantity_to_qualify", "data_fee"]
        if self.options.adhoc_per_product:
            pool.append("rule_product_key")
        return matched.groupBy(*pool, *detail).agg(
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("value").cast(SALES_TYPE).alias("total_value")), pool

    def adhoc_fee_pools(self) -> DataFrame:
        pools, _ = self.pooled_purchases()
        return pools.withColumn("adhoc_fee", adhoc_fee(F.col("total_quantity")))

    def adhoc_fees(self) -> DataFrame:
        return (self.adhoc_fee_pools().groupBy(*self.period, "customer_key", "customer_name")
                .agg(F.sum("adhoc_fee").cast(FEE_TYPE).alias("adhoc_fee")))

    # -- totals ---------------------------------------------------------

    def fee_rows(self) -> DataFrame:
        """Every fee row before the final filter, with ``total_fees`` possibly NULL.

        ``target_rate`` and ``tier_rate`` are the percentages paid. ``sales_times`` is how
        often the row counts the customer's sales, as repeated accounts and targets multiply.
        """
        keys = [*self.period, "customer_key"]
        target = self.target_fees().select(*keys, "customer_name", "total_sales", "target_fee",
                                           "sales_times", "target_rate")
        tier = self.tier_fees().select(*keys, "tier_fee", "tier_rate")
        adhoc = self.adhoc_fees().select(*keys, "adhoc_fee")
        rows = target.join(tier, keys, "left").join(adhoc, keys, "left")
        if self.options.null_fee_as_zero:
            rows = rows.withColumns({c: F.coalesce(c, zero_fee())
                                     for c in ("target_fee", "tier_fee", "adhoc_fee")})
        total = F.col("target_fee") + F.col("tier_fee") + F.col("adhoc_fee")
        return rows.withColumn("total_fees", total.cast(FEE_TYPE))

    def fee_totals(self) -> DataFrame:
        """Rows with ``total_fees > 0`` (a NULL part drops the row unless corrected)."""
        return self.fee_rows().filter(F.col("total_fees") > 0)


FEE_COLUMNS = ["customer_name", "total_sales", "target_fee", "tier_fee", "adhoc_fee",
               "total_fees"]


def dropped_fee_rows(rows: DataFrame) -> DataFrame:
    """Fee rows lost because one part is NULL, with the reason and the fees they lose."""
    reason = (F.when(F.col("tier_fee").isNull(), "no tier reached")
              .when(F.col("target_fee").isNull(), "missing target rate")
              .otherwise("missing ad-hoc rate"))
    lost = (F.coalesce("target_fee", zero_fee()) + F.coalesce("tier_fee", zero_fee())
            + F.coalesce("adhoc_fee", zero_fee()))
    return (rows.filter(F.col("total_fees").isNull())
            .withColumn("reason", reason)
            .withColumn("lost_fees", lost.cast(FEE_TYPE)))


def restrict_customers(fees: DataFrame, accounts: DataFrame,
                       customer_ids: DataFrame) -> DataFrame:
    """Keep fee rows whose name matches an account among ``customer_ids`` (column customer_id).

    The restriction applies to output customers, never to lines, so a group
    still counts its members' purchases.
    """
    chosen = (accounts.join(customer_ids.select("customer_id"), "customer_id", "left_semi")
              .select(match_key("customer_name").alias("customer_key")).distinct())
    return fees.join(chosen, "customer_key", "left_semi")
