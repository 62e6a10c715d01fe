"""Master-data changes as table-to-table operators.

A change is a batch (a DataFrame) applied to a whole table, and the result is
a new table; write it to a new location, never over its own input. All changes of a batch
match against the old table, so chained renames need separate batches.

Four shapes cover every operator:

* update - the last change per key (highest ``seq``) replaces the given
  fields; a supplied NULL overwrites (no ``coalesce``);
* delete - an anti join on the key; NULL keys never match;
* insert - new ids above the current maximum, rising in a given order;
* upsert - update, plus insert of keys not stored yet.

Change batches are small next to the tables, so Spark usually broadcasts them and
leaves the table where it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cells
from ..functions.names import match_key
from ..sources.numbering import next_id, number_rows
from ..sources.tables import CUSTOMER_FLAGS, CUSTOMER_TEXT_FIELDS

_MATCHED = "_matched"
CUSTOMER_FLAG_FIELDS = CUSTOMER_FLAGS


# --------------------------------------------------------------------------
# The four shapes


def latest_changes(changes: DataFrame, key: list[str], seq: str | None = "seq") -> DataFrame:
    """One row per key: the change with the highest ``seq`` (any one when no ``seq``)."""
    payload = [c for c in changes.columns if c not in key and c != seq]
    ordering = F.col(seq) if seq else F.struct(*payload)
    return (changes.groupBy(*key)
            .agg(F.max_by(F.struct(*payload), ordering).alias("_change"))
            .select(*key, "_change.*"))


def apply_update(table: DataFrame, changes: DataFrame, key: list[str], fields: list[str],
                 seq: str | None = "seq", stamp: dict[str, Column] | None = None) -> DataFrame:
    """Replace ``fields`` (and set ``stamp`` columns) on rows whose key has a change."""
    latest = latest_changes(changes.select(*key, *fields, *([seq] if seq else [])), key, seq)
    renamed = latest.select(*key, *[F.col(f).alias(f"_new_{f}") for f in fields],
                            F.lit(True).alias(_MATCHED))
    joined = table.join(renamed, key, "left")
    hit = F.coalesce(F.col(_MATCHED), F.lit(False))
    out = []
    for c in table.columns:
        if c in fields:
            out.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif stamp and c in stamp:
            out.append(F.when(hit, stamp[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_keys(table: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is not listed (repeated requests are harmless)."""
    return table.join(keys.select(*key).distinct(), key, "left_anti")


def insert_rows(table: DataFrame, rows: DataFrame, id_column: str, order: list) -> DataFrame:
    """``rows`` with new ids above the table's maximum, rising with ``order``, appended."""
    numbered = new_rows(table, rows, id_column, order)
    combined = table.unionByName(numbered, allowMissingColumns=True)
    return combined.select(*[F.col(c).cast(table.schema[c].dataType).alias(c)
                             for c in table.columns])


def new_rows(table: DataFrame, rows: DataFrame, id_column: str, order: list) -> DataFrame:
    """Only the new rows, with ids as :func:`insert_rows` gives them."""
    return number_rows(rows, order, name=id_column, start=next_id(table, id_column))


def upsert(table: DataFrame, changes: DataFrame, key: list[str], fields: list[str],
           seq: str | None = "seq") -> DataFrame:
    """Update stored keys; insert the others with the key they were given."""
    latest = latest_changes(changes.select(*key, *fields, *([seq] if seq else [])), key, seq)
    updated = apply_update(table, latest, key, fields, seq=None)
    inserts = latest.join(table.select(*key), key, "left_anti")
    return updated.unionByName(inserts, allowMissingColumns=True).select(*table.columns)


# --------------------------------------------------------------------------
# Customers


def set_customer_flags(accounts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``(customer_id, field, value, seq)`` flag switches.

    Only the four known flags may be set (the field name is never spliced into
    SQL); other changes are returned as rejected. Per (id, field) the highest
    seq wins and a NULL value overwrites.
    """
    valid = F.col("field").isin(*CUSTOMER_FLAG_FIELDS)
    rejected = changes.filter(~F.coalesce(valid, F.lit(False))).withColumn(
        "reason", F.lit("unknown field"))
    latest = (changes.filter(valid).groupBy("customer_id")
              .pivot("field", CUSTOMER_FLAG_FIELDS)
              .agg(F.max_by(F.struct("value"), F.col("seq"))))
    renamed = latest.select("customer_id", *[F.col(f).alias(f"_set_{f}")
                                             for f in CUSTOMER_FLAG_FIELDS])
    joined = accounts.join(renamed, "customer_id", "left")
    out = []
    for c in accounts.columns:
        if c in CUSTOMER_FLAG_FIELDS:
            s = F.col(f"_set_{c}")
            out.append(F.when(s.isNotNull(), s.getField("value")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out), rejected


def update_customers(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """Replace the twenty text fields by id, as given (no trimming or cleaning)."""
    return apply_update(accounts, edits, ["customer_id"], CUSTOMER_TEXT_FIELDS)


def update_customers_by_name(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """Set company name, trading name and address on every row carrying an edited name.

    ``edits``: (customer_name, company_name, trading_as, physical_address, seq).
    Names match ignoring case and trailing spaces; per name the highest seq wins.
    """
    fields = ["company_name", "trading_as", "physical_address"]
    keyed = edits.withColumn("_key", match_key("customer_name")).drop("customer_name")
    table = accounts.withColumn("_key", match_key("customer_name"))
    return apply_update(table, keyed, ["_key"], fields).drop("_key")


def rename_customers(accounts: DataFrame, renames: DataFrame) -> DataFrame:
    """Rename by id from (customer_id, customer_name, seq); unknown ids are ignored."""
    return apply_update(accounts, renames, ["customer_id"], ["customer_name"])


def add_customers(accounts: DataFrame, names: DataFrame) -> DataFrame:
    """Add customers by name with new ids rising in name order; other columns NULL."""
    rows = names.select("customer_name")
    return insert_rows(accounts, rows, "customer_id", [F.col("customer_name").asc_nulls_first()])


def delete_by_id(table: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Rows whose id is not listed. Related tables are not touched."""
    return delete_keys(table, ids, [id_column])


# --------------------------------------------------------------------------
# Group memberships


def rename_members(links: DataFrame, renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename (parent_customer_id, old_name) -> new_name; a change with a NULL part is rejected.

    Every link with that parent and exactly that name changes, repeats included.
    """
    complete = (F.col("parent_customer_id").isNotNull() & F.col("old_name").isNotNull()
                & F.col("new_name").isNotNull())
    rejected = renames.filter(~complete).withColumn("reason", F.lit("missing value"))
    changes = (renames.filter(complete)
               .select("parent_customer_id", F.col("old_name").alias("member_name"),
                       F.col("new_name")))
    latest = latest_changes(changes, ["parent_customer_id", "member_name"], seq=None)
    joined = links.join(latest, ["parent_customer_id", "member_name"], "left")
    out = joined.select("parent_customer_id",
                        F.coalesce(F.col("new_name"), F.col("member_name")).alias("member_name"))
    return out, rejected


def delete_members(links: DataFrame, keys: DataFrame) -> DataFrame:
    """Links matching no (parent_customer_id, member_name) key exactly."""
    return delete_keys(links, keys, ["parent_customer_id", "member_name"])


# --------------------------------------------------------------------------
# Products


PRODUCT_LIMITS = {"product_name": 255, "nappi_code": 50, "basket": 10}
PRODUCT_FIELDS = ["product_name", "nappi_code", "price_excl_vat", "is_brand_a", "is_brand_b",
                  "basket"]


def check_new_products(catalogue: DataFrame, candidates: DataFrame, order: list[str]
                       ) -> DataFrame:
    """Give each candidate product a ``reason`` (NULL when accepted) and a new ``product_id``.

    'null' when a field is NULL, else 'too long' past a column limit, else
    'duplicate' when the code is stored or taken by an earlier valid candidate.
    Accepted rows get ids above the catalogue's maximum, rising in ``order``.
    """
    any_null = None
    for f in PRODUCT_FIELDS:
        cond = F.col(f).isNull()
        any_null = cond if any_null is None else any_null | cond
    too_long = None
    for f, limit in PRODUCT_LIMITS.items():
        cond = F.length(f) > limit
        too_long = cond if too_long is None else too_long | cond
    stored = catalogue.select(F.col("nappi_code").alias("_stored_code")).distinct()
    checked = (candidates
               .withColumn("_shape", F.when(any_null, "null").when(too_long, "too long"))
               .join(stored,
                     F.col("nappi_code") == F.col("_stored_code"), "left"))
    valid = checked.filter(F.col("_shape").isNull() & F.col("nappi_code").isNotNull())
    first = valid.groupBy("nappi_code").agg(F.min(F.struct(*order)).alias("_first"))
    marked = checked.join(first, "nappi_code", "left")
    reason = (F.when(F.col("_shape").isNotNull(), F.col("_shape"))
              .when(F.col("_stored_code").isNotNull()
                    | (F.struct(*order) != F.col("_first")), "duplicate"))
    decided = marked.withColumn("reason", reason).drop("_shape", "_stored_code", "_first")
    accepted = new_rows(catalogue, decided.filter(F.col("reason").isNull()), "product_id",
                        order)
    rejected = decided.filter(F.col("reason").isNotNull()).withColumn(
        "product_id", F.lit(None).cast("bigint"))
    return accepted.unionByName(rejected)


def insert_new_products(catalogue: DataFrame, candidates: DataFrame, order: list[str]
                        ) -> DataFrame:
    """The catalogue plus, for each unseen code, its earliest candidate. Idempotent."""
    checked = check_new_products(catalogue, candidates, order)
    added = checked.filter(F.col("reason").isNull()).select(*catalogue.columns)
    return catalogue.unionByName(added)


def classify_products(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Set both brand flags and the basket by id.

    ``changes``: (product_id, is_brand_a, is_brand_b, basket, seq).

    The flag columns are cells (see :mod:`rebatekit.functions.cells`): an absent
    flag sets false and a present one follows truthiness, so the text ``No`` is true.
    """
    as_flags = changes.select("product_id",
                              cells.truthy(F.col("is_brand_a")).alias("is_brand_a"),
                              cells.truthy(F.col("is_brand_b")).alias("is_brand_b"),
                              "basket", "seq")
    return apply_update(catalogue, as_flags, ["product_id"],
                        ["is_brand_a", "is_brand_b", "basket"])


# --------------------------------------------------------------------------
# Companies, wholesalers, tiers, rules and targets


COMPANY_FIELDS = ["registered_company_name", "trading_as", "physical_address",
                  "telephone_number", "finance_contact_person", "finance_email_address",
                  "vat_number"]


def upsert_companies(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the seven fields of stored ids; insert unknown ids as given. Idempotent."""
    return upsert(companies, changes, ["company_id"], COMPANY_FIELDS)


def update_wholesalers(wholesalers: DataFrame, edits: DataFrame) -> DataFrame:
    """Set name and status by id from (wholesaler_id, wholesaler_name, fees_status, seq)."""
    return apply_update(wholesalers, edits, ["wholesaler_id"],
                        ["wholesaler_name", "fees_status"])


def set_wholesaler_status(wholesalers: DataFrame, changes: DataFrame) -> DataFrame:
    """Set only the status by id from (wholesaler_id, fees_status, seq)."""
    return apply_update(wholesalers, changes, ["wholesaler_id"], ["fees_status"])


def _stamp(as_of: dt.datetime) -> Column:
    return F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz")


def add_tiers(tiers: DataFrame, rows: DataFrame, as_of: dt.datetime, order: list) -> DataFrame:
    """Append tiers with new ids (rising in ``order``) and both stamps set to ``as_of``."""
    stamped = (rows.select("tier_name", "minimum_purchase", "tier_percentage", *[
        c for c in rows.columns if c not in ("tier_name", "minimum_purchase", "tier_percentage")])
        .withColumn("created_at", _stamp(as_of)).withColumn("updated_at", _stamp(as_of)))
    return insert_rows(tiers, stamped, "id", order)


def update_tiers(tiers: DataFrame, edits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Set name, minimum and percentage by id and stamp ``updated_at``; keep ``created_at``."""
    return apply_update(tiers, edits, ["id"],
                        ["tier_name", "minimum_purchase", "tier_percentage"],
                        stamp={"updated_at": _stamp(as_of)})


def add_adhoc_rules(rules: DataFrame, rows: DataFrame, order: list) -> DataFrame:
    """Append rules through the form path: zero values allowed, no timestamps."""
    return insert_rows(rules, rows.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
                       .withColumn("updated_at", F.lit(None).cast("timestamp_ntz")), "id",
                       order)


def update_adhoc_rules(rules: DataFrame, edits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply edits (id, form, product, quantity_to_qualify, data_fee, seq); the highest seq wins.

    Form ``A`` sets product and fee and stamps ``updated_at``; form ``B`` sets
    product, quantity and fee (NULL overwrites) and leaves the stamp. Only the
    winning form's columns change.
    """
    latest = latest_changes(edits.select("id", "form", "product", "quantity_to_qualify",
                                         "data_fee", "seq"), ["id"], "seq")
    renamed = latest.select("id", *[F.col(c).alias(f"_new_{c}") for c in
                                    ("form", "product", "quantity_to_qualify", "data_fee")])
    joined = rules.join(renamed, "id", "left")
    form = F.col("_new_form")
    is_a, is_b = F.coalesce(form == "A", F.lit(False)), F.coalesce(form == "B", F.lit(False))
    return joined.select(
        "id",
        F.when(is_a | is_b, F.col("_new_product")).otherwise(F.col("product")).alias("product"),
        F.when(is_b, F.col("_new_quantity_to_qualify")).otherwise(
            F.col("quantity_to_qualify")).alias("quantity_to_qualify"),
        F.when(is_a | is_b, F.col("_new_data_fee")).otherwise(F.col("data_fee")).alias(
            "data_fee"),
        "created_at",
        F.when(is_a, _stamp(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def update_targets(targets: DataFrame, edits: DataFrame) -> DataFrame:
    """Set customer, target and fee by id from (id, customer_name, target, data_fee, seq)."""
    return apply_update(targets, edits, ["id"], ["customer_name", "target", "data_fee"])


def delete_targets(targets: DataFrame, ids: DataFrame) -> DataFrame:
    """Remaining targets with ``deleted`` false, plus one row per unmatched requested id."""
    requested = ids.select("id").distinct()
    remaining = delete_keys(targets, requested, ["id"]).withColumn("deleted", F.lit(False))
    unmatched = (requested.join(targets.select("id"), "id", "left_anti")
                 .withColumn("deleted", F.lit(None).cast("boolean")))
    return remaining.unionByName(unmatched, allowMissingColumns=True)
