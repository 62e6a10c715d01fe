"""Browse, search, sort and limit over the stored tables.

Searches: the sales search is a SQL Server style ``LIKE`` over
five columns, where ``%``, ``_`` and bracket classes such as ``[a-c]`` are live
wildcards; the other searches are literal, case-insensitive substring matches.
Pages sort on every column so that ties are broken the same way every time.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import SALES_TYPE
from ..functions.names import is_true, match_key
from ..sources.numbering import number_rows
from ..sources.tables import LEDGER_COLUMNS


def ledger_order() -> list[Column]:
    """Transaction number, then the other ten columns, ascending with NULLs first."""
    return [F.col(c).asc_nulls_first() for c in LEDGER_COLUMNS]


def page_number(page) -> int:
    """Page 0, a negative page or anything that is not a number means page 1."""
    try:
        value = int(str(page).strip())
    except (TypeError, ValueError):
        return 1
    return value if value >= 1 else 1


#: Pages that begin beyond so many lines are found by counting first.
DEEP = 10_000
#: Ranges of transaction numbers counted at once, and the numbers there are; a missing one comes first.
RANGES = 4096
NUMBERS = -(1 << 31) - 1, (1 << 31) - 1


def lines_around(ledger: DataFrame, skip: int, size: int) -> tuple[DataFrame, int]:
    """The lines of a narrow range of transaction numbers that holds a page, and those before it.

    Counts the lines of ever narrower ranges until the page's first and last line
    are in neighbouring ones, or few lines are left. Each count reads one column.
    """
    low, high = NUMBERS
    number = F.coalesce(F.col("transaction_number").cast("bigint"), F.lit(low))
    before = 0
    while True:
        within = F.col("transaction_number").between(low, high)
        part = ledger.where(within | F.col("transaction_number").isNull() if low == NUMBERS[0]
                            else within)
        step = -(-(high - low + 1) // RANGES)
        counts = part.groupBy(((number - low) / step).cast("bigint").alias("range")).count()
        first = last = None
        passed, wanted = before, 0
        for at, count in sorted(map(tuple, counts.collect())):
            if first is None and passed + count <= skip:
                before += count
            elif first is None or passed < skip + size:
                first, last = at if first is None else first, at
                wanted += count
            passed += count
        if first is None:  # the page lies beyond the last line
            return part.limit(0), skip
        low, high = low + first * step, min(low + (last + 1) * step - 1, high)
        if step == 1 or wanted <= DEEP or last - first > RANGES // 2:
            kept = F.col("transaction_number").between(low, high)
            return part.where(kept | F.col("transaction_number").isNull() if low == NUMBERS[0]
                              else kept), before


def sales_page(ledger: DataFrame, page=1, size: int = 20) -> DataFrame:
    """One page of ledger lines with their 1-based position.

    Sorting plus offset and limit is planned as a top-k, so no full sort of the
    ledger happens. A task keeps the rows from the first one sorted up to the page's
    last. For a deep page, counting finds the transaction numbers around it first, so
    those are the lines of a few transactions, not all earlier pages.
    """
    page = page_number(page)
    skip = (page - 1) * size
    before = 0
    if skip > DEEP:
        ledger, before = lines_around(ledger, skip, size)
    top = ledger.select(*LEDGER_COLUMNS).orderBy(*ledger_order()).offset(skip - before).limit(size)
    return top.withColumn(
        "position", (F.row_number().over(Window.orderBy(*ledger_order())) + skip)
        .cast("bigint")).select("position", *LEDGER_COLUMNS)


_CLASS = re.compile(r"\[(\^?)([^\]]+)\]")


def like_to_regex(pattern: str) -> str:
    """Translate a SQL Server ``LIKE`` pattern into a Java regular expression for ``rlike``.

    ``%`` is any run of characters, ``_`` one character, ``[a-c]`` and
    ``[^a-c]`` character classes; everything else is literal. A leading or
    trailing ``%`` becomes an open end instead of an anchored ``.*``, so the
    match is a plain search; callers lower-case both sides to ignore case.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            if not out or out[-1] != ".*":
                out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            m = _CLASS.match(pattern, i)
            if m:
                negate, body = m.group(1), m.group(2)
                body = "".join("\\" + c if c in "\\[]^&" else c for c in body)
                out.append(f"[{'^' if negate else ''}{body}]")
                i = m.end()
                continue
            out.append(re.escape(ch))
        else:
            out.append(re.escape(ch))
        i += 1
    start = "" if out[:1] == [".*"] else "^"
    end = "" if out[-1:] == [".*"] else "$"
    core = out[1 if not start else 0:len(out) - (1 if not end else 0)]
    return "(?s)" + start + "".join(core) + end


def like_match(col: Column, pattern: str) -> Column:
    """``col LIKE pattern`` ignoring case, with bracket classes; NULL never matches."""
    regex = like_to_regex(pattern.lower())
    return F.coalesce(F.lower(col.cast("string")).rlike(regex), F.lit(False))


SEARCHED_SALES_COLUMNS = ["customer_name", "transaction_number", "invoice_number", "product",
                          "supplier"]


def search_sales(ledger: DataFrame, query: str) -> DataFrame:
    """Lines where ``'%' || query || '%'`` matches one of five columns, numbered in page order."""
    if query is None or query == "":
        raise ValueError("a search query is required")
    hit = None
    for c in SEARCHED_SALES_COLUMNS:
        cond = like_match(F.col(c), f"%{query}%")
        hit = cond if hit is None else hit | cond
    matches = ledger.select(*LEDGER_COLUMNS).filter(hit)
    return number_rows(matches, ledger_order()).select("position", *LEDGER_COLUMNS)


def column_text(df: DataFrame, name: str) -> Column:
    """How a column reads on screen: decimals with two places, dates as yyyy-MM-dd."""
    dtype = df.schema[name].dataType.simpleString()
    c = F.col(name)
    if dtype.startswith("decimal"):
        return c.cast(SALES_TYPE).cast("string")
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def search_any_column(df: DataFrame, query: str) -> DataFrame:
    """Rows where any column's text contains the trimmed query, ignoring case.

    The match is literal (no wildcards); NULL columns never match and an empty
    query matches every row.
    """
    needle = (query or "").strip().lower()
    if not needle:
        return df
    hit = None
    for name in df.columns:
        cond = F.coalesce(F.lower(column_text(df, name)).contains(F.lit(needle)), F.lit(False))
        hit = cond if hit is None else hit | cond
    return df.filter(hit)


def contains_ignore_case(col: str, query: str) -> Column:
    return F.coalesce(F.lower(F.col(col)).contains(F.lit(query.lower())), F.lit(False))


def search_customers(accounts: DataFrame, query: str) -> DataFrame:
    """Accounts whose name or company name contains the (untrimmed) query, ignoring case."""
    if query == "":
        return accounts
    return accounts.filter(contains_ignore_case("customer_name", query)
                           | contains_ignore_case("company_name", query))


def search_targets(targets: DataFrame, query: str) -> DataFrame:
    """Targets whose customer name contains the trimmed query, ignoring case."""
    needle = (query or "").strip()
    if not needle:
        return targets
    return targets.filter(contains_ignore_case("customer_name", needle))


def first_by_name(table: DataFrame, names: DataFrame, name_col: str, id_col: str,
                  columns: list[str]) -> DataFrame:
    """For each requested name, the table row with the lowest ``id_col`` whose name matches.

    Names match ignoring case and trailing spaces. The table is reduced to one
    row per name key before the join, so a name repeated many times costs one
    partial aggregate, not a large join.
    """
    firsts = (table.groupBy(match_key(name_col).alias("_key"))
              .agg(F.min_by(F.struct(*columns), F.col(id_col)).alias("_row"))
              .select("_key", "_row.*"))
    return (names.withColumn("_key", match_key("requested_name"))
            .join(firsts, "_key").drop("_key"))


def list_groups(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Memberships with the parent's name; links to unknown parents drop out."""
    parents = accounts.select(F.col("customer_id").alias("parent_customer_id"),
                              F.col("customer_name").alias("parent_name"))
    return links.join(parents, "parent_customer_id").select(
        "parent_customer_id", "parent_name", "member_name")


def list_members(links: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Member names of the requested parents (column ``parent_customer_id``)."""
    return links.join(parent_ids.select("parent_customer_id").distinct(),
                      "parent_customer_id", "left_semi")


def group_parent_ids(accounts: DataFrame) -> DataFrame:
    return accounts.filter(is_true("is_group")).select(
        F.col("customer_id").alias("parent_customer_id"))


def member_customers(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Full account records of each group's members, matched by name."""
    parents = group_parent_ids(accounts)
    members = (links.join(parents, "parent_customer_id", "left_semi")
               .withColumn("_key", match_key("member_name")))
    return members.join(accounts.withColumn("_key", match_key("customer_name")), "_key")


def list_wholesalers(wholesalers: DataFrame) -> DataFrame:
    """Wholesalers with ``fees_on`` true exactly for the status ``Activated``."""
    return wholesalers.withColumn("fees_on", F.col("fees_status").eqNullSafe("Activated"))


def list_adhoc_rules(rules: DataFrame) -> DataFrame:
    """Rules newest first (NULL stamps last), then by id, with their position."""
    return number_rows(rules, [F.col("created_at").desc_nulls_last(),
                               F.col("id").asc_nulls_last()])


def company_details(companies: DataFrame, company_id: int | None = 1) -> DataFrame:
    """The company with ``company_id``; with None, the one with the lowest id."""
    if company_id is None:
        return companies.orderBy(F.col("company_id").asc_nulls_last()).limit(1)
    return companies.filter(F.col("company_id") == F.lit(company_id))
