"""Buyers on delivery lines that nobody is named after, and the name they probably mean.

A misspelt buyer earns no fees, so each is shown with the nearest known name.
Comparing all names with each other would take the square of their number.
Instead, two names at most two edits apart share a text once up to two letters
are deleted from each. All such texts of the known names form an index, and a
buyer meets only the names that share one with it. The number of those texts
grows with the square of a name's length, so two cheaper looks come first. Two
edits touch at most two parts of a name, so near names agree in the rest. Buyers
that share no third with a known name drop out, then known names that share no
four sixths with a remaining buyer. Long names meet on four sixths alone.
"""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import SALES_TYPE
from ..functions.names import match_key
from ..sources.tables import durable_checkpoint

MOST_EDITS = 2
#: Names of up to so many letters are indexed by deletions.
SHORT_NAME = 80
#: Names indexed in one task. Each becomes up to some thousand rows.
NAMES_PER_TASK = 2_000


def _deletions(name: Column) -> Column:
    """Hashes of the name and of every text with one or two of its letters deleted."""
    last = F.length(name)
    pairs = F.flatten(F.transform(F.sequence(F.lit(1), last), lambda i: F.transform(
        F.sequence(i, last), lambda j: F.xxhash64(F.concat(
            F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, j - i - 1),
            F.substring(name, j + 1, last))))))
    whole = F.array(F.xxhash64(name))
    return F.when(last > 0, F.array_distinct(F.concat(whole, pairs))).otherwise(whole)


def _cuts(parts: int, reach: int) -> list[list[int]]:
    """Ways to leave out two of a name's parts: their numbers, ``longer`` and ``moved``.

    The name that was cut may be ``longer`` than the one at hand by up to ``reach``
    letters, and the text between the two parts may have ``moved``. With both edits
    in one part, a neighbour is left out too and no text lies between them.
    """
    return [[first, second, longer, moved]
            for first, second in combinations(range(parts), 2)
            for longer in range(-reach, reach + 1)
            for moved in (range(-1, 2) if reach and second > first + 1 else [0])
            if second == first + 1 or abs(longer + moved) <= 1]


def _rests(name: Column, parts: int, reach: int = 0) -> Column:
    """Hashes of what is left of a name without two of its parts.

    With ``reach``, those of all names up to so many edits away are among them.
    """
    def rest(cut: Column) -> Column:
        first, second, longer, moved = (cut[i] for i in range(4))
        length = F.length(name) + longer

        def text(begin: Column, end: Column, shift: Column) -> Column:
            begin, end = (F.floor(part * length / parts).cast("int") for part in (begin, end))
            return F.substring(name, begin + 1 + shift, end - begin)

        return F.xxhash64(text(F.lit(0), first, F.lit(0)), text(first + 1, second, moved),
                          text(second + 1, F.lit(parts), -longer), first, second, length)

    cuts = F.from_json(F.lit(json.dumps(_cuts(parts, reach))), "array<array<int>>")
    return F.transform(cuts, rest)


def _spread(names: DataFrame) -> DataFrame:
    """The names that are not NULL, dealt out evenly however few files they are stored in."""
    filled = names.where("name is not null")
    return filled.repartition(1 + filled.count() // NAMES_PER_TASK, "name")


def _sharing(names: DataFrame, keys: Column, others: DataFrame, other_keys: Column) -> DataFrame:
    """The names, stored, that have a key in common with any of the others."""
    wanted = others.select(F.explode(other_keys).alias("k")).distinct()
    shared = names.select("name", F.explode(keys).alias("k")).join(
        wanted.hint("merge"), "k", "left_semi")
    return durable_checkpoint(shared.select("name").distinct(), "near-names")


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """``name, suggested_name, edits`` for names with a known one at most two edits away.

    Both sides have a column ``name`` without repeats. An edit inserts, deletes
    or replaces one Unicode character. Of equally near names the first in code
    point order is taken. Both sides are read several times, so they should be stored.
    """
    own, length = F.col("name"), F.length("name")
    none = F.array().cast("array<bigint>")
    known = _spread(known)
    names = _spread(_sharing(_spread(names), _rests(own, 3, MOST_EDITS), known, _rests(own, 3)))
    known = _spread(_sharing(known, _rests(own, 6), names, _rests(own, 6, MOST_EDITS)))
    index = known.select(
        own.alias("suggested_name"),
        F.explode(F.when(length <= SHORT_NAME, _deletions(own)).otherwise(_rests(own, 6))).alias("k"))
    sought = names.select("name", F.explode(F.concat(
        F.when(length <= SHORT_NAME + MOST_EDITS, _deletions(own)).otherwise(none),
        F.when(length > SHORT_NAME - MOST_EDITS, _rests(own, 6, MOST_EDITS)).otherwise(none))).alias("k"))
    edits = F.levenshtein("name", "suggested_name", MOST_EDITS)
    # Spark judges both sides by the stored names, hundreds of times smaller than their index
    # rows, and would send millions of those through the driver as a broadcast.
    return (sought.hint("merge").join(index, "k").withColumn("edits", edits).where("edits >= 0")
            .groupBy("name").agg(F.min(F.struct("edits", "suggested_name")).alias("nearest"))
            .select("name", "nearest.suggested_name", "nearest.edits"))


def unmatched_buyers(ledger: DataFrame, accounts: DataFrame, links: DataFrame) -> DataFrame:
    """``buyer, lines, sales, suggested_name, edits`` for each buyer that no one is named after.

    Names compare in lower case without trailing spaces, and ``buyer`` is shown
    so. Accounts and member stores are known. Lines without a buyer form one
    row, which has no suggestion.
    """
    known = durable_checkpoint(
        accounts.select(match_key("customer_name").alias("name")).union(
            links.select(match_key("member_name"))).where("name is not null").distinct(),
        "known-names")
    buyers = ledger.groupBy(match_key("customer_name").alias("name")).agg(
        F.count("*").alias("lines"), F.sum("line_total").cast(SALES_TYPE).alias("sales"))
    unmatched = durable_checkpoint(buyers.join(known, "name", "left_anti"), "unmatched-buyers")
    return unmatched.join(nearest_names(unmatched, known), "name", "left").withColumnRenamed(
        "name", "buyer").select("buyer", "lines", "sales", "suggested_name", "edits")
