"""Fees on random small inputs against a plain-Python restatement of the billing rules."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rebatekit.operators.fees import FeeInputs, FeeModel
from rebatekit.sources.tables import SCHEMAS

NAMES = ["Alpha", "alpha ", " Alpha", "Bravo", "BRAVO  ", "Carl", None]
PRODUCTS = ["P1", "p1 ", "P2", "P3", None]
SUPPLIERS = ["S1", "s1 ", "S2", "S3", None]
STATUSES = ["Activated", "Activated", "Pending", "Not Activated", "not activated  ", None]
FLAG = st.sampled_from([True, True, True, False, None])
# Mostly positive amounts, with some credits and NULLs.
MONEY = st.one_of(st.integers(1, 5000).map(lambda c: Decimal(c) / 10),
                  st.integers(1, 5000).map(lambda c: Decimal(c) / 10),
                  st.integers(-500, -1).map(lambda c: Decimal(c) / 10), st.none())
THRESHOLD = st.one_of(st.integers(0, 300).map(Decimal), st.none())
PCT = st.one_of(st.integers(1, 400).map(lambda c: Decimal(c) / 100),
                st.integers(1, 400).map(lambda c: Decimal(c) / 100), st.none())


def key(text):
    return None if text is None else text.rstrip(" ").lower()


accounts_st = st.lists(st.tuples(st.sampled_from(NAMES), FLAG, FLAG, FLAG, FLAG),
                       min_size=1, max_size=6)
links_st = st.lists(st.tuples(st.integers(1, 7), st.sampled_from(NAMES)), max_size=5)
ledger_st = st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(PRODUCTS),
                               st.sampled_from(SUPPLIERS),
                               st.one_of(st.integers(1, 40), st.integers(-5, 0), st.none()),
                               MONEY),
                     min_size=1, max_size=25)
wholesalers_st = st.lists(st.tuples(st.sampled_from(SUPPLIERS[:-1] * 3 + [None]),
                                    st.sampled_from(STATUSES)), max_size=4)
targets_st = st.lists(st.tuples(st.sampled_from(NAMES), THRESHOLD, PCT), max_size=4)
tiers_st = st.lists(st.tuples(st.one_of(st.integers(0, 100).map(Decimal), THRESHOLD), PCT),
                    min_size=1, max_size=4)
rules_st = st.lists(st.tuples(st.sampled_from(PRODUCTS),
                              st.one_of(st.none(), st.integers(0, 15)), PCT), max_size=4)


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present, Decimal(0)) if present else None


def brute_force(accounts, links, ledger, wholesalers, targets, tiers, rules):
    accts = [(i + 1, *a) for i, a in enumerate(accounts)]
    active = [a for a in accts if a[2] is True or a[3] is True or a[4] is True]
    spelling = {}
    for a in sorted(accts):
        if a[1] is not None:
            spelling.setdefault(key(a[1]), a[1])
    labelled = []
    for line in ledger:
        k = key(line[0])
        if k is None:
            continue
        labelled += [(key(a[1]), line) for a in active if key(a[1]) == k]
        for g in (a for a in accts if a[5] is True):
            members = [m for p, m in links if p == g[0]]
            labelled += [(key(g[1]), line) for m in members if key(m) == k and g[1] is not None]
    excluded = [key(w[0]) for w in wholesalers if key(w[1]) == "not activated"]

    def eligible(supplier):
        if not excluded:
            return True
        if None in excluded or key(supplier) is None:
            return False
        return key(supplier) not in excluded

    lines = defaultdict(list)
    for n, line in labelled:
        if eligible(line[2]):
            lines[n].append(line)
    with localcontext() as ctx:
        ctx.prec = 60
        out = []
        for n, ls in lines.items():
            acc = [a for a in active if key(a[1]) == n]
            if not acc:
                continue
            total = _sum(l[4] for l in ls)
            tg = [t for t in targets if key(t[0]) == n] or [(None, None, None)]
            groups = defaultdict(list)
            for a in acc:
                for t in tg:
                    groups[(a[2], t[1], t[2])] += [l[4] for l in ls]
            target_rows = []
            for (tb, target, fee), vals in groups.items():
                s = _sum(vals)
                hit = tb is True and s is not None and target is not None and s >= target
                target_rows.append((s, (s * fee * Decimal("0.01") if fee is not None else None)
                                    if hit else Decimal(0)))
            tier_fees = []
            for tb in {a[3] for a in acc}:
                reached = [p for m, p in tiers if m is not None and p is not None
                           and total is not None and total >= m]
                pct = max(reached) if reached else None
                tier_fees.append(((total * pct * Decimal("0.01")) if pct is not None else None)
                                 if tb is True else Decimal(0))
            pools = defaultdict(lambda: ([], []))
            for a in acc:
                for l in ls:
                    matched = [r for r in rules if key(r[0]) is not None and key(r[0]) == key(l[1])]
                    for r in matched or [(None, None, None)]:
                        q, v = pools[(a[4], r[1], r[2])]
                        q.append(l[3])
                        v.append(l[4])
            fees = []
            for (ab, need, fee), (qs, vs) in pools.items():
                qty, value = _sum(qs), _sum(vs)
                hit = ab is True and qty is not None and need is not None and qty >= need
                fees.append((value * fee * Decimal("0.01") if fee is not None and value is not None
                             else None) if hit else Decimal(0))
            adhoc = _sum(fees)
            for s, tf in target_rows:
                for trf in tier_fees:
                    parts = [tf, trf, adhoc]
                    total_fees = None if None in parts else sum(parts)
                    if total_fees is not None and total_fees > 0:
                        out.append((spelling[n], s, tf, trf, adhoc, total_fees))
    return out


def _df(spark, name, columns, rows):
    schema = SCHEMAS[name]
    full = [tuple(dict(zip(columns, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(accounts_st, links_st, ledger_st, wholesalers_st, targets_st, tiers_st, rules_st)
def test_fees_match_brute_force(spark, accounts, links, ledger, wholesalers, targets, tiers,
                                rules):
    # Every example keeps one enrolled customer with a line and a reachable
    # tier, so that the random rows around them change real fees.
    accounts = [("Alpha", True, True, True, False)] + accounts
    ledger = [("alpha ", "P1", "S1", 12, Decimal("250.5"))] + ledger
    tiers = [(Decimal(0), Decimal("1.25"))] + tiers
    inputs = FeeInputs(
        ledger=_df(spark, "delivery_ledger",
                   ["customer_name", "product", "supplier", "delivered_qty", "line_total"],
                   ledger),
        accounts=_df(spark, "accounts", ["customer_id", "customer_name", "target_based",
                                         "tier_based", "adhoc_based", "is_group"],
                     [(i + 1, *a) for i, a in enumerate(accounts)]),
        links=_df(spark, "store_links", ["parent_customer_id", "member_name"], links),
        wholesalers=_df(spark, "wholesalers", ["wholesaler_id", "wholesaler_name",
                                               "fees_status"],
                        [(i, *w) for i, w in enumerate(wholesalers)]),
        targets=_df(spark, "fee_targets", ["id", "customer_name", "target", "data_fee"],
                    [(i, *t) for i, t in enumerate(targets)]),
        tiers=_df(spark, "fee_tiers", ["id", "minimum_purchase", "tier_percentage"],
                  [(i, *t) for i, t in enumerate(tiers)]),
        rules=_df(spark, "adhoc_rules", ["id", "product", "quantity_to_qualify", "data_fee"],
                  [(i, *r) for i, r in enumerate(rules)]),
    )
    got = sorted((r.customer_name, r.total_sales, r.target_fee, r.tier_fee, r.adhoc_fee,
                  r.total_fees) for r in FeeModel(inputs).fee_totals().collect())
    want = sorted(brute_force(accounts, links, ledger, wholesalers, targets, tiers, rules))
    assert _normalized(got) == _normalized(want)


def _normalized(rows):
    return sorted(tuple(x.normalize() if isinstance(x, Decimal) else x for x in r)
                  for r in rows)
