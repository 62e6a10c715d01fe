"""Approval state on random decision logs against a plain-Python restatement."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rebatekit.operators import approvals
from rebatekit.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)
ROLES = ["Manager", "BrandManager", "MarketingHead", "HeadOfSales", "manager", "Finance"]
ACTIONS = ["approve", "reject", "Approve", "view"]
COLUMN = {"Manager": "manager_status", "BrandManager": "brand_manager_status",
          "MarketingHead": "marketing_head_status", "HeadOfSales": "head_of_sales_status"}

decision = st.tuples(st.integers(1, 30), st.integers(0, 5), st.integers(1, 4),
                     st.sampled_from(ROLES), st.sampled_from(ACTIONS))
stored = st.lists(st.sampled_from([None, "Approved", "Rejected", ""]), min_size=4, max_size=4)


def brute_force(requests, decisions):
    best = {}
    for decision_id, hour, request_id, role, action in decisions:
        if role not in COLUMN or action not in ("approve", "reject"):
            continue
        rank = (hour, decision_id)
        key = (request_id, role)
        status = "Approved" if action == "approve" else "Rejected"
        if key not in best or rank > best[key][0]:
            best[key] = (rank, status)
    out = {}
    for request_id, statuses in requests.items():
        row = dict(zip(COLUMN.values(), statuses))
        for role, column in COLUMN.items():
            if (request_id, role) in best:
                row[column] = best[(request_id, role)][1]
        out[request_id] = row
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(decision, max_size=25), stored, stored, stored)
def test_latest_valid_decision_wins(spark, decisions, s1, s2, s3):
    requests = {1: s1, 2: s2, 3: s3}
    # Replayed copies share the decision id; keep one version of each id.
    by_id = {}
    for d in decisions:
        by_id.setdefault(d[0], d)
    log = list(by_id.values()) + list(by_id.values())[:3]
    req_rows = [(i, *([None] * 9), *statuses, None, T0) for i, statuses in requests.items()]
    req_df = spark.createDataFrame(req_rows, SCHEMAS["fund_requests"])
    dec_df = spark.createDataFrame(
        [(d, T0 + dt.timedelta(hours=h), r, role, action) for d, h, r, role, action in log],
        SCHEMAS["approval_decisions"])
    updated, unknown, _ = approvals.apply_decisions(req_df, dec_df)
    got = {r.request_id: {c: r[c] for c in COLUMN.values()} for r in updated.collect()}
    assert got == brute_force(requests, log)
    valid_unknown = {d[0] for d in log if d[2] not in requests and d[3] in COLUMN
                     and d[4] in ("approve", "reject")}
    assert {r.decision_id for r in unknown.collect()} == valid_unknown
