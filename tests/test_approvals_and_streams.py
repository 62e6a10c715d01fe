"""Approval state in batch and streaming form, and stream restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rebatekit.operators import approvals
from rebatekit.sources.tables import SCHEMAS
from rebatekit.streaming import jobs, state

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def requests_frame(spark, ids):
    rows = [(i,) + (None,) * 14 + (T0,) for i in ids]
    return spark.createDataFrame(rows, SCHEMAS["fund_requests"])


def decisions_frame(spark, rows):
    return spark.createDataFrame(
        [(d, T0 + dt.timedelta(hours=h), r, role, action) for d, h, r, role, action in rows],
        SCHEMAS["approval_decisions"])


DECISIONS = [
    (1, 5, 1, "Manager", "approve"),
    (2, 3, 1, "Manager", "reject"),      # older, logged later
    (3, 5, 1, "Manager", "reject"),      # same time, higher id wins
    (4, 1, 1, "manager", "approve"),     # wrong case: invalid
    (5, 2, 2, "HeadOfSales", "approve"),
    (5, 2, 2, "HeadOfSales", "approve"),  # replayed copy
    (6, 2, 9, "Manager", "approve"),     # unknown request
    (7, 4, 2, "BrandManager", "view"),   # invalid action
]


def test_latest_decision_per_role_wins(spark):
    updated, unknown, invalid = approvals.apply_decisions(
        requests_frame(spark, [1, 2]), decisions_frame(spark, DECISIONS))
    got = {r.request_id: r for r in updated.collect()}
    assert got[1].manager_status == "Rejected"
    assert got[2].head_of_sales_status == "Approved" and got[2].brand_manager_status is None
    assert [r.request_id for r in unknown.collect()] == [9]
    assert invalid.count() == 2


def test_routing(spark):
    routed = approvals.route(requests_frame(spark, [1, 2]), decisions_frame(spark, DECISIONS))
    to = sorted((r.request_id, r.decision_id, r.to_role) for r in routed.collect()
                if r.decision_id is not None)
    assert (2, 5, "finance") in to and (1, 2, "BrandManager") in to


def _write_parts(spark, df, folder, parts):
    for i, part in enumerate(parts):
        df.filter(part).write.mode("overwrite").parquet(os.path.join(folder, f"part={i}"))


def test_stream_equals_batch_across_restart(spark, scratch_dir):
    decisions = decisions_frame(spark, DECISIONS)
    requests = requests_frame(spark, [1, 2])
    source = os.path.join(scratch_dir, "decisions")
    base = os.path.join(scratch_dir, "run")
    # Later-stamped decisions arrive first; the older ones arrive after a restart.
    decisions.filter(F.col("decision_id") % 2 == 1).write.parquet(source + "/a")
    writer = jobs.start_approval_state(spark, source + "/*", base + "/cp", base + "/state")
    state.run_until_caught_up(writer)
    decisions.filter(F.col("decision_id") % 2 == 0).write.parquet(source + "/b")
    writer = jobs.start_approval_state(spark, source + "/*", base + "/cp", base + "/state")
    state.run_until_caught_up(writer)
    streamed = {r.request_id: tuple(r) for r in
                jobs.current_approval_state(spark, requests, base + "/state").collect()}
    batch, _, _ = approvals.apply_decisions(requests, decisions)
    expected = {r.request_id: (r.request_id, r.manager_status, r.brand_manager_status,
                               r.marketing_head_status, r.head_of_sales_status)
                for r in batch.collect()}
    assert streamed == expected


def test_recipients_fall_back_to_directory_then_placeholder(spark):
    routed = spark.createDataFrame(
        [(1, None, "Manager"), (1, 5, "BrandManager"), (1, 6, "MarketingHead"),
         (1, 7, "HeadOfSales"), (1, 8, "finance")],
        "request_id bigint, decision_id bigint, to_role string")
    # Made-up addresses for the test.
    directory = spark.createDataFrame(
        [("BrandManager", "b2@corp.example"), ("BrandManager", "b1@corp.example"),
         ("MarketingHead", "approver@example.com")], "role string, email string")
    configured = {"Manager": "m@corp.example", "BrandManager": "approver@example.com",
                  "MarketingHead": "", "HeadOfSales": None, "finance": "f@corp.example"}
    got = {r.to_role: r.email for r in
           approvals.resolve_approvers(routed, configured, directory).collect()}
    assert got == {"Manager": "m@corp.example", "BrandManager": "b1@corp.example",
                   "MarketingHead": "approver@example.com",
                   "HeadOfSales": "approver@example.com", "finance": "f@corp.example"}
    out = approvals.outbox(approvals.resolve_approvers(routed, configured, directory),
                           "https://portal.example/", None).collect()
    assert all(r.recipient != "f@corp.example" for r in out) and len(out) == 4
    manager = [r for r in out if r.recipient == "m@corp.example"][0]
    assert manager.approve_link == \
        "https://portal.example/representatives/approval/1/Manager/approve"
    assert manager.attachment == "request_1.pdf" and "1" in manager.subject
