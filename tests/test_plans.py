"""Physical plans: fees stay on the JVM, never form a Cartesian product, and read the
ledger only through the stored purchase summary."""

from __future__ import annotations

import datetime as dt

import pytest

from rebatekit.plans import fee_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF",
                "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["fee_totals", "monthly_fee_totals", "fee_totals_deduped_rules",
                                 "adhoc_fees_per_product", "dropped_fee_customers"])
def test_fee_plans(spark, small_dir, job):
    plan = executed_plan(getattr(fee_reports, job)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "delivery_ledger" not in plan


def test_summary_scan_prunes_and_pushes(spark, small_dir):
    model = fee_reports.fee_model(spark, small_dir, start=dt.date(2024, 1, 1),
                                  end=dt.date(2024, 6, 30))
    summary = model._purchase_summary()
    plan = spark._jvm.PythonSQLUtils.explainString(summary._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(transaction_date,2024-01-01)" in plan
    assert "LessThanOrEqual(transaction_date,2024-06-30)" in plan
    read = plan[plan.index("ReadSchema: struct<"):].split(">", 1)[0]
    for unused in ("sep", "ssd_sra", "invoice_number", "transaction_type",
                   "transaction_number"):
        assert f"{unused}:" not in read
    assert "PartialAggregate" in plan or "HashAggregate" in plan
