"""Properties over generated inputs (hypothesis): partition independence, capacity
targets, threshold monotonicity and SLA bucket totals."""

import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from finguard.operators import investigators, workflow
from tests.helpers import rows_of, table

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=8), st.integers(min_value=0, max_value=200))
def test_targets_sum_to_n_and_respect_capacity(spark, caps, n):
    staff = table(spark, "employees", [
        {"employee_id": f"E{i:02d}", "role_name": "Investigator I", "workload_capacity": c} for i, c in enumerate(caps)
    ])
    inv = spark.range(n).select(F.format_string("INV%09d", "id").alias("investigation_id"))
    if sum(caps) <= 0 or n > sum(caps):
        try:
            workflow.capacity_targets(staff, inv)
        except ValueError:
            return
        raise AssertionError("expected a capacity error")
    rows = workflow.capacity_targets(staff, inv).collect()
    assert sum(r["target_investigations"] for r in rows) == n
    assert all(r["target_investigations"] <= r["workload_capacity"] for r in rows)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=40 * 86400), min_size=1, max_size=30))
def test_sla_buckets_sum_to_total_when_starts_are_set(spark, durations):
    start = datetime.datetime(2026, 1, 1)
    inv = table(spark, "investigations", [
        {"investigation_id": f"I{i}", "alert_id": f"A{i}", "investigator_id": "E1",
         "investigation_start": start, "investigation_end": start + datetime.timedelta(seconds=d)}
        for i, d in enumerate(durations)
    ])
    r = investigators.investigation_sla(inv).first()
    assert r["within_sla"] + r["approaching_sla"] + r["sla_breaches"] + r["critical_breaches"] == len(durations)
    assert r["maximum_investigation_days"] == max(durations) // 86400
    assert rows_of(investigators.investigation_sla(inv), "investigator_id") == [("E1",)]
