"""Handing open investigations over to staff at work. All rows are made up."""

import datetime
import random
from fractions import Fraction

import pytest

from finguard.operators.workflow import even_additions, hand_over
from finguard.plans import workflow
from tests.helpers import rows_of, table

DONE = datetime.datetime(2026, 1, 5)


def _one_by_one(loads, capacities, n):
    loads = dict(loads)
    before = dict(loads)
    for _ in range(n):
        loads[min(loads, key=lambda p: (Fraction(loads[p] + 1, capacities[p]), p))] += 1
    return {p: loads[p] - before[p] for p in loads}


def test_additions_equal_dealing_one_by_one():
    draw = random.Random(7)
    for _ in range(200):
        staff = [f"E{i}" for i in range(draw.randint(1, 6))]
        loads = {p: draw.randint(0, 30) for p in staff}
        capacities = {p: draw.randint(1, 12) for p in staff}
        n = draw.randint(0, 60)
        assert even_additions(loads, capacities, n) == _one_by_one(loads, capacities, n)


def _staff(spark, *rows):
    return table(spark, "employees", [
        {"employee_id": e, "role_name": role, "employment_status": status, "workload_capacity": capacity}
        for e, role, status, capacity in rows
    ])


def _reviews(spark, rows):
    return table(spark, "investigations", [
        {"investigation_id": i, "alert_id": f"A{i}", "investigator_id": by, "investigation_end": end, "notes": "kept"}
        for i, by, end in rows
    ])


def test_only_investigations_without_a_working_holder_move(spark, scratch):
    staff = _staff(
        spark, ("E1", "Investigator I", "Active", 10), ("E2", "Lead Investigator", None, 20),
        ("E3", "Senior Investigator", "On Leave", 50), ("E4", "Investigator I", "Active", 0), ("E5", "Analyst", "Active", 9),
    )
    rows = [("I1", "E1", None), ("I2", "E3", None), ("I3", None, None), ("I4", "E4", None), ("I5", "E5", None),
            ("I6", "E3", DONE), ("I7", None, DONE), ("I8", "gone", None)]
    _reviews(spark, rows).write.parquet(f"{scratch}/investigations.parquet")
    staff.write.parquet(f"{scratch}/employees.parquet")
    moved = workflow.investigation_handover(spark, scratch, f"{scratch}/next/investigations")
    got = rows_of(moved.fillna("", ["previous_investigator_id"]), "investigation_id", "previous_investigator_id")
    assert got == [("I2", "E3"), ("I3", ""), ("I4", "E4"), ("I5", "E5"), ("I8", "gone")]
    assert rows_of(moved.groupBy("investigator_id").count(), "investigator_id", "count") == [("E1", 1), ("E2", 4)]
    after = spark.read.parquet(f"{scratch}/next/investigations")
    assert after.count() == 8 and after.where("notes = 'kept'").count() == 8
    assert {(r.investigation_id, r.investigator_id) for r in after.where("investigation_id IN ('I1', 'I6', 'I7')").collect()} == {
        ("I1", "E1"), ("I6", "E3"), ("I7", None)}
    assert hand_over(after, staff).count() == 0


def test_waiting_work_without_staff_fails(spark):
    nobody = _staff(spark, ("E3", "Investigator I", "Terminated", 5))
    with pytest.raises(ValueError, match="no investigator is at work"):
        hand_over(_reviews(spark, [("I1", None, None)]), nobody)
    assert hand_over(_reviews(spark, [("I1", None, DONE)]), nobody).count() == 0
