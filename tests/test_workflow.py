"""Workflow steps on hand-built rows: targets, assignment, ratings, timelines, ids."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from finguard.operators import workflow
from tests.helpers import rows_of, table

D = Decimal
START = datetime.datetime(2026, 2, 1, 9, 0, 0)


def _staff(spark, caps):
    return table(spark, "employees", [
        {"employee_id": f"E{i:02d}", "role_name": "Senior Investigator", "employment_status": "Active",
         "workload_capacity": c}
        for i, c in enumerate(caps, start=1)
    ])


def _inv(spark, n):
    return table(spark, "investigations", [
        {"investigation_id": f"INV{i:09d}", "alert_id": f"AL{i:010d}", "investigator_id": "OLD"} for i in range(1, n + 1)
    ])


def test_capacity_targets_largest_remainder(spark):
    got = workflow.capacity_targets(_staff(spark, [5, 5, 5]), _inv(spark, 10))
    assert rows_of(got, "employee_id", "target_investigations") == [("E01", 4), ("E02", 3), ("E03", 3)]
    with pytest.raises(ValueError):
        workflow.capacity_targets(_staff(spark, [5, 5, 5]), _inv(spark, 16))
    with pytest.raises(ValueError):
        workflow.capacity_targets(_staff(spark, []).where("false"), _inv(spark, 1))


def test_roster_targets_follow_capacity(spark):
    caps = [4500] * 2 + [3800] * 6 + [3200] * 8
    got = workflow.capacity_targets(_staff(spark, caps), _inv(spark, 1000))
    targets = [t for _, t in rows_of(got, "employee_id", "target_investigations")]
    assert sum(targets) == 1000
    assert targets == [78, 78] + [66] * 6 + [56] * 8


def test_assignment_meets_every_target_exactly_and_is_repeatable(spark):
    inv = _inv(spark, 37)
    targets = workflow.capacity_targets(_staff(spark, [10, 20, 30]), inv)
    a1 = workflow.assign_investigations(inv, targets, seed=7)
    counts = dict(rows_of(a1.groupBy("investigator_id").count(), "investigator_id", "count"))
    want = dict(rows_of(targets, "employee_id", "target_investigations"))
    assert counts == want
    assert a1.count() == 37 and a1.where(F.col("investigator_id") == "OLD").count() == 0
    a2 = workflow.assign_investigations(inv, targets, seed=7)
    assert rows_of(a1, "investigation_id", "investigator_id") == rows_of(a2, "investigation_id", "investigator_id")


def test_assignment_handles_empty_and_uneven_ranges(spark):
    # A zero-capacity investigator gets an empty range; the large one spans many bins.
    inv = _inv(spark, 53)
    targets = workflow.capacity_targets(_staff(spark, [1, 0, 50, 3, 0]), inv)
    want = dict(rows_of(targets, "employee_id", "target_investigations"))
    assert want["E02"] == 0 and want["E05"] == 0 and sum(want.values()) == 53
    dealt = workflow.assign_investigations(inv, targets, seed=3)
    counts = dict(rows_of(dealt.groupBy("investigator_id").count(), "investigator_id", "count"))
    assert counts == {k: v for k, v in want.items() if v > 0}
    assert dealt.select("investigation_id").distinct().count() == 53


def test_case_risk_rating_bands(spark):
    c = spark.createDataFrame(
        [("I1", D("80.00"), "High", "Escalated"), ("I2", D("70.00"), "Medium", "Escalated"),
         ("I3", None, "Critical", "Monitoring Required"), ("I4", D("95.00"), "HIGH", "Escalated")],
        "investigation_id string, alert_score decimal(8,2), priority string, disposition string",
    )
    got = rows_of(workflow.case_risk_rating(c), "investigation_id", "risk_points", "risk_rating")
    assert got == [("I1", 6, "Critical"), ("I2", 4, "High"), ("I3", 1, "Medium"), ("I4", 7, "Critical")]


def test_sar_propensity_clamps(spark):
    c = spark.createDataFrame(
        [("C1", "Critical", "Escalated", D("90.00")), ("C2", "Medium", "Monitoring Required", D("70.00")),
         ("C3", None, None, None)],
        "case_id string, risk_rating string, disposition string, alert_score decimal(8,2)",
    )
    got = rows_of(workflow.sar_propensity(c), "case_id", "sar_propensity")
    assert got == [("C1", D("0.95")), ("C2", D("0.10")), ("C3", D("0.08"))]


def test_action_timeline_spacing_and_outcomes(spark):
    inv = table(spark, "investigations", [
        {"investigation_id": "INV1", "alert_id": "A1", "investigator_id": "E1", "investigation_start": START,
         "investigation_end": START + datetime.timedelta(days=6), "disposition": "Escalated"},
        {"investigation_id": "INV2", "alert_id": "A2", "investigation_start": START},
        {"investigation_id": "INV3", "alert_id": "A3"},
    ])
    alerts = table(spark, "alerts", [
        {"alert_id": "A1", "rule_id": "TM001"}, {"alert_id": "A2", "rule_id": "TM009"}, {"alert_id": "A3", "rule_id": "TM001"},
    ])
    acts = workflow.action_timeline(inv, alerts).orderBy("action_id").collect()
    first = [a for a in acts if a["investigation_id"] == "INV1"]
    assert [a["action_id"] for a in acts] == list(range(1, 10))
    assert [a["action_type"] for a in first] == [
        "Transaction Review", "Cash Activity Review", "KYC Review", "Customer Profile Review", "Escalation Assessment"]
    assert [a["action_timestamp"] for a in first] == [START + datetime.timedelta(days=d) for d in range(1, 6)]
    assert [a["action_outcome"] for a in first] == ["Completed"] * 4 + ["Escalated"]
    second = [a for a in acts if a["investigation_id"] == "INV2"]
    assert len(second) == 4 and second[-1]["action_outcome"] is None
    existing = spark.createDataFrame(acts, workflow.action_timeline(inv, alerts).schema)
    assert workflow.action_timeline(inv, alerts, existing).count() == 0


def test_case_note_sequences(spark):
    cases = table(spark, "cases", [
        {"case_id": "CASE1", "customer_id": "C1", "case_open_date": datetime.date(2026, 3, 1), "case_status": "Open",
         "risk_rating": "High", "investigation_id": "INV1"},
        {"case_id": "CASE2", "customer_id": "C2", "case_open_date": datetime.date(2026, 3, 1),
         "case_close_date": datetime.date(2026, 3, 11), "case_status": "Closed", "risk_rating": "Medium",
         "investigation_id": "INV2"},
        {"case_id": "CASE3", "customer_id": "C3", "case_status": "Open"},
    ])
    inv = table(spark, "investigations", [
        {"investigation_id": "INV1", "alert_id": "A1", "investigator_id": "E1"},
        {"investigation_id": "INV2", "alert_id": "A2", "investigator_id": "E2"},
    ])
    alerts = table(spark, "alerts", [{"alert_id": "A1", "rule_id": "TM002"}, {"alert_id": "A2", "rule_id": "TM001"}])
    notes = workflow.case_note_timeline(cases, inv, alerts).orderBy("note_id").collect()
    one = [n["note_type"] for n in notes if n["case_id"] == "CASE1"]
    two = [n for n in notes if n["case_id"] == "CASE2"]
    assert one == ["OPENED", "CUSTOMER_REVIEW", "TRANSACTION_REVIEW", "RULE_REVIEW", "GEOGRAPHY_REVIEW",
                   "KYC_REVIEW", "ESCALATION"]
    assert [n["note_type"] for n in two][-1] == "CLOSURE" and len(two) == 5
    assert two[-1]["note_timestamp"] < datetime.datetime(2026, 3, 11, 17, 0, 0)
    assert all(n["author_employee_id"] == "E2" for n in two)
    assert [n["note_id"] for n in notes] == list(range(1, 13))


def test_case_links_take_first_three_alerts_and_merge(spark):
    cases = table(spark, "cases", [{"case_id": "K1", "customer_id": "C1"}, {"case_id": "K2", "customer_id": "C9"}])
    alerts = table(spark, "alerts", [
        {"alert_id": f"A{i}", "customer_id": "C1", "alert_date": datetime.date(2025, 1, 5 - i)} for i in range(1, 5)
    ])
    existing = spark.createDataFrame([("K0", "A1"), ("K1", "A4")], "case_id string, alert_id string")
    got = rows_of(workflow.link_case_alerts(cases, alerts, existing), "case_id", "alert_id")
    assert got == [("K0", "A1"), ("K1", "A2"), ("K1", "A3"), ("K1", "A4")]


def test_notes_of_an_open_case_end_at_17_on_the_last_day(spark):
    cases = table(spark, "cases", [
        {"case_id": "CASE1", "case_open_date": datetime.date(2026, 3, 1), "case_status": "Open", "risk_rating": "Low"},
    ])
    nothing = table(spark, "investigations", []), table(spark, "alerts", [])
    times = [t for (t,) in rows_of(workflow.case_note_timeline(cases, *nothing), "note_timestamp")]
    span = 17 * 86400 + 17 * 3600
    assert times == [datetime.datetime(2026, 3, 1) + datetime.timedelta(seconds=span * i // 6) for i in range(1, 6)]


def test_undecided_work_stays_open(spark):
    alerts = table(spark, "alerts", [{"alert_id": "A1"}, {"alert_id": "A2"}])
    reviews = spark.createDataFrame(
        [("A2", START, START, "Escalated")],
        "alert_id string, investigation_start timestamp_ntz, investigation_end timestamp_ntz, disposition string",
    )
    opened = workflow.open_investigations(alerts, table(spark, "investigations", []), reviews)
    assert [tuple(r) for r in opened.select("alert_id", "investigation_start", "disposition").orderBy("alert_id").collect()] \
        == [("A1", None, None), ("A2", START, "Escalated")]

    rated = spark.createDataFrame(
        [("INV1", "C1", "TM001", "High", START), ("INV2", "C2", "TM006", "Medium", START)],
        "investigation_id string, customer_id string, rule_id string, risk_rating string, investigation_start timestamp_ntz",
    )
    closed = datetime.date(2026, 2, 9)
    decisions = spark.createDataFrame(
        [("INV2", "Closed", datetime.date(2026, 2, 3), closed)],
        "investigation_id string, case_status string, case_open_date date, case_close_date date",
    )
    cases = workflow.open_cases(rated, table(spark, "cases", []), decisions)
    got = cases.select("investigation_id", "case_status", "case_open_date", "case_close_date").orderBy("case_id").collect()
    assert [tuple(r) for r in got] == [
        ("INV1", "Open", START.date(), None), ("INV2", "Closed", datetime.date(2026, 2, 3), closed)]

    selected = spark.createDataFrame(
        [("K1", "C1", datetime.date(2026, 1, 1), "TM006", "Large Wire Investigation", "High"),
         ("K2", "C2", datetime.date(2026, 1, 1), None, None, None)],
        "case_id string, customer_id string, case_open_date date, rule_id string, case_type string, risk_rating string",
    )
    filings = spark.createDataFrame(
        [("K2", datetime.date(2026, 1, 5), "Filed")], "case_id string, filing_date date, sar_status string"
    )
    drafts = workflow.draft_sars(selected, table(spark, "sar_reports", []), filings).orderBy("sar_id").collect()
    assert [(d["case_id"], d["filing_date"], d["sar_status"]) for d in drafts] == [
        ("K1", datetime.date(2026, 1, 31), "Under Review"), ("K2", datetime.date(2026, 1, 5), "Filed")]
    assert "Large Wire Transfer" in drafts[0]["narrative"]
