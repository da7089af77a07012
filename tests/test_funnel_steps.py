"""Funnel steps on hand-built rows: opening investigations and cases, drawing and drafting reports."""

import datetime
import hashlib
from decimal import Decimal

from finguard.operators import workflow
from tests.helpers import rows_of, table

D = Decimal
DAY = datetime.date


def test_open_investigations_one_per_alert_without_one(spark):
    alerts = table(spark, "alerts", [
        {"alert_id": "AL0000000003"}, {"alert_id": "AL0000000001"},
        {"alert_id": "AL0000000002"}, {"alert_id": "AL0000000001"},  # a repeated alert row
    ])
    existing = table(spark, "investigations", [
        {"investigation_id": "INV000000005", "alert_id": "AL0000000002"},
        {"investigation_id": "LEGACY-1", "alert_id": "AL0000000009"},  # an id outside the pattern
    ])
    reviews = spark.createDataFrame(
        [("AL0000000001", datetime.datetime(2026, 1, 5, 9), datetime.datetime(2026, 1, 7, 17), "False Positive")],
        "alert_id string, investigation_start timestamp_ntz, investigation_end timestamp_ntz, disposition string",
    )
    new = workflow.open_investigations(alerts, existing, reviews)
    assert rows_of(new, "investigation_id", "alert_id", "investigator_id", "disposition", "notes") == [
        ("INV000000006", "AL0000000001", None, "False Positive", "Review concluded: False Positive."),
        ("INV000000007", "AL0000000003", None, None, None),
    ]
    assert workflow.open_investigations(alerts, existing.unionByName(new), reviews).count() == 0


def test_open_cases_number_in_investigation_order_and_type_by_rule(spark):
    rated = spark.createDataFrame(
        [("I2", "C2", "TM002", "High", None), ("I1", "C1", "TM999", "Critical", None), ("I3", "C3", None, "Medium", None)],
        "investigation_id string, customer_id string, rule_id string, risk_rating string, "
        "investigation_start timestamp_ntz",
    )
    decisions = spark.createDataFrame(
        [("I1", "Closed", DAY(2026, 1, 2), DAY(2026, 1, 20)),
         ("I2", "Open", DAY(2026, 1, 3), DAY(2026, 2, 1)),   # an Open case carries no close date
         ("I3", "Closed", DAY(2026, 1, 4), None)],
        "investigation_id string, case_status string, case_open_date date, case_close_date date",
    )
    existing = table(spark, "cases", [{"case_id": "CASE00000002"}, {"case_id": "CASE-OLD"}])
    new = workflow.open_cases(rated, existing, decisions)
    assert rows_of(new, "case_id", "investigation_id", "case_status", "case_close_date", "case_type") == [
        ("CASE00000003", "I1", "Closed", DAY(2026, 1, 20), "Transaction Monitoring Investigation"),
        ("CASE00000004", "I2", "Open", None, "High-Risk Geography Investigation"),
        ("CASE00000005", "I3", "Closed", None, "Transaction Monitoring Investigation"),
    ]
    assert new.columns == [f.name for f in table(spark, "cases", []).schema.fields]


def _uniform(tag, key):
    """The keyed draw written out in Python: md5 of 'tag:key', first 8 hex digits, mod 10,000."""
    return D(int(hashlib.md5(f"{tag}:{key}".encode()).hexdigest()[:8], 16) % 10000) / D(10000)


def test_sar_sample_keeps_exactly_the_cases_drawn_below_their_propensity(spark):
    cases = [(f"CASE{i:08d}", D(p)) for i, p in enumerate(["0.01", "0.12", "0.50", "0.82", "0.95"] * 40)]
    scored = spark.createDataFrame(cases, "case_id string, sar_propensity decimal(4,2)")
    kept = {r["case_id"] for r in workflow.sar_sample(scored).collect()}
    assert kept == {c for c, p in cases if _uniform("sar", c) < p}
    assert kept == {r["case_id"] for r in workflow.sar_sample(scored).collect()}


def test_draft_sars_filing_dates_narratives_and_ids(spark):
    selected = spark.createDataFrame(
        [("CASE00000001", "C1", DAY(2026, 1, 1), DAY(2026, 3, 10), "Structuring Investigation", "Critical", "TM001"),
         ("CASE00000002", "C2", DAY(2026, 1, 1), None, "Transaction Monitoring Investigation", "High", "TM999"),
         ("CASE00000003", None, DAY(2026, 2, 1), None, None, None, None)],
        "case_id string, customer_id string, case_open_date date, case_close_date date, case_type string, "
        "risk_rating string, rule_id string",
    )
    filings = spark.createDataFrame(
        [("CASE00000001", DAY(2026, 3, 15), "Filed"), ("CASE00000002", None, "Under Review")],
        "case_id string, filing_date date, sar_status string",
    )
    existing = table(spark, "sar_reports", [{"sar_id": "SAR00000009"}])
    got = {r["case_id"]: r for r in workflow.draft_sars(selected, existing, filings).collect()}
    assert [got[c]["sar_id"] for c in sorted(got)] == ["SAR00000010", "SAR00000011", "SAR00000012"]
    assert got["CASE00000001"]["filing_date"] == DAY(2026, 3, 15)    # as decided
    assert got["CASE00000002"]["filing_date"] == DAY(2026, 1, 31)    # deadline: open + 30 days
    assert got["CASE00000003"]["filing_date"] == DAY(2026, 3, 3)     # nothing decided: deadline
    assert [got[c]["sar_status"] for c in sorted(got)] == ["Filed", "Under Review", "Under Review"]
    one = got["CASE00000001"]["narrative"]
    assert "CASE00000001" in one and "C1" in one and "is Structuring" in one and "critical" in one
    assert "not recorded" in got["CASE00000002"]["narrative"]
    assert "unknown" in got["CASE00000003"]["narrative"] and "null" not in got["CASE00000003"]["narrative"]


def test_case_aging_bands_open_cases_and_undated_rows(spark):
    from finguard.operators import investigators

    cases = table(spark, "cases", [
        {"case_id": "K1", "risk_rating": "High", "case_status": "Closed",
         "case_open_date": DAY(2026, 1, 1), "case_close_date": DAY(2026, 1, 31)},          # 30 days
        {"case_id": "K2", "risk_rating": "High", "case_status": "Closed",
         "case_open_date": DAY(2026, 1, 1), "case_close_date": DAY(2026, 2, 1)},           # 31 days
        {"case_id": "K3", "risk_rating": "High", "case_status": "Open",
         "case_open_date": DAY(2026, 5, 1)},                                               # 92 days to 2026-08-01
        {"case_id": "K4", "risk_rating": "High", "case_status": "Closed",
         "case_open_date": DAY(2026, 1, 1)},                                               # closed, no date: undated
        {"case_id": "K5", "risk_rating": "High", "case_status": "Open",
         "case_open_date": DAY(2026, 9, 1)},                                               # opens after the report date
        {"case_id": "K6", "risk_rating": None, "case_status": None,
         "case_open_date": DAY(2026, 7, 2)},                                               # 30 days, open
    ])
    got = {r["risk_rating"]: r for r in investigators.case_aging(cases, "2026-08-01").collect()}
    high = got["High"]
    assert (high["total_cases"], high["open_cases"], high["undated_cases"]) == (5, 2, 2)
    assert (high["age_0_30"], high["age_31_60"], high["age_61_90"], high["age_over_90"]) == (1, 1, 0, 1)
    assert high["maximum_age_days"] == 92 and high["average_age_days"] == 51.0
    assert high["open_past_30_days"] == 1 and high["within_30_days_rate"] == 33.33
    other = got[None]
    assert (other["open_cases"], other["age_0_30"], other["open_past_30_days"]) == (1, 1, 0)


def test_workflow_jobs_append_once_to_their_tables(spark, sf_small, scratch):
    from finguard.plans import workflow as jobs

    for job, key in (("open_investigations", "investigation_id"), ("open_cases", "case_id")):
        target = f"{scratch}/{job}"
        added = getattr(jobs, job)(spark, sf_small, target=target).count()
        total = spark.read.parquet(target).count()
        assert added > 0
        assert getattr(jobs, job)(spark, sf_small, target=target).count() == 0
        stored = spark.read.parquet(target)
        assert stored.count() == total
        assert stored.select(key).distinct().count() == stored.where(f"{key} IS NOT NULL").count()


def test_alert_backlog_counts_waiting_alerts_by_age(spark):
    from finguard.operators import investigators

    alerts = table(spark, "alerts", [
        {"alert_id": "A1", "rule_id": "TM001", "priority": "High", "alert_date": DAY(2026, 7, 25)},   # 7 days
        {"alert_id": "A2", "rule_id": "TM001", "priority": "HIGH", "alert_date": DAY(2026, 7, 24)},   # 8 days
        {"alert_id": "A3", "rule_id": "TM001", "priority": "Medium", "alert_date": DAY(2026, 1, 1)},  # reviewed
        {"alert_id": "A4", "rule_id": "TM001", "priority": "Medium", "alert_date": None},             # undated
        {"alert_id": "A5", "rule_id": "TM001", "priority": "Medium", "alert_date": DAY(2026, 9, 1)},  # future
        {"alert_id": "A6", "rule_id": "TM002", "priority": "High", "alert_date": DAY(2026, 4, 1)},    # 122 days
        {"alert_id": "A6", "rule_id": "TM002", "priority": "High", "alert_date": DAY(2026, 4, 1)},    # repeated row
    ])
    inv = table(spark, "investigations", [
        {"investigation_id": "I1", "alert_id": "A3"}, {"investigation_id": "I2", "alert_id": None},
    ])
    got = {r["rule_id"]: r for r in investigators.alert_backlog(alerts, inv, "2026-08-01").collect()}
    tm1 = got["TM001"]
    assert (tm1["backlog_alerts"], tm1["high_priority_alerts"], tm1["undated_alerts"]) == (4, 2, 2)
    assert (tm1["age_0_7"], tm1["age_8_30"], tm1["age_31_90"], tm1["age_over_90"]) == (1, 1, 0, 0)
    assert tm1["oldest_alert_date"] == DAY(2026, 7, 24) and tm1["average_age_days"] == 7.5
    tm2 = got["TM002"]
    assert (tm2["backlog_alerts"], tm2["age_over_90"], tm2["maximum_age_days"]) == (2, 2, 122)
