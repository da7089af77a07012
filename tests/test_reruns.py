"""Jobs that keep a table: reruns add what is new and leave what is recorded."""

import datetime

import pytest

from finguard.plans import audit, workflow
from tests.helpers import rows_of, table

START = datetime.datetime(2026, 2, 1, 9, 0, 0)


@pytest.fixture()
def write_folder(spark, scratch):
    """Writes a small folder of tables; INV1 has no start date until ``started``."""

    def write(started: bool) -> str:
        folder = f"{scratch}/{'after' if started else 'before'}"
        rows = {
            "alerts": [
                {"alert_id": "A1", "customer_id": "C1", "rule_id": "TM001", "alert_date": START.date()},
                {"alert_id": "A2", "customer_id": "C2", "rule_id": "TM009", "alert_date": START.date()},
            ],
            "investigations": [
                {"investigation_id": "INV1", "alert_id": "A1", "investigation_start": START if started else None},
                {"investigation_id": "INV2", "alert_id": "A2", "investigation_start": START},
            ],
            "cases": [{"case_id": "K1", "investigation_id": "INV2", "customer_id": "C2", "case_status": "Open",
                       "case_open_date": START.date()}],
            "sar_reports": [],
        }
        for name, content in rows.items():
            table(spark, name, content).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def test_recorded_actions_and_notes_survive_reruns(spark, scratch, write_folder):
    folder = write_folder(False)
    assert workflow.action_timeline(spark, folder, f"{scratch}/actions").count() == 4
    by_hand = table(spark, "investigator_actions", [{"action_id": 5, "investigation_id": "INV1", "action_type": "Call"}])
    by_hand.write.mode("append").parquet(f"{scratch}/actions")
    assert workflow.action_timeline(spark, write_folder(True), f"{scratch}/actions").count() == 5
    notes = workflow.case_note_timeline(spark, folder, f"{scratch}/notes")
    before = rows_of(notes, "note_id", "case_id", "note_type")
    assert len(before) == 5
    again = workflow.case_note_timeline(spark, folder, f"{scratch}/notes")
    assert rows_of(again, "note_id", "case_id", "note_type") == before


def test_investigation_started_late_gets_its_own_events(spark, scratch, write_folder):
    log = f"{scratch}/log"
    first = rows_of(audit.audit_log(spark, write_folder(False), log), "audit_id", "event_type", "source_record_id")
    assert [i for i, _, _ in first] == list(range(1, 10))
    later = audit.audit_log(spark, write_folder(True), log)
    actions = later.where("event_type = 'INVESTIGATOR_ACTION_COMPLETED'")
    assert rows_of(actions.groupBy("related_investigation_id").count(), "related_investigation_id", "count") == [
        ("INV1", 5), ("INV2", 4)]
    second = rows_of(later, "audit_id", "event_type", "source_record_id")
    assert second[:9] == first and len(second) == 14
    assert len(rows_of(audit.audit_log(spark, f"{scratch}/after", log), "audit_id")) == 14
    assert later.where("event_description LIKE '%unassigned%'").count() > 0


def test_counts_of_actions_and_events(spark, write_folder):
    folder = write_folder(True)
    assert rows_of(workflow.action_types(spark, folder), "action_type", "action_count") == [
        ("Cash Activity Review", 1), ("Customer Profile Review", 2), ("Escalation Assessment", 2), ("KYC Review", 2),
        ("Transaction Review", 2)]
    assert rows_of(audit.audit_event_types(spark, folder), "event_type", "event_count") == [
        ("ALERT_CREATED", 2), ("CASE_CREATED", 1), ("INVESTIGATION_ASSIGNED", 2), ("INVESTIGATOR_ACTION_COMPLETED", 9)]
    assert tuple(audit.audit_coverage(spark, folder).first()) == (14, 2, 2, 1)
    events = audit.audit_action_events(spark, folder).where("related_case_id = 'K1'")
    assert [r[0] for r in rows_of(events, "source_record_id")] == ["6", "7", "8", "9"]


def test_a_changed_case_alone_gets_events(spark, scratch, write_folder):
    folder, log = write_folder(True), f"{scratch}/log"
    recorded = audit.audit_log(spark, folder, log).count()
    closed = table(spark, "cases", [
        {"case_id": "K1", "investigation_id": "INV2", "customer_id": "C2", "case_status": "Closed",
         "case_open_date": START.date(), "case_close_date": START.date()}])
    closed.write.mode("overwrite").parquet(f"{folder}/cases.parquet")
    events = audit._events(spark, folder, workflow.action_timeline(spark, folder, f"{log}_actions"), spark.read.parquet(log))
    assert rows_of(events, "event_type", "source_record_id") == [("CASE_CLOSED", "K1")]
    again = audit.audit_log(spark, folder, log)
    assert rows_of(again.where(f"audit_id > {recorded}"), "audit_id", "event_type") == [(recorded + 1, "CASE_CLOSED")]
    assert again.count() == recorded + 1
