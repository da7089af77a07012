"""Audit trail jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finguard.operators import audit, reconcile
from finguard.plans.common import extended_table, load
from finguard.plans.workflow import action_timeline, unnumbered_actions
from finguard.schemas import AUDIT_LOGS


def audit_alert_events(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_alert_events(load(spark, folder, "alerts"))


def audit_investigation_events(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_investigation_events(load(spark, folder, "investigations"), load(spark, folder, "alerts"))


def audit_case_events(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_case_events(load(spark, folder, "cases"), load(spark, folder, "investigations"))


def audit_sar_events(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_sar_events(
        load(spark, folder, "sar_reports"), load(spark, folder, "cases"), load(spark, folder, "investigations")
    )


def audit_action_events(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_action_events(
        action_timeline(spark, folder), load(spark, folder, "alerts"), load(spark, folder, "cases")
    )


def _events(spark: SparkSession, folder: str, actions: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """All events of the folder's records and of ``actions``, without those that ``log`` holds."""
    alerts, inv, cases, sars = (load(spark, folder, n) for n in ("alerts", "investigations", "cases", "sar_reports"))

    def marked(records: DataFrame, id_col: str, entity_type: str) -> DataFrame:
        return records if log is None else audit.mark_logged(records, id_col, entity_type, log)

    records = [
        audit.audit_alert_events(marked(alerts, "alert_id", "ALERT")),
        audit.audit_investigation_events(marked(inv, "investigation_id", "INVESTIGATION"), alerts),
        audit.audit_case_events(marked(cases, "case_id", "CASE"), inv),
        audit.audit_sar_events(marked(sars, "sar_id", "SAR"), cases, inv),
    ]
    return audit.merge_events(records, audit.audit_action_events(marked(actions, "action_id", "ACTION"), alerts, cases))


def audit_log(
    spark: SparkSession, folder: str, target: str | None = None, actions_target: str | None = None
) -> DataFrame:
    """Add the events missing from the audit log at ``target`` and return the whole log.

    Events are built only for records of which the log lacks some event. Action events are known
    by their action's id, so they come from a maintained action table: the one at
    ``actions_target``, by default ``<target>_actions``.
    """
    if target and not actions_target:
        actions_target = f"{target.rstrip('/')}_actions"
    actions = action_timeline(spark, folder, actions_target)

    def missing(log: DataFrame) -> DataFrame:
        last_id = log.agg(F.max("audit_id")).first()[0]
        return audit.audit_log(_events(spark, folder, actions, log if last_id else None), last_id or 0)

    return extended_table(spark, "audit_logs", AUDIT_LOGS, target, missing)


def _unnumbered_events(spark: SparkSession, folder: str) -> DataFrame:
    """The log's events without serial ids, which counting them doesn't need."""
    actions = unnumbered_actions(spark, folder).withColumn("action_id", F.lit(None).cast("long"))
    return _events(spark, folder, actions)


def audit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.audit_coverage(_unnumbered_events(spark, folder))


def audit_event_types(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.audit_event_types(_unnumbered_events(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs return.

AUDIT_ALERT_EVENTS_SQL = """
SELECT 'ALERT_CREATED' AS event_type, 'ALERT' AS entity_type, alert_id AS source_record_id,
       customer_id AS related_customer_id, alert_id AS related_alert_id,
       CAST(NULL AS VARCHAR) AS related_investigation_id, CAST(NULL AS VARCHAR) AS related_case_id,
       CAST(NULL AS VARCHAR) AS related_sar_id, CAST(NULL AS VARCHAR) AS performed_by,
       CAST(alert_date AS TIMESTAMP) + INTERVAL 8 HOUR AS event_timestamp,
       CAST(NULL AS VARCHAR) AS old_value, alert_status AS new_value
FROM alerts
"""

AUDIT_INVESTIGATION_EVENTS_SQL = """
WITH r AS (SELECT i.*, a.customer_id FROM investigations i JOIN alerts a ON i.alert_id = a.alert_id)
SELECT 'INVESTIGATION_ASSIGNED' AS event_type, 'INVESTIGATION' AS entity_type,
       investigation_id AS source_record_id, customer_id AS related_customer_id, alert_id AS related_alert_id,
       investigation_id AS related_investigation_id, CAST(NULL AS VARCHAR) AS related_case_id,
       CAST(NULL AS VARCHAR) AS related_sar_id, investigator_id AS performed_by,
       coalesce(investigation_start, TIMESTAMP '2026-01-01 00:00:00') AS event_timestamp,
       CAST(NULL AS VARCHAR) AS old_value, investigator_id AS new_value
FROM r
UNION ALL
SELECT 'INVESTIGATION_COMPLETED', 'INVESTIGATION', investigation_id, customer_id, alert_id, investigation_id,
       NULL, NULL, investigator_id, investigation_end, 'Open', disposition
FROM r WHERE investigation_end IS NOT NULL
"""

AUDIT_CASE_EVENTS_SQL = """
WITH r AS (SELECT c.*, i.alert_id, i.investigator_id FROM cases c
           LEFT JOIN investigations i ON c.investigation_id = i.investigation_id)
SELECT 'CASE_CREATED' AS event_type, 'CASE' AS entity_type, case_id AS source_record_id,
       customer_id AS related_customer_id, alert_id AS related_alert_id,
       investigation_id AS related_investigation_id, case_id AS related_case_id,
       CAST(NULL AS VARCHAR) AS related_sar_id, investigator_id AS performed_by,
       CAST(case_open_date AS TIMESTAMP) + INTERVAL 9 HOUR AS event_timestamp,
       CAST(NULL AS VARCHAR) AS old_value, risk_rating AS new_value
FROM r WHERE case_open_date IS NOT NULL
UNION ALL
SELECT 'CASE_CLOSED', 'CASE', case_id, customer_id, alert_id, investigation_id, case_id, NULL, investigator_id,
       CAST(case_close_date AS TIMESTAMP) + INTERVAL 16 HOUR, 'Open', 'Closed'
FROM r WHERE case_close_date IS NOT NULL
"""

AUDIT_SAR_EVENTS_SQL = """
SELECT 'SAR_FILED' AS event_type, 'SAR' AS entity_type, s.sar_id AS source_record_id,
       s.customer_id AS related_customer_id, i.alert_id AS related_alert_id,
       c.investigation_id AS related_investigation_id, s.case_id AS related_case_id, s.sar_id AS related_sar_id,
       i.investigator_id AS performed_by, CAST(s.filing_date AS TIMESTAMP) + INTERVAL 14 HOUR AS event_timestamp,
       CAST(NULL AS VARCHAR) AS old_value, s.sar_status AS new_value
FROM sar_reports s JOIN cases c ON s.case_id = c.case_id
LEFT JOIN investigations i ON c.investigation_id = i.investigation_id
WHERE s.filing_date IS NOT NULL
"""
