"""Investigator analytics and workflow reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finguard.operators import investigators, reconcile
from finguard.plans.common import load, sql_pct


def investigator_workload(spark: SparkSession, folder: str) -> DataFrame:
    return investigators.investigator_workload(
        load(spark, folder, "investigations"), load(spark, folder, "cases"), load(spark, folder, "sar_reports")
    )


def investigator_workload_summary(spark: SparkSession, folder: str) -> DataFrame:
    return investigators.investigator_workload_summary(
        load(spark, folder, "employees"), load(spark, folder, "investigations")
    )


def investigation_sla(spark: SparkSession, folder: str, as_of: str = "2026-08-01 00:00:00") -> DataFrame:
    return investigators.investigation_sla(load(spark, folder, "investigations"), as_of)


def investigator_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    return investigators.investigator_dispositions(
        load(spark, folder, "investigations"), load(spark, folder, "employees")
    )


def investigator_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return investigators.investigator_conversion(
        load(spark, folder, "investigations"), load(spark, folder, "cases"),
        load(spark, folder, "sar_reports"), load(spark, folder, "employees"),
    )


def capacity_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.capacity_utilization(load(spark, folder, "investigations"), load(spark, folder, "employees"))


def unassigned_count(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.unassigned_count(load(spark, folder, "investigations"))


def staff_headcount(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.staff_headcount(load(spark, folder, "employees"))


def case_linkage(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.case_linkage(load(spark, folder, "cases"))


def case_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.case_distribution(load(spark, folder, "cases"))


def case_aging(spark: SparkSession, folder: str, as_of: str = "2026-08-01") -> DataFrame:
    """How long cases stay open, per risk rating, against report filing deadlines."""
    return investigators.case_aging(load(spark, folder, "cases"), as_of)


def alert_backlog(spark: SparkSession, folder: str, as_of: str = "2026-08-01") -> DataFrame:
    """Alerts not yet under investigation, per rule and age band."""
    return investigators.alert_backlog(load(spark, folder, "alerts"), load(spark, folder, "investigations"), as_of)


def sar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.sar_coverage(load(spark, folder, "sar_reports"))


def sar_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.sar_by_status(load(spark, folder, "sar_reports"))


def sar_by_risk(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.sar_by_risk(load(spark, folder, "sar_reports"), load(spark, folder, "cases"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs return.

INVESTIGATOR_WORKLOAD_SQL = f"""
WITH p AS (
  SELECT i.investigator_id, count(*) AS n, count(DISTINCT c.case_id) AS nc, count(DISTINCT s.sar_id) AS ns
  FROM investigations i LEFT JOIN cases c ON c.investigation_id = i.investigation_id
  LEFT JOIN sar_reports s ON s.case_id = c.case_id
  GROUP BY i.investigator_id
)
SELECT investigator_id, n AS investigations_completed, nc AS cases_created, ns AS sars_filed,
       {sql_pct('nc', 'n')} AS case_conversion_rate, {sql_pct('ns', 'n')} AS sar_conversion_rate
FROM p
"""

INVESTIGATOR_WORKLOAD_SUMMARY_SQL = f"""
WITH r AS (SELECT employee_id, employee_name, role_name, department FROM employees
           WHERE department IN ('Financial Crime Operations', 'Financial Crime Analytics')),
p AS (SELECT investigator_id, count(*) AS a, count(investigation_end) AS c FROM investigations GROUP BY 1),
j AS (SELECT r.*, CAST(coalesce(p.a, 0) AS BIGINT) AS a, CAST(coalesce(p.c, 0) AS BIGINT) AS c
      FROM r LEFT JOIN p ON r.employee_id = p.investigator_id)
SELECT employee_id, employee_name, role_name, department, a AS assigned_investigations,
       c AS completed_investigations, a - c AS open_investigations,
       {sql_pct('c', 'a')} AS completion_rate,
       {sql_pct('a', '(SELECT sum(a) FROM j)')} AS workload_share_pct
FROM j
"""

INVESTIGATION_SLA_SQL = f"""
WITH a AS (
  SELECT investigator_id,
         CASE WHEN investigation_start IS NULL THEN NULL ELSE
           CAST(trunc(epoch_us(coalesce(investigation_end, TIMESTAMP '2026-08-01 00:00:00') - investigation_start)
                      / 86400000000.0) AS BIGINT) END AS age
  FROM investigations
),
p AS (
  SELECT investigator_id, count(*) AS total, sum(age) AS su, count(age) AS n, min(age) AS mn, max(age) AS mx,
         count(*) FILTER (WHERE age <= 5) AS w, count(*) FILTER (WHERE age > 5 AND age <= 10) AS ap,
         count(*) FILTER (WHERE age > 10 AND age <= 15) AS br, count(*) FILTER (WHERE age > 15) AS cr
  FROM a GROUP BY investigator_id
)
SELECT investigator_id, total AS total_investigations,
       CASE WHEN n = 0 THEN NULL ELSE
         CAST(sign(su) * ((2 * abs(CAST(su AS HUGEINT)) * 100 + n) // (2 * n)) AS DOUBLE) / 100 END
         AS average_investigation_days,
       mn AS minimum_investigation_days, mx AS maximum_investigation_days,
       w AS within_sla, ap AS approaching_sla, br AS sla_breaches, cr AS critical_breaches,
       {sql_pct('w', 'total')} AS sla_compliance_rate
FROM p
"""

INVESTIGATOR_DISPOSITIONS_SQL = f"""
WITH p AS (
  SELECT investigator_id, count(*) AS t,
         count(*) FILTER (WHERE disposition = 'False Positive') AS fp,
         count(*) FILTER (WHERE disposition = 'Closed - No Issue') AS cn,
         count(*) FILTER (WHERE disposition = 'Monitoring Required') AS mr,
         count(*) FILTER (WHERE disposition = 'Escalated') AS es
  FROM investigations GROUP BY investigator_id
)
SELECT p.investigator_id, e.employee_name, t AS total_investigations, fp AS false_positives,
       cn AS closed_no_issue, mr AS monitoring_required, es AS escalated,
       {sql_pct('fp', 't')} AS false_positive_rate, {sql_pct('es', 't')} AS escalation_rate,
       {sql_pct('es + mr', 't')} AS further_review_rate
FROM p LEFT JOIN employees e ON p.investigator_id = e.employee_id
"""

INVESTIGATOR_CONVERSION_SQL = f"""
WITH p AS (
  SELECT i.investigator_id, count(DISTINCT i.investigation_id) AS ni, count(DISTINCT c.case_id) AS nc,
         count(DISTINCT s.sar_id) AS ns
  FROM investigations i LEFT JOIN cases c ON c.investigation_id = i.investigation_id
  LEFT JOIN sar_reports s ON s.case_id = c.case_id
  GROUP BY i.investigator_id
)
SELECT p.investigator_id, e.employee_name, ni AS investigations, nc AS cases_created, ns AS sars_filed,
       {sql_pct('nc', 'ni')} AS investigation_to_case_rate, {sql_pct('ns', 'ni')} AS investigation_to_sar_rate,
       {sql_pct('ns', 'nc')} AS case_to_sar_rate,
       CASE WHEN ni > 0 AND ns * 100 >= 20 * ni THEN 'High Conversion'
            WHEN ni > 0 AND ns * 100 >= 10 * ni THEN 'Moderate Conversion'
            ELSE 'Low Conversion' END AS conversion_category
FROM p LEFT JOIN employees e ON p.investigator_id = e.employee_id
"""

CAPACITY_UTILIZATION_SQL = f"""
WITH p AS (SELECT investigator_id, count(*) AS n FROM investigations
           WHERE investigator_id IS NOT NULL GROUP BY 1)
SELECT p.investigator_id, e.employee_name, e.role_name, e.workload_capacity, p.n AS assigned_investigations,
       {sql_pct('p.n', 'e.workload_capacity')} AS capacity_utilization_pct
FROM p JOIN employees e ON p.investigator_id = e.employee_id
"""

UNASSIGNED_COUNT_SQL = (
    "SELECT count(*) FILTER (WHERE investigator_id IS NULL) AS unassigned_investigations FROM investigations"
)

STAFF_HEADCOUNT_SQL = """
SELECT department, role_name, count(*) AS employee_count FROM employees
WHERE department IS NOT NULL AND role_name IS NOT NULL GROUP BY 1, 2
"""

CASE_LINKAGE_SQL = """
SELECT count(*) AS total_cases, count(investigation_id) AS cases_with_investigation,
       count(*) FILTER (WHERE investigation_id IS NULL) AS legacy_cases_without_investigation
FROM cases
"""

CASE_DISTRIBUTION_SQL = "SELECT case_status, risk_rating, count(*) AS case_count FROM cases GROUP BY 1, 2"

SAR_COVERAGE_SQL = """
SELECT count(*) AS total_sars, count(DISTINCT case_id) AS cases_with_sars,
       count(DISTINCT customer_id) AS customers_with_sars
FROM sar_reports
"""

SAR_BY_STATUS_SQL = "SELECT sar_status, count(*) AS sar_count FROM sar_reports GROUP BY 1"

SAR_BY_RISK_SQL = """
SELECT c.risk_rating, count(*) AS sar_count FROM sar_reports s JOIN cases c ON s.case_id = c.case_id GROUP BY 1
"""


CASE_AGING_SQL = f"""
WITH a AS (
  SELECT risk_rating,
         case_close_date IS NULL AND coalesce(case_status, 'Open') <> 'Closed' AS is_open,
         date_diff('day', case_open_date,
                   coalesce(case_close_date,
                            CASE WHEN coalesce(case_status, 'Open') <> 'Closed' THEN DATE '2026-08-01' END)) AS raw_age
  FROM cases
),
b AS (SELECT risk_rating, is_open, CASE WHEN raw_age >= 0 THEN raw_age END AS age FROM a),
p AS (
  SELECT risk_rating, count(*) AS total, count(*) FILTER (WHERE is_open) AS open_n,
         count(*) FILTER (WHERE age IS NULL) AS undated, sum(age) AS su, count(age) AS n, max(age) AS mx,
         count(*) FILTER (WHERE age <= 30) AS b1, count(*) FILTER (WHERE age > 30 AND age <= 60) AS b2,
         count(*) FILTER (WHERE age > 60 AND age <= 90) AS b3, count(*) FILTER (WHERE age > 90) AS b4,
         count(*) FILTER (WHERE is_open AND age > 30) AS late
  FROM b GROUP BY risk_rating
)
SELECT risk_rating, total AS total_cases, open_n AS open_cases, undated AS undated_cases,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * CAST(su AS HUGEINT) * 100 + n) // (2 * n) AS DOUBLE) / 100 END
         AS average_age_days,
       mx AS maximum_age_days, b1 AS age_0_30, b2 AS age_31_60, b3 AS age_61_90, b4 AS age_over_90,
       late AS open_past_30_days, {sql_pct('b1', 'total - undated')} AS within_30_days_rate
FROM p
"""

ALERT_BACKLOG_SQL = """
WITH w AS (
  SELECT a.rule_id, a.priority, a.alert_date,
         CASE WHEN date_diff('day', a.alert_date, DATE '2026-08-01') >= 0
              THEN date_diff('day', a.alert_date, DATE '2026-08-01') END AS age
  FROM alerts a
  WHERE NOT EXISTS (SELECT 1 FROM investigations i WHERE i.alert_id = a.alert_id)
)
SELECT rule_id, count(*) AS backlog_alerts,
       count(*) FILTER (WHERE lower(priority) = 'high') AS high_priority_alerts,
       count(*) FILTER (WHERE age IS NULL) AS undated_alerts,
       min(alert_date) FILTER (WHERE age IS NOT NULL) AS oldest_alert_date,
       CASE WHEN count(age) = 0 THEN NULL ELSE
         CAST((2 * CAST(sum(age) AS HUGEINT) * 100 + count(age)) // (2 * count(age)) AS DOUBLE) / 100 END
         AS average_age_days,
       max(age) AS maximum_age_days,
       count(*) FILTER (WHERE age <= 7) AS age_0_7,
       count(*) FILTER (WHERE age > 7 AND age <= 30) AS age_8_30,
       count(*) FILTER (WHERE age > 30 AND age <= 90) AS age_31_90,
       count(*) FILTER (WHERE age > 90) AS age_over_90
FROM w GROUP BY rule_id
"""
