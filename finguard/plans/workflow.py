"""Case workflow jobs: from alerts to investigations, cases, links, reports and timelines.

Steps that maintain a table keep it at ``target`` (or a fresh shared folder), seeded
from the given history on the first run, and append only the new rows, so the table
being read is never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finguard.operators import decisions as rulings
from finguard.operators import dossiers, reconcile, workflow
from finguard.plans.common import DEDUPED_FEED_SQL, extended_table, load, maintained_table, write_and_read
from finguard.schemas import CASE_NOTES, INVESTIGATOR_ACTIONS
from finguard.session import materialize, scratch_path
from finguard.sources.tables import append_rows, update_from


def _copy(df: DataFrame, name: str, target: str | None) -> tuple[str, DataFrame]:
    """The maintained table ``name`` at ``target``, seeded from ``df`` on the first run."""
    path = target or scratch_path(df.sparkSession, name)
    return path, maintained_table(df.sparkSession, path, df)


def _append(stored_path: str, new: DataFrame) -> DataFrame:
    """Append the new rows to the stored table and return them.

    The id numbering has already stored the new rows, so their plan reads those files,
    not the table being appended to.
    """
    append_rows(new, stored_path)
    return new


def open_investigations(
    spark: SparkSession, folder: str, target: str | None = None, reviews: DataFrame | None = None
) -> DataFrame:
    """Open an investigation for every alert without one, append them and return them.

    ``reviews`` (alert_id, investigation_start, investigation_end, disposition) holds
    reviews already made; other investigations have neither dates nor an outcome yet.
    """
    alerts = load(spark, folder, "alerts")
    path, stored = _copy(load(spark, folder, "investigations"), "investigations", target)
    new = workflow.open_investigations(alerts, stored, reviews)
    return _append(path, new)


def capacity_targets(spark: SparkSession, folder: str) -> DataFrame:
    return workflow.capacity_targets(load(spark, folder, "employees"), load(spark, folder, "investigations"))


def assign_investigations(spark: SparkSession, folder: str, seed: int = 42, target: str | None = None) -> DataFrame:
    """Assign every investigation and write the updated snapshot, then check it.

    Raises when capacity is insufficient or any investigation is left unassigned.
    """
    inv = load(spark, folder, "investigations")
    targets = workflow.capacity_targets(load(spark, folder, "employees"), inv)
    assigned = write_and_read(workflow.assign_investigations(inv, targets, seed), "investigations_assigned", target)
    check = assigned.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("investigator_id").isNull()).alias("unassigned")
    ).first()
    if check["unassigned"]:
        raise RuntimeError(f"{check['unassigned']} investigations were left unassigned")
    if check["rows"] != inv.count():
        raise RuntimeError("the assigned snapshot does not hold every investigation exactly once")
    return assigned


def case_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return workflow.case_candidates(
        load(spark, folder, "investigations"), load(spark, folder, "alerts"), load(spark, folder, "cases")
    )


def case_risk_rating(spark: SparkSession, folder: str) -> DataFrame:
    return workflow.case_risk_rating(case_candidates(spark, folder)).select(
        "investigation_id", "risk_points", "risk_rating"
    )


def open_cases(
    spark: SparkSession, folder: str, target: str | None = None, decisions: DataFrame | None = None
) -> DataFrame:
    """Open cases for rated candidates, append them and return them.

    ``decisions`` (investigation_id, case_status, case_open_date, case_close_date) holds
    decisions already made; other cases are Open.
    """
    inv = load(spark, folder, "investigations")
    alerts = load(spark, folder, "alerts")
    path, stored = _copy(load(spark, folder, "cases"), "cases", target)
    rated = workflow.case_risk_rating(workflow.case_candidates(inv, alerts, stored))
    new = workflow.open_cases(rated, stored, decisions)
    return _append(path, new)


def link_case_alerts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the merged case-alert bridge."""
    bridge = workflow.link_case_alerts(
        load(spark, folder, "cases"), load(spark, folder, "alerts"), load(spark, folder, "case_alerts")
    )
    return write_and_read(bridge, "case_alerts", target)


def _sar_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return workflow.sar_candidates(
        load(spark, folder, "cases"), load(spark, folder, "sar_reports"),
        load(spark, folder, "investigations"), load(spark, folder, "alerts"),
    )


def sar_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return _sar_candidates(spark, folder)


def sar_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return workflow.sar_propensity(_sar_candidates(spark, folder)).select("case_id", "sar_propensity")


def sar_sample(spark: SparkSession, folder: str) -> DataFrame:
    return workflow.sar_sample(workflow.sar_propensity(_sar_candidates(spark, folder)))


def draft_sars(spark: SparkSession, folder: str, filings: DataFrame | None = None) -> DataFrame:
    """Draft a report for each selected case; ``filings`` (case_id, filing_date, sar_status)
    holds filings already decided, other drafts are Under Review."""
    selected = workflow.sar_sample(workflow.sar_propensity(_sar_candidates(spark, folder)))
    return workflow.draft_sars(selected, load(spark, folder, "sar_reports"), filings)


def apply_decisions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Record staff decisions: write the updated investigations, cases and reports.

    The folder ``target`` then also holds ``decisions_set_aside``, the decisions that can't be
    used, each with its reason. Returns every record's outcome and the decision behind it.
    """
    base = target or scratch_path(spark, "decided")
    inv, cases, sars = (load(spark, folder, name) for name in ("investigations", "cases", "sar_reports"))
    checked = materialize(rulings.check_decisions(load(spark, folder, "decisions"), inv, cases, sars))
    write_and_read(
        checked.where("reason IS NOT NULL").drop("record_type"), "decisions_set_aside",
        f"{base}/decisions_set_aside.parquet",
    )
    standing = rulings.latest_decisions(checked)
    updated = {
        "investigations": rulings.decided_investigations(inv, standing),
        "cases": rulings.decided_cases(cases, standing),
        "sar_reports": rulings.decided_reports(sars, standing),
    }
    return rulings.outcomes(*[write_and_read(df, name, f"{base}/{name}.parquet") for name, df in updated.items()])


def unnumbered_actions(spark: SparkSession, folder: str) -> DataFrame:
    return workflow.playbook_actions(load(spark, folder, "investigations"), load(spark, folder, "alerts"))


def investigation_handover(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Hand open investigations without a working holder over, write the updated table to
    ``target``, and return what changed hands."""
    inv = load(spark, folder, "investigations")
    handed = workflow.hand_over(inv, load(spark, folder, "employees"))
    write_and_read(update_from(inv, handed, ["investigation_id"], ["investigator_id"]), "investigations", target)
    return handed


def case_dossiers(spark: SparkSession, folder: str) -> DataFrame:
    names = ("cases", "investigations", "case_alerts", "alerts", "bank_transactions", "sar_reports")
    return dossiers.case_dossiers(*(load(spark, folder, name) for name in names))


def action_timeline(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add playbook actions for investigations without any to the action table at ``target``.

    Recorded actions and their ids stay as they are.
    """
    inv, alerts = load(spark, folder, "investigations"), load(spark, folder, "alerts")
    return extended_table(
        spark, "investigator_actions", INVESTIGATOR_ACTIONS, target,
        lambda recorded: workflow.action_timeline(inv, alerts, recorded),
    )


def action_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.action_coverage(unnumbered_actions(spark, folder))


def action_types(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.action_types(unnumbered_actions(spark, folder))


def unnumbered_notes(spark: SparkSession, folder: str) -> DataFrame:
    return workflow.review_notes(
        load(spark, folder, "cases"), load(spark, folder, "investigations"), load(spark, folder, "alerts")
    )


def case_note_timeline(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add the standard notes of cases without any to the note table at ``target``.

    Recorded notes and their ids stay as they are.
    """
    cases, inv, alerts = (load(spark, folder, name) for name in ("cases", "investigations", "alerts"))
    return extended_table(
        spark, "case_notes", CASE_NOTES, target,
        lambda recorded: workflow.case_note_timeline(cases, inv, alerts, recorded),
    )


def note_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.note_coverage(unnumbered_notes(spark, folder))


def note_types(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.note_types(unnumbered_notes(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs return.

APPLY_DECISIONS_SQL = """
WITH r AS (
  SELECT 'Investigation' AS record_type, investigation_id AS record_id, disposition AS outcome,
         CAST(investigation_end AS DATE) AS day FROM investigations
  UNION ALL SELECT 'Case', case_id, case_status, case_close_date FROM cases
  UNION ALL SELECT 'Report', sar_id, sar_status, filing_date FROM sar_reports
),
o(record_type, decision) AS (VALUES
  ('Investigation', 'False Positive'), ('Investigation', 'Escalated'), ('Investigation', 'Monitoring Required'),
  ('Investigation', 'Closed - No Issue'), ('Case', 'Open'), ('Case', 'Closed'), ('Report', 'Filed'),
  ('Report', 'Under Review')),
w AS (
  SELECT k.record_type, d.* FROM decisions d
  JOIN (SELECT DISTINCT record_type, record_id FROM r) k USING (record_id)
  JOIN o ON o.record_type = k.record_type AND o.decision = d.decision
  WHERE d.decided_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k.record_type, d.record_id
                             ORDER BY d.decided_at DESC, d.decision_id DESC NULLS LAST) = 1
)
SELECT r.record_type, r.record_id, w.decision_id, coalesce(w.decision, r.outcome) AS outcome,
       CASE WHEN w.record_id IS NULL OR w.decision = 'Under Review' THEN r.day
            WHEN w.decision = 'Open' THEN NULL ELSE CAST(w.decided_at AS DATE) END AS outcome_date
FROM r LEFT JOIN w ON r.record_type = w.record_type AND r.record_id = w.record_id
"""

CAPACITY_TARGETS_SQL = """
WITH r AS (
  SELECT employee_id, coalesce(workload_capacity, 0) AS workload_capacity FROM employees
  WHERE role_name IN ('Investigator I', 'Senior Investigator', 'Lead Investigator')
    AND (employment_status IS NULL OR employment_status = 'Active')
),
k AS (SELECT (SELECT count(*) FROM investigations) AS n, (SELECT sum(workload_capacity) FROM r) AS total),
b AS (
  SELECT r.employee_id, r.workload_capacity, (k.n * r.workload_capacity) // k.total AS fl,
         (k.n * r.workload_capacity) % k.total AS rem, k.n
  FROM r, k
),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, employee_id) AS rn, sum(fl) OVER () AS s FROM b)
SELECT employee_id, workload_capacity, CAST(fl + CASE WHEN rn <= n - s THEN 1 ELSE 0 END AS BIGINT)
       AS target_investigations
FROM o
"""

_CANDIDATES_CTE = """
cand AS (
  SELECT i.investigation_id, i.alert_id, i.disposition, i.investigation_start, i.investigator_id,
         a.customer_id, a.rule_id, a.alert_score, a.priority
  FROM investigations i JOIN alerts a ON i.alert_id = a.alert_id
  WHERE i.disposition IN ('Escalated', 'Monitoring Required')
    AND i.investigation_id NOT IN (SELECT investigation_id FROM cases WHERE investigation_id IS NOT NULL)
)"""

CASE_CANDIDATES_SQL = f"WITH {_CANDIDATES_CTE} SELECT * FROM cand"

CASE_RISK_RATING_SQL = f"""WITH {_CANDIDATES_CTE},
p AS (
  SELECT investigation_id,
         CAST((CASE WHEN alert_score >= 90 THEN 3 WHEN alert_score >= 80 THEN 2 WHEN alert_score >= 70 THEN 1 ELSE 0 END)
            + (CASE lower(priority) WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END)
            + (CASE disposition WHEN 'Escalated' THEN 2 WHEN 'Monitoring Required' THEN 1 ELSE 0 END) AS INTEGER)
           AS risk_points
  FROM cand
)
SELECT investigation_id, risk_points,
       CASE WHEN risk_points >= 6 THEN 'Critical' WHEN risk_points >= 4 THEN 'High' ELSE 'Medium' END AS risk_rating
FROM p
"""

LINK_CASE_ALERTS_SQL = """
WITH t AS (
  SELECT customer_id, alert_id FROM alerts
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY alert_date, alert_id) <= 3
)
SELECT case_id, alert_id FROM case_alerts
UNION
SELECT c.case_id, t.alert_id FROM cases c JOIN t ON c.customer_id = t.customer_id
"""

_SAR_CANDIDATES_CTE = """
sc AS (
  SELECT c.case_id, c.customer_id, c.case_open_date, c.case_close_date, c.case_status, c.case_type,
         c.risk_rating, i.disposition, a.rule_id, a.alert_score
  FROM cases c
  LEFT JOIN investigations i ON c.investigation_id = i.investigation_id
  LEFT JOIN alerts a ON i.alert_id = a.alert_id
  WHERE c.case_id NOT IN (SELECT case_id FROM sar_reports)
)"""

SAR_CANDIDATES_SQL = f"WITH {_SAR_CANDIDATES_CTE} SELECT * FROM sc"

SAR_PROPENSITY_SQL = f"""WITH {_SAR_CANDIDATES_CTE}
SELECT case_id, CAST(least(greatest(
         (CASE risk_rating WHEN 'Critical' THEN 82 WHEN 'High' THEN 52 WHEN 'Medium' THEN 12 ELSE 8 END)
       + (CASE disposition WHEN 'Escalated' THEN 8 WHEN 'Monitoring Required' THEN -2 ELSE 0 END)
       + (CASE WHEN alert_score >= 90 THEN 5 WHEN alert_score >= 80 THEN 2 ELSE 0 END), 1), 95)
       * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(4,2)) AS sar_propensity
FROM sc
"""

_PLAYBOOK_SIZE = """
(CASE WHEN a.rule_id IN ('TM001', 'TM002', 'TM003', 'TM004', 'TM005', 'TM006', 'TM007', 'TM008') THEN 5 ELSE 4 END)"""

ACTION_COVERAGE_SQL = f"""
WITH x AS (
  SELECT i.investigation_id, {_PLAYBOOK_SIZE} AS n
  FROM investigations i JOIN alerts a ON i.alert_id = a.alert_id
  WHERE i.investigation_start IS NOT NULL
)
SELECT CAST(sum(n) AS BIGINT) AS total_actions, count(DISTINCT investigation_id) AS investigations_with_actions,
       CASE WHEN count(DISTINCT investigation_id) = 0 THEN NULL ELSE
         CAST((200 * sum(n) + count(DISTINCT investigation_id)) // (2 * count(DISTINCT investigation_id)) AS DOUBLE)
         / 100 END AS avg_actions_per_investigation
FROM x
"""

_NOTES_CTE = """
x AS (
  SELECT c.case_id, a.rule_id, c.risk_rating, c.case_status
  FROM cases c
  LEFT JOIN investigations i ON c.investigation_id = i.investigation_id
  LEFT JOIN alerts a ON i.alert_id = a.alert_id
  WHERE c.case_open_date IS NOT NULL
),
t AS (
  SELECT case_id, unnest(list_filter([
      'OPENED', 'CUSTOMER_REVIEW', 'TRANSACTION_REVIEW', 'RULE_REVIEW',
      CASE WHEN rule_id = 'TM002' THEN 'GEOGRAPHY_REVIEW' END,
      CASE WHEN rule_id = 'TM005' THEN 'DEVICE_REVIEW' END,
      CASE WHEN rule_id = 'TM008' THEN 'MERCHANT_REVIEW' END,
      CASE WHEN risk_rating IN ('High', 'Critical') THEN 'KYC_REVIEW' END,
      CASE WHEN case_status = 'Open' THEN 'ESCALATION' ELSE 'CLOSURE' END], lambda v: v IS NOT NULL)) AS note_type
  FROM x
)"""

NOTE_TYPES_SQL = f"WITH {_NOTES_CTE} SELECT note_type, count(*) AS note_count FROM t GROUP BY 1"

NOTE_COVERAGE_SQL = f"""WITH {_NOTES_CTE}
SELECT count(*) AS total_notes, count(DISTINCT case_id) AS cases_with_notes,
       CASE WHEN count(DISTINCT case_id) = 0 THEN NULL ELSE
         CAST((200 * count(*) + count(DISTINCT case_id)) // (2 * count(DISTINCT case_id)) AS DOUBLE) / 100 END
         AS average_notes_per_case
FROM t
"""

CASE_DOSSIERS_SQL = f"""
WITH f AS (SELECT c.case_id, c.customer_id, c.case_status, c.risk_rating, i.alert_id, i.disposition, i.notes
           FROM cases c LEFT JOIN investigations i ON c.investigation_id = i.investigation_id),
l AS (SELECT case_id, alert_id FROM case_alerts UNION SELECT case_id, alert_id FROM f WHERE alert_id IS NOT NULL),
e AS (SELECT l.case_id, l.alert_id, a.rule_id, a.alert_date, a.transaction_id, t.transaction_timestamp, t.transaction_type, t.amount
      FROM l LEFT JOIN alerts a ON l.alert_id = a.alert_id
      LEFT JOIN ({DEDUPED_FEED_SQL}) t ON a.transaction_id = t.transaction_id),
g AS (SELECT case_id, list({{'alert_id': alert_id, 'rule_id': rule_id, 'alert_date': alert_date, 'transaction_id': transaction_id,
        'transaction_timestamp': transaction_timestamp, 'transaction_type': transaction_type, 'amount': amount}} ORDER BY alert_id) AS alerts
      FROM e GROUP BY case_id),
m AS (SELECT case_id, sum(amount) AS total FROM (SELECT DISTINCT case_id, transaction_id, amount FROM e) GROUP BY case_id),
s AS (SELECT case_id, list(sar_id ORDER BY sar_id) AS sar_ids FROM sar_reports GROUP BY case_id)
SELECT f.case_id, customer_id, case_status, risk_rating, disposition, notes, coalesce(g.alerts, []) AS alerts,
       CAST(coalesce(m.total, 0) AS DECIMAL(28,2)) AS alerted_amount, coalesce(s.sar_ids, []) AS sar_ids
FROM f LEFT JOIN g ON f.case_id = g.case_id LEFT JOIN m ON f.case_id = m.case_id LEFT JOIN s ON f.case_id = s.case_id
"""
