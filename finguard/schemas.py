"""Explicit schemas of the input tables and of the tables the workflow writes.

Money is decimal(18,2), scores decimal(8,2); timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()
I = T.IntegerType()
L = T.LongType()
MONEY = T.DecimalType(18, 2)
SCORE = T.DecimalType(8, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BANK_TRANSACTIONS = _struct(
    ("transaction_id", S), ("account_id", S), ("customer_id", S), ("card_id", S),
    ("merchant_id", S), ("beneficiary_id", S), ("device_id", S),
    ("transaction_timestamp", TS), ("transaction_type", S), ("channel", S),
    ("amount", MONEY), ("currency", S), ("origin_country", S), ("destination_country", S),
    ("transaction_status", S), ("suspicious_flag", B), ("scenario_type", S), ("created_at", TS),
)

ACCOUNTS = _struct(
    ("account_id", S), ("customer_id", S), ("account_type", S), ("open_date", D),
    ("status", S), ("branch_state", S), ("current_balance", MONEY),
)

CUSTOMERS = _struct(
    ("customer_id", S), ("customer_since", D), ("date_of_birth", D), ("state", S),
    ("occupation", S), ("income_band", S), ("kyc_risk_rating", S),
    ("politically_exposed_person_flag", B), ("customer_segment", S),
)

MERCHANTS = _struct(
    ("merchant_id", S), ("merchant_name", S), ("merchant_category", S),
    ("merchant_country", S), ("merchant_risk_rating", S),
)

EMPLOYEES = _struct(
    ("employee_id", S), ("employee_name", S), ("role_name", S), ("department", S),
    ("branch_id", S), ("active_flag", B), ("office_location", S), ("years_experience", I),
    ("hire_date", D), ("manager_id", S), ("employment_status", S), ("workload_capacity", I),
)

LOANS = _struct(
    ("loan_id", S), ("customer_id", S), ("loan_type", S), ("origination_date", D),
    ("original_balance", MONEY), ("outstanding_balance", MONEY),
    ("interest_rate", T.DecimalType(8, 4)), ("term_months", I),
    ("credit_score_at_origination", I), ("loan_status", S),
)

IP_ADDRESSES = _struct(
    ("ip_id", L), ("ip_address", S), ("ip_country", S), ("ip_city", S), ("risk_rating", S),
)

ALERT_RULES = _struct(
    ("rule_id", S), ("rule_name", S), ("rule_description", S), ("rule_version", S), ("threshold_value", MONEY),
    ("severity", S), ("effective_date", D), ("expiry_date", D), ("status", S), ("owner_team", S),
)

DECISIONS = _struct(
    ("decision_id", S), ("record_id", S), ("decision", S), ("decided_by", S), ("decided_at", TS), ("remark", S),
)

ALERTS = _struct(
    ("alert_id", S), ("transaction_id", S), ("customer_id", S), ("account_id", S),
    ("rule_id", S), ("alert_date", D), ("alert_score", SCORE), ("priority", S),
    ("alert_status", S),
)

INVESTIGATIONS = _struct(
    ("investigation_id", S), ("alert_id", S), ("investigator_id", S),
    ("investigation_start", TS), ("investigation_end", TS), ("disposition", S), ("notes", S),
)

CASES = _struct(
    ("case_id", S), ("customer_id", S), ("case_open_date", D), ("case_close_date", D),
    ("case_status", S), ("case_type", S), ("risk_rating", S), ("investigation_id", S),
)

CASE_ALERTS = _struct(("case_id", S), ("alert_id", S))

SAR_REPORTS = _struct(
    ("sar_id", S), ("case_id", S), ("customer_id", S), ("filing_date", D),
    ("sar_status", S), ("narrative", S),
)

INVESTIGATOR_ACTIONS = _struct(
    ("action_id", L), ("investigation_id", S), ("alert_id", S), ("investigator_id", S),
    ("action_type", S), ("action_timestamp", TS), ("action_outcome", S), ("action_notes", S),
)

CASE_NOTES = _struct(
    ("note_id", L), ("case_id", S), ("investigation_id", S), ("author_employee_id", S),
    ("note_timestamp", TS), ("note_type", S), ("note_text", S),
)

AUDIT_EVENT = _struct(
    ("event_type", S), ("entity_type", S), ("source_record_id", S),
    ("related_customer_id", S), ("related_alert_id", S), ("related_investigation_id", S),
    ("related_case_id", S), ("related_sar_id", S), ("performed_by", S),
    ("event_timestamp", TS), ("old_value", S), ("new_value", S),
)

AUDIT_LOGS = T.StructType(
    [T.StructField("audit_id", L, True)]
    + list(AUDIT_EVENT.fields)
    + [T.StructField("event_description", S, True)]
)

TABLES: dict[str, T.StructType] = {
    "bank_transactions": BANK_TRANSACTIONS,
    "accounts": ACCOUNTS,
    "customers": CUSTOMERS,
    "merchants": MERCHANTS,
    "employees": EMPLOYEES,
    "loans": LOANS,
    "ip_addresses": IP_ADDRESSES,
    "alert_rules": ALERT_RULES,
    "decisions": DECISIONS,
    "alerts": ALERTS,
    "investigations": INVESTIGATIONS,
    "cases": CASES,
    "case_alerts": CASE_ALERTS,
    "sar_reports": SAR_REPORTS,
    "investigator_actions": INVESTIGATOR_ACTIONS,
    "case_notes": CASE_NOTES,
    "audit_logs": AUDIT_LOGS,
}

# Columns every alert row carries, in order.
ALERT_COLUMNS = [f.name for f in ALERTS.fields]
AUDIT_EVENT_COLUMNS = [f.name for f in AUDIT_EVENT.fields]
