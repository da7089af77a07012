"""Reconciliation counts printed after each workflow step, as small reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finguard.functions.exact import pct, safe_ratio


def capacity_utilization(inv: DataFrame, employees: DataFrame) -> DataFrame:
    """Assigned investigations against capacity, per investigator on the roster."""
    per = inv.where(F.col("investigator_id").isNotNull()).groupBy("investigator_id").agg(
        F.count(F.lit(1)).alias("assigned_investigations")
    )
    staff = employees.select(
        F.col("employee_id").alias("investigator_id"), "employee_name", "role_name", "workload_capacity"
    )
    return per.join(staff, "investigator_id", "inner").select(
        "investigator_id", "employee_name", "role_name", "workload_capacity", "assigned_investigations",
        pct("assigned_investigations", "workload_capacity").alias("capacity_utilization_pct"),
    )


def unassigned_count(inv: DataFrame) -> DataFrame:
    return inv.agg(F.count_if(F.col("investigator_id").isNull()).alias("unassigned_investigations"))


def case_linkage(cases: DataFrame) -> DataFrame:
    return cases.agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count("investigation_id").alias("cases_with_investigation"),
        F.count_if(F.col("investigation_id").isNull()).alias("legacy_cases_without_investigation"),
    )


def case_distribution(cases: DataFrame) -> DataFrame:
    return cases.groupBy("case_status", "risk_rating").agg(F.count(F.lit(1)).alias("case_count"))


def sar_coverage(sars: DataFrame) -> DataFrame:
    return sars.agg(
        F.count(F.lit(1)).alias("total_sars"),
        F.countDistinct("case_id").alias("cases_with_sars"),
        F.countDistinct("customer_id").alias("customers_with_sars"),
    )


def sar_by_status(sars: DataFrame) -> DataFrame:
    return sars.groupBy("sar_status").agg(F.count(F.lit(1)).alias("sar_count"))


def sar_by_risk(sars: DataFrame, cases: DataFrame) -> DataFrame:
    """Reports per risk rating of their case; reports without a case are left out."""
    return (
        sars.select("case_id")
        .join(cases.select("case_id", "risk_rating"), "case_id", "inner")
        .groupBy("risk_rating")
        .agg(F.count(F.lit(1)).alias("sar_count"))
    )


def action_coverage(actions: DataFrame) -> DataFrame:
    per = actions.agg(
        F.count(F.lit(1)).alias("total_actions"),
        F.countDistinct("investigation_id").alias("investigations_with_actions"),
    )
    return per.withColumn(
        "avg_actions_per_investigation", safe_ratio("total_actions", "investigations_with_actions")
    )


def action_types(actions: DataFrame) -> DataFrame:
    return actions.groupBy("action_type").agg(F.count(F.lit(1)).alias("action_count"))


def note_coverage(notes: DataFrame) -> DataFrame:
    per = notes.agg(
        F.count(F.lit(1)).alias("total_notes"),
        F.countDistinct("case_id").alias("cases_with_notes"),
    )
    return per.withColumn("average_notes_per_case", safe_ratio("total_notes", "cases_with_notes"))


def note_types(notes: DataFrame) -> DataFrame:
    return notes.groupBy("note_type").agg(F.count(F.lit(1)).alias("note_count"))


def audit_coverage(audit: DataFrame) -> DataFrame:
    return audit.agg(
        F.count(F.lit(1)).alias("total_audit_events"),
        F.countDistinct("related_customer_id").alias("customers_covered"),
        F.countDistinct("related_investigation_id").alias("investigations_covered"),
        F.countDistinct("related_case_id").alias("cases_covered"),
    )


def audit_event_types(audit: DataFrame) -> DataFrame:
    return audit.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def staff_headcount(employees: DataFrame) -> DataFrame:
    """Headcount per (department, role); staff missing either are left out."""
    return (
        employees.where(F.col("department").isNotNull() & F.col("role_name").isNotNull())
        .groupBy("department", "role_name")
        .agg(F.count(F.lit(1)).alias("employee_count"))
    )
