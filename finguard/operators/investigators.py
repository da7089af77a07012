"""Investigator workload, service levels, dispositions and conversion.

Investigations without an investigator form a NULL group, except in the roster
summary, which lists staff. Employee names are joined after aggregation, so the
roster only ever meets one row per investigator.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finguard.functions.exact import exact_mean, pct, ratio_at_least

# Departments whose staff carry financial-crime investigations.
FINANCIAL_CRIME_DEPARTMENTS = ["Financial Crime Operations", "Financial Crime Analytics"]
# Age buckets in whole days: within SLA <= 5, approaching 6-10, breach 11-15, critical > 15.
SLA_WITHIN_DAYS = 5
SLA_APPROACHING_DAYS = 10
SLA_BREACH_DAYS = 15
# Case age bands in days (upper bounds, inclusive): a suspicious activity report is due
# within 30 days of opening a case and 60 at most; older cases are overdue.
CASE_AGE_BANDS = [30, 60, 90]
# Alert backlog age bands in days (upper bounds, inclusive): reviewed within a week,
# within a month, within a quarter, or older.
ALERT_AGE_BANDS = [7, 30, 90]


def investigator_workload(inv: DataFrame, cases: DataFrame, sars: DataFrame) -> DataFrame:
    """Per investigator along the lineage path investigation -> case -> report.

    ``investigations_completed`` counts joined rows, so open investigations and
    investigations with several cases or reports count more than once.
    """
    joined = (
        inv.select("investigation_id", "investigator_id")
        .join(cases.select("investigation_id", "case_id"), "investigation_id", "left")
        .join(sars.select("case_id", "sar_id"), "case_id", "left")
    )
    per = joined.groupBy("investigator_id").agg(
        F.count(F.lit(1)).alias("investigations_completed"),
        F.countDistinct("case_id").alias("cases_created"),
        F.countDistinct("sar_id").alias("sars_filed"),
    )
    return per.select(
        "investigator_id", "investigations_completed", "cases_created", "sars_filed",
        pct("cases_created", "investigations_completed").alias("case_conversion_rate"),
        pct("sars_filed", "investigations_completed").alias("sar_conversion_rate"),
    )


def investigator_workload_summary(
    employees: DataFrame, inv: DataFrame, departments: list[str] | None = None
) -> DataFrame:
    """Every financial-crime staff member, idle ones included, with their workload."""
    roster = employees.where(F.col("department").isin(departments or FINANCIAL_CRIME_DEPARTMENTS)).select(
        "employee_id", "employee_name", "role_name", "department"
    )
    per = (
        inv.where(F.col("investigator_id").isNotNull())
        .groupBy(F.col("investigator_id").alias("employee_id"))
        .agg(
            F.count(F.lit(1)).alias("assigned_investigations"),
            F.count("investigation_end").alias("completed_investigations"),
        )
    )
    joined = roster.join(per, "employee_id", "left").select(
        "employee_id", "employee_name", "role_name", "department",
        F.coalesce(F.col("assigned_investigations"), F.lit(0)).cast("long").alias("assigned_investigations"),
        F.coalesce(F.col("completed_investigations"), F.lit(0)).cast("long").alias("completed_investigations"),
    )
    everyone = F.sum("assigned_investigations").over(Window.partitionBy())  # roster-sized
    return joined.select(
        "*",
        (F.col("assigned_investigations") - F.col("completed_investigations")).alias("open_investigations"),
        pct("completed_investigations", "assigned_investigations").alias("completion_rate"),
        pct(F.col("assigned_investigations"), everyone).alias("workload_share_pct"),
    ).select(
        "employee_id", "employee_name", "role_name", "department", "assigned_investigations",
        "completed_investigations", "open_investigations", "completion_rate", "workload_share_pct",
    )


def investigation_age_days(start: Column, end: Column, as_of: datetime.datetime) -> Column:
    """Whole 24-hour days from start to end (or to ``as_of`` while open); NULL without start."""
    stop = F.coalesce(end, F.lit(as_of).cast("timestamp_ntz"))
    micros = F.timestamp_diff("MICROSECOND", start, stop)
    return F.when(start.isNotNull(), (micros / F.lit(86_400_000_000)).cast("long"))


def investigation_sla(inv: DataFrame, as_of: datetime.datetime | str = "2026-08-01 00:00:00") -> DataFrame:
    """Investigation age against the service-level targets, per investigator."""
    if isinstance(as_of, str):
        as_of = datetime.datetime.fromisoformat(as_of)
    aged = inv.withColumn(
        "_age", investigation_age_days(F.col("investigation_start"), F.col("investigation_end"), as_of)
    )
    age = F.col("_age")
    per = aged.groupBy("investigator_id").agg(
        F.count(F.lit(1)).alias("total_investigations"),
        exact_mean(age, 2, 0).cast("double").alias("average_investigation_days"),
        F.min(age).alias("minimum_investigation_days"),
        F.max(age).alias("maximum_investigation_days"),
        F.count_if(age <= SLA_WITHIN_DAYS).alias("within_sla"),
        F.count_if((age > SLA_WITHIN_DAYS) & (age <= SLA_APPROACHING_DAYS)).alias("approaching_sla"),
        F.count_if((age > SLA_APPROACHING_DAYS) & (age <= SLA_BREACH_DAYS)).alias("sla_breaches"),
        F.count_if(age > SLA_BREACH_DAYS).alias("critical_breaches"),
    )
    return per.withColumn("sla_compliance_rate", pct("within_sla", "total_investigations"))


def _names(employees: DataFrame) -> DataFrame:
    return employees.select(F.col("employee_id").alias("investigator_id"), "employee_name")


def investigator_dispositions(inv: DataFrame, employees: DataFrame) -> DataFrame:
    """How each investigator disposes of alerts."""
    d = F.col("disposition")
    per = inv.groupBy("investigator_id").agg(
        F.count(F.lit(1)).alias("total_investigations"),
        F.count_if(d == "False Positive").alias("false_positives"),
        F.count_if(d == "Closed - No Issue").alias("closed_no_issue"),
        F.count_if(d == "Monitoring Required").alias("monitoring_required"),
        F.count_if(d == "Escalated").alias("escalated"),
    )
    return per.join(_names(employees), "investigator_id", "left").select(
        "investigator_id", "employee_name", "total_investigations", "false_positives", "closed_no_issue",
        "monitoring_required", "escalated",
        pct("false_positives", "total_investigations").alias("false_positive_rate"),
        pct("escalated", "total_investigations").alias("escalation_rate"),
        pct(F.col("escalated") + F.col("monitoring_required"), F.col("total_investigations")).alias(
            "further_review_rate"
        ),
    )


def investigator_conversion(inv: DataFrame, cases: DataFrame, sars: DataFrame, employees: DataFrame) -> DataFrame:
    """How often each investigator's investigations lead to cases and reports."""
    joined = (
        inv.select("investigation_id", "investigator_id")
        .join(cases.select("investigation_id", "case_id"), "investigation_id", "left")
        .join(sars.select("case_id", "sar_id"), "case_id", "left")
    )
    per = joined.groupBy("investigator_id").agg(
        F.countDistinct("investigation_id").alias("investigations"),
        F.countDistinct("case_id").alias("cases_created"),
        F.countDistinct("sar_id").alias("sars_filed"),
    )
    high = ratio_at_least("sars_filed", "investigations", 20, 100)
    moderate = ratio_at_least("sars_filed", "investigations", 10, 100)
    category = (
        F.when(high, "High Conversion").when(moderate, "Moderate Conversion").otherwise("Low Conversion")
    )
    return per.join(_names(employees), "investigator_id", "left").select(
        "investigator_id", "employee_name", "investigations", "cases_created", "sars_filed",
        pct("cases_created", "investigations").alias("investigation_to_case_rate"),
        pct("sars_filed", "investigations").alias("investigation_to_sar_rate"),
        pct("sars_filed", "cases_created").alias("case_to_sar_rate"),
        category.alias("conversion_category"),
    )


def age_band_counts(age: Column, bands: list[int]) -> list[Column]:
    """Counts per age band: ``age_0_b1``, ``age_<b1+1>_b2``, ..., ``age_over_<last>``."""
    counts, lo = [], 0
    for hi in bands:
        counts.append(F.count_if((age >= lo) & (age <= hi)).alias(f"age_{lo}_{hi}"))
        lo = hi + 1
    counts.append(F.count_if(age > bands[-1]).alias(f"age_over_{bands[-1]}"))
    return counts


def case_age_days(cases: DataFrame, as_of: datetime.date) -> Column:
    """Whole days from open to close, or to ``as_of`` while a case is still open.

    NULL (undated) when the open date is missing, when a closed case has no close date,
    or when the age would be negative.
    """
    status = F.coalesce(F.col("case_status"), F.lit("Open"))
    end = F.coalesce(F.col("case_close_date"), F.when(status != "Closed", F.lit(as_of)))
    age = F.datediff(end, F.col("case_open_date"))
    return F.when(age >= 0, age)


def case_aging(cases: DataFrame, as_of: datetime.date | str = "2026-08-01", bands: list[int] | None = None) -> DataFrame:
    """Case age against filing deadlines, per risk rating.

    Counts cases per age band (``age_0_30``, ``age_31_60``, ``age_61_90``, ``age_over_90``
    with the default bands), open cases and open cases past the first band, the exact
    mean and the maximum age, and the share of dated cases within the first band.
    A case is open when it has no close date and is not marked Closed.
    """
    if isinstance(as_of, str):
        as_of = datetime.date.fromisoformat(as_of)
    bands = sorted(bands or CASE_AGE_BANDS)
    age = F.col("_age")
    is_open = F.col("case_close_date").isNull() & (F.coalesce(F.col("case_status"), F.lit("Open")) != "Closed")
    aged = cases.select("risk_rating", is_open.alias("_open"), case_age_days(cases, as_of).alias("_age"))
    counts = age_band_counts(age, bands)
    first = f"age_0_{bands[0]}"
    per = aged.groupBy("risk_rating").agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_if(F.col("_open")).alias("open_cases"),
        F.count_if(age.isNull()).alias("undated_cases"),
        exact_mean(age, 2, 0).cast("double").alias("average_age_days"),
        F.max(age).alias("maximum_age_days"),
        *counts,
        F.count_if(F.col("_open") & (age > bands[0])).alias(f"open_past_{bands[0]}_days"),
    )
    return per.withColumn(
        f"within_{bands[0]}_days_rate", pct(first, F.col("total_cases") - F.col("undated_cases"))
    )


def alert_backlog(
    alerts: DataFrame, inv: DataFrame, as_of: datetime.date | str = "2026-08-01", bands: list[int] | None = None
) -> DataFrame:
    """Alerts still waiting for an investigation, per rule, by age.

    An alert is waiting when no investigation names it. Age is whole days from the
    alert date to ``as_of``; alerts without a date or dated after ``as_of`` are counted
    as undated. Reports the backlog, its High-priority part, the oldest alert date, the
    exact mean and maximum age, and counts per age band (``age_0_7``, ``age_8_30``,
    ``age_31_90``, ``age_over_90`` with the default bands).
    """
    if isinstance(as_of, str):
        as_of = datetime.date.fromisoformat(as_of)
    bands = sorted(bands or ALERT_AGE_BANDS)
    reviewed = inv.where(F.col("alert_id").isNotNull()).select("alert_id")
    waiting = alerts.join(reviewed, "alert_id", "left_anti")
    raw = F.datediff(F.lit(as_of), F.col("alert_date"))
    aged = waiting.select("rule_id", "priority", "alert_date", F.when(raw >= 0, raw).alias("_age"))
    age = F.col("_age")
    return aged.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("backlog_alerts"),
        F.count_if(F.lower(F.col("priority")) == "high").alias("high_priority_alerts"),
        F.count_if(age.isNull()).alias("undated_alerts"),
        F.min(F.when(age.isNotNull(), F.col("alert_date"))).alias("oldest_alert_date"),
        exact_mean(age, 2, 0).cast("double").alias("average_age_days"),
        F.max(age).alias("maximum_age_days"),
        *age_band_counts(age, bands),
    )
