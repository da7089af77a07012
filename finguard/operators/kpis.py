"""Monitoring KPIs over transactions, alerts, investigations, cases and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finguard.functions.exact import exact_mean
from finguard.operators.catalog import rule_catalog


def kpi_transaction_summary(txn: DataFrame) -> DataFrame:
    """Headline count, value and mean value of the deduped transactions."""
    return txn.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast("decimal(28,2)").alias("total_transaction_amount"),
        exact_mean("amount", 6, 2, "decimal(22,6)").alias("average_transaction_amount"),
    )


def kpi_by_type(txn: DataFrame) -> DataFrame:
    """Count, value and mean per transaction type (NULL type is a group)."""
    return txn.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        exact_mean("amount", 6, 2, "decimal(22,6)").alias("average_amount"),
    )


def kpi_alerts_by_rule(alerts: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Alert count and unrounded mean score per catalogued rule that has alerts.

    Alerts of rules outside the catalog (or with no rule) are left out. Alerts are
    aggregated by rule first, so only eight small rows meet the catalog.
    """
    rules = rules if rules is not None else rule_catalog(alerts.sparkSession)
    per_rule = alerts.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        exact_mean("alert_score", 6, 2, "decimal(14,6)").alias("average_alert_score"),
    )
    return per_rule.join(F.broadcast(rules.select("rule_id", "rule_name")), "rule_id").select(
        "rule_name", "alert_count", "average_alert_score"
    )


def kpi_dispositions(inv: DataFrame) -> DataFrame:
    """Investigations per disposition; open ones form the NULL group."""
    return inv.groupBy("disposition").agg(F.count(F.lit(1)).alias("investigations"))


def kpi_case_status(cases: DataFrame) -> DataFrame:
    return cases.groupBy("case_status").agg(F.count(F.lit(1)).alias("total_cases"))


def kpi_sar_status(sars: DataFrame) -> DataFrame:
    return sars.groupBy("sar_status").agg(F.count(F.lit(1)).alias("total_reports"))


def kpi_merchant_risk(merchants: DataFrame) -> DataFrame:
    """Merchants per category and risk rating, all ratings included."""
    return merchants.groupBy("merchant_category", "merchant_risk_rating").agg(
        F.count(F.lit(1)).alias("merchant_count")
    )


def kpi_top_customers(txn: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest transaction value.

    Ordered by total descending with NULL totals first, then customer id with NULL
    first; Spark runs this as a per-partition top-n before one small merge.
    """
    per_customer = txn.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )
    return per_customer.orderBy(
        F.col("total_amount").desc_nulls_first(), F.col("customer_id").asc_nulls_first()
    ).limit(n)


def kpi_monthly_trend(txn: DataFrame) -> DataFrame:
    """Transactions and value per calendar month (a timestamp at the 1st, 00:00)."""
    month = F.trunc(F.to_date("transaction_timestamp"), "MM").cast("timestamp_ntz")
    return txn.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(28,2)").alias("transaction_amount"),
    )


def kpi_funnel(alerts: DataFrame, inv: DataFrame, cases: DataFrame, sars: DataFrame) -> DataFrame:
    """One row of independent row counts along the funnel."""
    counts = [
        alerts.agg(F.count(F.lit(1)).alias("alerts")),
        inv.agg(F.count(F.lit(1)).alias("investigations")),
        cases.agg(F.count(F.lit(1)).alias("cases")),
        sars.agg(F.count(F.lit(1)).alias("sar_reports")),
    ]
    keyed = [c.withColumn("_one", F.lit(1)) for c in counts]
    out = keyed[0]
    for k in keyed[1:]:
        out = out.join(k, "_one")  # four one-row aggregates
    return out.drop("_one")
