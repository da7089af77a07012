"""Monitoring KPI and customer-risk jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finguard.operators import customers, kpis, peers
from finguard.operators.catalog import RULES
from finguard.plans.common import (
    DEDUPED_FEED_SQL,
    current_transactions,
    load,
    sql_mean,
    sql_pct,
    sql_ratio2,
    write_and_read,
)
from finguard.session import materialize


def kpi_transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_transaction_summary(current_transactions(spark, folder))


def kpi_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_by_type(current_transactions(spark, folder))


def kpi_alerts_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_alerts_by_rule(load(spark, folder, "alerts"))


def kpi_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_dispositions(load(spark, folder, "investigations"))


def kpi_case_status(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_case_status(load(spark, folder, "cases"))


def kpi_sar_status(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_sar_status(load(spark, folder, "sar_reports"))


def kpi_merchant_risk(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_merchant_risk(load(spark, folder, "merchants"))


def kpi_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_top_customers(current_transactions(spark, folder))


def kpi_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_monthly_trend(current_transactions(spark, folder))


def kpi_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_funnel(*(load(spark, folder, n) for n in ("alerts", "investigations", "cases", "sar_reports")))


def customer_features(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the customer feature table, replacing the previous one."""
    features = customers.customer_features(current_transactions(spark, folder))
    return write_and_read(features, "customer_features", target)


def customer_risk_scores(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Score every transacting customer and write the score table, replacing the old one."""
    scores = customers.customer_risk_scores(customers.customer_features(current_transactions(spark, folder)))
    return write_and_read(scores, "customer_risk_scores", target)


def customer_risk_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the dated score table: every customer's risk at the end of each active month."""
    txn = current_transactions(spark, folder).select(
        "customer_id", "transaction_timestamp", "transaction_type", "suspicious_flag", "device_id", "destination_country"
    )
    return write_and_read(customers.customer_risk_history(materialize(txn)), "customer_risk_history", target)


def peer_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return peers.peer_deviation(current_transactions(spark, folder), load(spark, folder, "customers"))


def customer_risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    scores = customers.customer_risk_scores(customers.customer_features(current_transactions(spark, folder)))
    return customers.customer_risk_distribution(
        scores, load(spark, folder, "alerts"), load(spark, folder, "case_alerts"), load(spark, folder, "sar_reports")
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs return.

_T = f"WITH t AS ({DEDUPED_FEED_SQL})"

KPI_TRANSACTION_SUMMARY_SQL = f"""{_T}
SELECT count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_transaction_amount,
       {sql_mean('amount', 6, 'DECIMAL(22,6)')} AS average_transaction_amount
FROM t
"""

KPI_BY_TYPE_SQL = f"""{_T}
SELECT transaction_type, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       {sql_mean('amount', 6, 'DECIMAL(22,6)')} AS average_amount
FROM t GROUP BY transaction_type
"""

_CATALOG_VALUES = ", ".join(f"('{rid}', '{name}')" for rid, name, _, _ in RULES)
RULE_CATALOG_SQL = f"SELECT * FROM (VALUES {_CATALOG_VALUES}) AS c(rule_id, rule_name)"

KPI_ALERTS_BY_RULE_SQL = f"""
SELECT c.rule_name, count(*) AS alert_count,
       {sql_mean('a.alert_score', 6, 'DECIMAL(14,6)')} AS average_alert_score
FROM alerts a JOIN ({RULE_CATALOG_SQL}) c ON a.rule_id = c.rule_id
GROUP BY c.rule_name
"""

KPI_DISPOSITIONS_SQL = "SELECT disposition, count(*) AS investigations FROM investigations GROUP BY 1"
KPI_CASE_STATUS_SQL = "SELECT case_status, count(*) AS total_cases FROM cases GROUP BY 1"
KPI_SAR_STATUS_SQL = "SELECT sar_status, count(*) AS total_reports FROM sar_reports GROUP BY 1"
KPI_MERCHANT_RISK_SQL = (
    "SELECT merchant_category, merchant_risk_rating, count(*) AS merchant_count FROM merchants GROUP BY 1, 2"
)

KPI_TOP_CUSTOMERS_SQL = f"""{_T}
SELECT customer_id, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM t GROUP BY customer_id
ORDER BY total_amount DESC NULLS FIRST, customer_id ASC NULLS FIRST
LIMIT 20
"""

KPI_MONTHLY_TREND_SQL = f"""{_T}
SELECT CAST(date_trunc('month', transaction_timestamp) AS TIMESTAMP) AS month,
       count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(28,2)) AS transaction_amount
FROM t GROUP BY 1
"""

KPI_FUNNEL_SQL = """
SELECT (SELECT count(*) FROM alerts) AS alerts, (SELECT count(*) FROM investigations) AS investigations,
       (SELECT count(*) FROM cases) AS cases, (SELECT count(*) FROM sar_reports) AS sar_reports
"""

CUSTOMER_FEATURES_SQL = f"""{_T}
SELECT customer_id, count(*) AS total_transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_transaction_amount,
       {sql_mean('amount', 6, 'DECIMAL(22,6)')} AS average_transaction_amount,
       max(amount) AS maximum_transaction,
       count(*) FILTER (WHERE transaction_type = 'CASH_DEPOSIT') AS cash_deposit_count,
       count(*) FILTER (WHERE transaction_type = 'WIRE_TRANSFER') AS wire_transfer_count,
       count(*) FILTER (WHERE coalesce(suspicious_flag, FALSE)) AS suspicious_transaction_count,
       count(DISTINCT device_id) AS unique_devices, count(DISTINCT merchant_id) AS unique_merchants,
       count(DISTINCT destination_country) AS countries_transacted,
       min(transaction_timestamp) AS first_transaction, max(transaction_timestamp) AS last_transaction
FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

_SCORES_CTE = f"""{_T},
f AS (
  SELECT customer_id,
         count(*) FILTER (WHERE coalesce(suspicious_flag, FALSE)) AS s,
         count(*) FILTER (WHERE transaction_type = 'WIRE_TRANSFER') AS w,
         count(*) FILTER (WHERE transaction_type = 'CASH_DEPOSIT') AS c,
         count(DISTINCT device_id) AS dv, count(DISTINCT destination_country) AS k
  FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
),
r AS (SELECT *, (100 * s + 15 * w + 12 * c + 20 * dv + 50 * k) AS raw10 FROM f),
sc AS (
  SELECT customer_id, s, w, c, dv, k,
         CAST(CAST(least(raw10, 1000) AS DECIMAL(18,0)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(10,2)) AS score,
         CASE WHEN raw10 >= 800 THEN 'Critical' WHEN raw10 >= 600 THEN 'High'
              WHEN raw10 >= 350 THEN 'Medium' ELSE 'Low' END AS risk_band
  FROM r
)"""

CUSTOMER_RISK_SCORES_SQL = f"""{_SCORES_CTE}
SELECT customer_id, s AS suspicious_transaction_count, w AS wire_transfer_count, c AS cash_deposit_count,
       dv AS unique_devices, k AS countries_transacted, score AS calculated_risk_score, risk_band
FROM sc
"""

CUSTOMER_RISK_DISTRIBUTION_SQL = f"""{_SCORES_CTE},
o AS (
  SELECT a.customer_id, count(DISTINCT a.alert_id) AS na, count(DISTINCT l.case_id) AS nc,
         count(DISTINCT s.sar_id) AS ns
  FROM alerts a LEFT JOIN case_alerts l ON a.alert_id = l.alert_id
  LEFT JOIN sar_reports s ON l.case_id = s.case_id
  GROUP BY a.customer_id
),
b AS (
  SELECT sc.risk_band, count(*) AS customer_count,
         sum(CAST(score * 100 AS BIGINT)) AS score_units,
         coalesce(sum(o.na), 0) AS total_alerts, coalesce(sum(o.nc), 0) AS total_cases,
         coalesce(sum(o.ns), 0) AS total_sars
  FROM sc LEFT JOIN o ON sc.customer_id = o.customer_id
  GROUP BY sc.risk_band
)
SELECT risk_band, customer_count,
       {sql_pct('customer_count', '(SELECT sum(customer_count) FROM b)')} AS customer_population_pct,
       {sql_ratio2('score_units', 'customer_count * 100')} AS average_risk_score,
       CAST(total_alerts AS BIGINT) AS total_alerts, CAST(total_cases AS BIGINT) AS total_cases,
       CAST(total_sars AS BIGINT) AS total_sars,
       {sql_ratio2('total_alerts', 'customer_count')} AS alerts_per_customer,
       {sql_pct('total_cases', 'total_alerts')} AS alert_to_case_conversion_rate,
       {sql_pct('total_sars', 'total_alerts')} AS alert_to_sar_conversion_rate
FROM b
"""

CUSTOMER_RISK_HISTORY_SQL = f"""
WITH t AS (
  SELECT *, last_day(transaction_timestamp) AS score_date FROM ({DEDUPED_FEED_SQL})
  WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
), p AS (
  SELECT m.customer_id, m.score_date,
         [10.0 * count(*) FILTER (suspicious_flag), 1.5 * count(*) FILTER (transaction_type = 'WIRE_TRANSFER'),
          1.2 * count(*) FILTER (transaction_type = 'CASH_DEPOSIT'), 2.0 * count(DISTINCT device_id),
          5.0 * count(DISTINCT destination_country)] AS parts
  FROM (SELECT DISTINCT customer_id, score_date FROM t) m
  JOIN t ON t.customer_id = m.customer_id AND t.score_date <= m.score_date
  GROUP BY ALL
), d AS (
  SELECT *, round(list_sum(parts), 1) AS raw, list_transform(list_sort(list_filter(
           [{{'part': -parts[i], 'place': i}} for i in range(1, 6)], lambda x: x.part < 0)),
           lambda x: ['Suspicious Transactions', 'Wire Transfers', 'Cash Deposits', 'Devices', 'Countries'][x.place]) AS drivers
  FROM p
)
SELECT customer_id, score_date, CAST(least(raw, 100) AS DECIMAL(8,2)) AS risk_score,
       CASE WHEN raw >= 80 THEN 'Critical' WHEN raw >= 60 THEN 'High' WHEN raw >= 35 THEN 'Medium' ELSE 'Low' END AS risk_band,
       drivers[1] AS top_risk_driver_1, drivers[2] AS top_risk_driver_2, drivers[3] AS top_risk_driver_3
FROM d
"""

PEER_DEVIATION_SQL = f"""
WITH m AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_timestamp) AS DATE) AS txn_month, transaction_type,
         CAST(sum(amount) AS DECIMAL(28,2)) AS monthly_amount, CAST(sum(amount) * 100 AS BIGINT) AS cents
  FROM ({DEDUPED_FEED_SQL})
  WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL AND transaction_type IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT m.*, c.customer_segment, count(*) OVER g AS n,
         row_number() OVER (PARTITION BY txn_month, transaction_type, customer_segment ORDER BY cents) AS k
  FROM m LEFT JOIN (SELECT customer_id, any_value(customer_segment) AS customer_segment FROM customers GROUP BY customer_id) c
    ON m.customer_id = c.customer_id
  WINDOW g AS (PARTITION BY txn_month, transaction_type, customer_segment)
), o AS (
  SELECT *, 2 * cents - sum(CASE WHEN k = (n + 1) // 2 THEN cents ELSE 0 END + CASE WHEN k = n // 2 + 1 THEN cents ELSE 0 END)
         OVER (PARTITION BY txn_month, transaction_type, customer_segment) AS off
  FROM r
), d AS (
  SELECT *, row_number() OVER (PARTITION BY txn_month, transaction_type, customer_segment ORDER BY abs(off)) AS j FROM o
), s AS (
  SELECT *, sum(CASE WHEN j = (n + 1) // 2 THEN abs(off) ELSE 0 END + CASE WHEN j = n // 2 + 1 THEN abs(off) ELSE 0 END)
         OVER (PARTITION BY txn_month, transaction_type, customer_segment) AS spread
  FROM d
)
SELECT customer_id, txn_month, transaction_type, monthly_amount, n AS peer_count,
       CAST(2 * cents - off AS DOUBLE) / 200 AS peer_median,
       CASE WHEN spread <> 0 THEN CAST(2 * off AS DOUBLE) / CAST(spread AS DOUBLE) END AS deviation_score
FROM s
"""
