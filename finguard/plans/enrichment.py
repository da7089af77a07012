"""Reference-data enrichment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finguard.operators import enrich
from finguard.plans.common import DEDUPED_FEED_SQL, current_transactions, load


def loan_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.loan_schedule(load(spark, folder, "loans"))


def kyc_expected_activity(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.kyc_expected_activity(load(spark, folder, "customers"))


def merchant_risk_tier(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.merchant_risk_tier(load(spark, folder, "merchants"))


def ip_risk_tier(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.ip_risk_tier(load(spark, folder, "ip_addresses"))


def card_limit_bands(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.card_limit_bands(load(spark, folder, "accounts"), load(spark, folder, "customers"))


def kyc_activity_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.kyc_activity_deviation(current_transactions(spark, folder), load(spark, folder, "customers"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs return.

LOAN_SCHEDULE_SQL = """
WITH l AS (
  SELECT loan_id, customer_id, origination_date,
         CAST(CAST((2 * CAST(original_balance * 100 AS HUGEINT) + term_months) // (2 * term_months) AS DECIMAL(38,0))
              * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS due,
         least(greatest((2025 * 12 + 12) - (year(origination_date) * 12 + month(origination_date)), 1), 36) AS n
  FROM loans
  WHERE origination_date IS NOT NULL AND original_balance IS NOT NULL AND term_months > 0
)
SELECT loan_id, customer_id, CAST(m + 1 AS INTEGER) AS payment_number,
       CAST(origination_date + to_months(CAST(m AS INTEGER)) AS DATE) AS payment_due_date, due AS due_amount
FROM l, range(0, 36) AS r(m) WHERE m < n
"""

KYC_EXPECTED_ACTIVITY_SQL = """
WITH c AS (
  SELECT customer_id,
         CAST(round(CAST(CASE income_band WHEN '<30K' THEN 25000 WHEN '30K-50K' THEN 40000
                   WHEN '50K-75K' THEN 62500 WHEN '75K-100K' THEN 87500 WHEN '100K-150K' THEN 125000
                   WHEN '150K+' THEN 180000 ELSE 60000 END AS DECIMAL(18,2)) / 12, 2) AS DECIMAL(18,2)) AS m
  FROM customers
)
SELECT customer_id, m AS expected_monthly_income,
       CAST(round(m * CAST(0.6 AS DECIMAL(2,1)), 2) AS DECIMAL(18,2)) AS expected_volume_low,
       CAST(round(m * CAST(2.2 AS DECIMAL(2,1)), 2) AS DECIMAL(18,2)) AS expected_volume_high
FROM c
"""

MERCHANT_RISK_TIER_SQL = """
WITH m AS (
  SELECT merchant_id, merchant_risk_rating AS r,
         coalesce(merchant_category IN ('Money Services', 'Crypto Exchange', 'Gaming', 'Jewelry', 'Pawn Shop')
                  OR merchant_country IN ('RU', 'NG', 'KY', 'PA', 'TR', 'AE'), FALSE) AS e
  FROM merchants
)
SELECT merchant_id, e AS elevated, CASE WHEN e THEN 'Medium' ELSE 'Low' END AS rating_floor,
       CASE WHEN e THEN 'High' ELSE 'Medium' END AS rating_ceiling,
       CASE WHEN r IS NULL THEN NULL WHEN e THEN r IN ('Medium', 'High') ELSE r IN ('Low', 'Medium') END
         AS rating_consistent
FROM m
"""

CARD_LIMIT_BANDS_SQL = """
SELECT a.account_id, a.customer_id, c.income_band,
       CAST(CASE c.income_band WHEN '<30K' THEN 500 WHEN '30K-50K' THEN 1000 WHEN '50K-75K' THEN 2000
            WHEN '75K-100K' THEN 5000 WHEN '100K-150K' THEN 8000 WHEN '150K+' THEN 15000 ELSE 1000 END
            AS DECIMAL(18,2)) AS limit_min,
       CAST(CASE c.income_band WHEN '<30K' THEN 2500 WHEN '30K-50K' THEN 5000 WHEN '50K-75K' THEN 8000
            WHEN '75K-100K' THEN 12000 WHEN '100K-150K' THEN 20000 WHEN '150K+' THEN 35000 ELSE 5000 END
            AS DECIMAL(18,2)) AS limit_max
FROM accounts a JOIN customers c ON a.customer_id = c.customer_id
WHERE a.account_type = 'Credit Card'
"""

KYC_ACTIVITY_DEVIATION_SQL = f"""
WITH t AS ({DEDUPED_FEED_SQL}),
m AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_timestamp) AS DATE) AS activity_month,
         count(*) AS transaction_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS monthly_volume
  FROM t WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
  GROUP BY 1, 2
),
k AS ({KYC_EXPECTED_ACTIVITY_SQL}),
j AS (
  SELECT m.*, coalesce(k.expected_volume_low, CAST(3000 AS DECIMAL(18,2))) AS expected_volume_low,
         coalesce(k.expected_volume_high, CAST(11000 AS DECIMAL(18,2))) AS expected_volume_high
  FROM m LEFT JOIN k ON m.customer_id = k.customer_id
)
SELECT *, CASE WHEN monthly_volume > expected_volume_high THEN 'Above Expected'
               WHEN monthly_volume < expected_volume_low THEN 'Below Expected'
               ELSE 'Within Expected' END AS deviation
FROM j
"""
