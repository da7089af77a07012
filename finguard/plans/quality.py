"""Feed ingestion, data-quality and referential-integrity jobs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finguard.operators import quality, transactions
from finguard.plans.common import DEDUPED_FEED_SQL, load, sql_mean, write_and_read
from finguard.session import scratch_path
from finguard.sources.tables import replace_table


def ingest_transactions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the raw feed into the clean transaction table and a quarantine table.

    The clean table is rebuilt from the whole feed each run, so a rerun on the same feed
    gives the same table and a run after new feed rows gives the table of the whole
    feed. It is stored partitioned by posting month, so monthly reads prune files.
    Quarantined rows land beside it under ``<target>_quarantine``.
    """
    feed = load(spark, folder, "bank_transactions")
    clean, quarantine = transactions.ingest_transactions(feed, load(spark, folder, "accounts"))
    path = target or scratch_path(spark, "transactions")
    replace_table(quarantine, f"{path}_quarantine")
    month = F.trunc(F.to_date("transaction_timestamp"), "MM")
    # Rebalance on the month so each month is written by a few right-sized tasks (a hot
    # month is split by adaptive execution) instead of every task writing every month.
    by_month = clean.withColumn("posting_month", month).hint("rebalance", "posting_month")
    by_month.write.mode("overwrite").partitionBy("posting_month").parquet(path)
    return spark.read.parquet(path).select(*feed.columns)


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The feed rows ingestion sets aside, each with the first reason it is unusable."""
    feed = load(spark, folder, "bank_transactions")
    _, quarantine = transactions.ingest_transactions(feed, load(spark, folder, "accounts"))
    return quarantine


def transaction_corrections_merge(
    spark: SparkSession, folder: str, cutoff: str = "2025-07-01 00:00:00", target: str | None = None
) -> DataFrame:
    """Merge the feed rows loaded at or after ``cutoff`` into the table built before it."""
    feed = load(spark, folder, "bank_transactions")
    instant = F.lit(datetime.datetime.fromisoformat(cutoff)).cast("timestamp_ntz")
    existing = feed.where(F.col("created_at") < instant)
    changes = feed.where(F.col("created_at") >= instant)
    merged = transactions.corrections_merge(existing, changes)
    return write_and_read(merged, "transactions_merged", target)


def backfill_label_columns(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.backfill_label_columns(load(spark, folder, "bank_transactions")).select(
        "transaction_id", "created_at", "suspicious_flag", "scenario_type"
    )


def dq_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_row_count(load(spark, folder, "bank_transactions"))


def dq_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_type_counts(load(spark, folder, "bank_transactions"))


def dq_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_missing_keys(load(spark, folder, "bank_transactions"))


def dq_amount_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_amount_range(load(spark, folder, "bank_transactions"))


def dq_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_monthly_trend(load(spark, folder, "bank_transactions"))


def dq_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_key_violations(load(spark, folder, "bank_transactions"), ["transaction_id"])


def dq_orphans(spark: SparkSession, folder: str) -> DataFrame:
    orphans = quality.dq_orphans(
        load(spark, folder, "bank_transactions"), load(spark, folder, "accounts"), "account_id"
    )
    return orphans.select("transaction_id", "account_id", "created_at")


def dq_reference_orphans(spark: SparkSession, folder: str) -> DataFrame:
    names = ["alerts", "investigations", "cases", "case_alerts", "sar_reports",
             "bank_transactions", "employees", "customers"]
    return quality.dq_reference_orphans({n: load(spark, folder, n) for n in names})


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs return.

BACKFILL_LABEL_COLUMNS_SQL = """
SELECT transaction_id, created_at, coalesce(suspicious_flag, FALSE) AS suspicious_flag, scenario_type
FROM bank_transactions
"""

TRANSACTION_CORRECTIONS_MERGE_SQL = """
WITH o AS (SELECT * FROM bank_transactions WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1),
     n AS (SELECT * FROM bank_transactions WHERE created_at >= TIMESTAMP '2025-07-01 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1)
SELECT * FROM n
UNION ALL
SELECT * FROM o
WHERE transaction_id NOT IN (SELECT transaction_id FROM n)
"""

INGEST_TRANSACTIONS_SQL = """
WITH v AS (
  SELECT b.*, (b.transaction_id IS NULL OR b.account_id IS NULL OR b.customer_id IS NULL
               OR b.transaction_timestamp IS NULL OR b.transaction_type IS NULL OR b.amount IS NULL
               OR b.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS bad
  FROM bank_transactions b
),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1)
SELECT transaction_id, account_id, customer_id, card_id, merchant_id, beneficiary_id, device_id,
       transaction_timestamp, transaction_type, channel, amount, currency, origin_country,
       destination_country, transaction_status, coalesce(suspicious_flag, FALSE) AS suspicious_flag,
       scenario_type, created_at
FROM l WHERE NOT bad
"""

INGEST_QUARANTINE_SQL = """
SELECT b.*,
       CASE WHEN b.transaction_id IS NULL THEN 'missing transaction_id'
            WHEN b.account_id IS NULL THEN 'missing account_id'
            WHEN b.customer_id IS NULL THEN 'missing customer_id'
            WHEN b.transaction_timestamp IS NULL THEN 'missing transaction_timestamp'
            WHEN b.transaction_type IS NULL THEN 'missing transaction_type'
            WHEN b.amount IS NULL THEN 'missing amount'
            ELSE 'unknown account_id' END AS reject_reason
FROM bank_transactions b
WHERE b.transaction_id IS NULL OR b.account_id IS NULL OR b.customer_id IS NULL
   OR b.transaction_timestamp IS NULL OR b.transaction_type IS NULL OR b.amount IS NULL
   OR b.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
"""

DQ_ROW_COUNT_SQL = "SELECT count(*) AS transaction_count FROM bank_transactions"

DQ_TYPE_COUNTS_SQL = "SELECT transaction_type, count(*) AS txn_count FROM bank_transactions GROUP BY 1"

DQ_MISSING_KEYS_SQL = """
SELECT sum(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS missing_transaction_id,
       sum(CASE WHEN account_id IS NULL THEN 1 ELSE 0 END) AS missing_account_id,
       sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS missing_customer_id,
       sum(CASE WHEN transaction_timestamp IS NULL THEN 1 ELSE 0 END) AS missing_timestamp,
       sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS missing_amount
FROM bank_transactions
"""

DQ_AMOUNT_RANGE_SQL = f"""
SELECT min(amount) AS min_amount, max(amount) AS max_amount,
       {sql_mean('amount', 6, 'DECIMAL(22,6)')} AS avg_amount
FROM bank_transactions
"""

DQ_MONTHLY_TREND_SQL = """
SELECT CAST(date_trunc('month', transaction_timestamp) AS DATE) AS txn_month,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM bank_transactions GROUP BY 1
"""

DQ_KEY_VIOLATIONS_SQL = """
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (transaction_id, account_id, customer_id, card_id, merchant_id, beneficiary_id,
              device_id, transaction_timestamp, transaction_type, channel, amount, currency,
              origin_country, destination_country, transaction_status, suspicious_flag,
              scenario_type, created_at)) AS distinct_versions
FROM bank_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""

DQ_ORPHANS_SQL = """
SELECT b.transaction_id, b.account_id, b.created_at FROM bank_transactions b
WHERE b.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = b.account_id)
"""


def _orphan_sql(child: str, ck: str, parent: str, pk: str) -> str:
    return (
        f"SELECT '{child}.{ck} -> {parent}.{pk}' AS link, count(*) AS checked_rows, "
        f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{ck})) AS orphan_rows "
        f"FROM {child} c WHERE c.{ck} IS NOT NULL"
    )


DQ_REFERENCE_ORPHANS_SQL = "\nUNION ALL\n".join(
    _orphan_sql(*link)
    for link in [
        ("alerts", "transaction_id", "bank_transactions", "transaction_id"),
        ("alerts", "customer_id", "customers", "customer_id"),
        ("investigations", "alert_id", "alerts", "alert_id"),
        ("investigations", "investigator_id", "employees", "employee_id"),
        ("cases", "customer_id", "customers", "customer_id"),
        ("cases", "investigation_id", "investigations", "investigation_id"),
        ("case_alerts", "case_id", "cases", "case_id"),
        ("case_alerts", "alert_id", "alerts", "alert_id"),
        ("sar_reports", "case_id", "cases", "case_id"),
    ]
)

# The deduped feed, reused by report statements elsewhere.
CURRENT_TRANSACTIONS_SQL = DEDUPED_FEED_SQL
