"""Data-quality profiles of the feed, key checks and referential checks.

Parquet enforces no keys, so the constraints of the transaction store become reports
of offending rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finguard.functions.exact import exact_mean


def dq_row_count(feed: DataFrame) -> DataFrame:
    return feed.agg(F.count(F.lit(1)).alias("transaction_count"))


def dq_type_counts(feed: DataFrame) -> DataFrame:
    return feed.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("txn_count"))


def dq_missing_keys(feed: DataFrame) -> DataFrame:
    """NULL counts of the required columns; all NULL on an empty feed."""
    checks = {
        "missing_transaction_id": "transaction_id",
        "missing_account_id": "account_id",
        "missing_customer_id": "customer_id",
        "missing_timestamp": "transaction_timestamp",
        "missing_amount": "amount",
    }
    return feed.agg(
        *[F.sum(F.col(c).isNull().cast("long")).alias(name) for name, c in checks.items()]
    )


def dq_amount_range(feed: DataFrame) -> DataFrame:
    return feed.agg(
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        exact_mean("amount", 6, 2, "decimal(22,6)").alias("avg_amount"),
    )


def dq_monthly_trend(feed: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("transaction_timestamp"), "MM")
    return feed.groupBy(month.alias("txn_month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )


def _all_present(cols: list[str]):
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def dq_key_violations(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys held by more than one row, with how many distinct full rows they hold.

    Keys are counted first, which shuffles no other column; only the rows of repeated keys are
    then compared whole. NULL keys are skipped.
    """
    keys = keys or ["transaction_id"]
    present = df.where(_all_present(keys))
    repeated = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    versions = present.join(repeated, keys).groupBy(*df.columns, "row_count").agg(F.lit(1))
    return versions.groupBy(*keys).agg(F.first("row_count").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))


def dq_orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row; NULL keys pass.

    The child's distinct keys are checked first and the rows are then matched to the
    orphan keys only: a hot key collapses to one row before any shuffle, and the orphan
    set, small in healthy data, is broadcast once adaptive execution has measured it.
    """
    pk = parent_key or key
    used = child.where(F.col(key).isNotNull()).select(key).distinct()
    parents = parent.select(F.col(pk).alias(key)).distinct().withColumn("_parent", F.lit(True))
    # A left join and a NULL test keep the distinct below the join (an anti join would be
    # pushed beneath it).
    orphans = used.join(parents, key, "left").where(F.col("_parent").isNull()).select(key)
    return child.join(orphans, key, "left_semi")


def orphan_summary(link: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row for a foreign key: ``checked_rows`` (non-NULL) and ``orphan_rows``.

    Child rows are counted per key (map-side) before meeting the parents, so the join
    sees each key once however many rows share it.
    """
    parents = parent.select(F.col(parent_key).alias("_parent_key"), F.lit(True).alias("_found")).distinct()
    per_key = (
        child.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_child_key"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    joined = per_key.join(parents, per_key["_child_key"] == parents["_parent_key"], "left")
    return joined.agg(
        F.lit(link).alias("link"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias(
            "orphan_rows"
        ),
    )


def dq_reference_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Every foreign key among the workflow tables, with its orphan count."""
    links = [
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
    parts = [
        orphan_summary(f"{c}.{ck} -> {p}.{pk}", tables[c], ck, tables[p], pk)
        for c, ck, p, pk in links
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
