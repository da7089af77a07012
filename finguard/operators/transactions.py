"""The posting feed: dedupe, validation, ingestion, label backfill and corrections.

The feed arrives dirty: exact resends, later corrections of the same id, NULLs in
required columns and accounts with no record. Every detection rule and report works
on one current row per ``transaction_id``: the row with the latest ``created_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finguard.schemas import BANK_TRANSACTIONS
from finguard.session import materialize
from finguard.sources.tables import upsert

FEED_COLUMNS = [f.name for f in BANK_TRANSACTIONS.fields]

# Columns a posting cannot be used without, in the order their absence is reported.
REQUIRED_COLUMNS = [
    "transaction_id",
    "account_id",
    "customer_id",
    "transaction_timestamp",
    "transaction_type",
    "amount",
]


def latest_per_transaction(feed: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the version with the latest ``created_at``.

    Written as a ``row_number() = 1`` filter so that Spark plans a partial top-1 per id
    before the shuffle and prunes the scan to the columns later steps use. Versions that
    share an id and ``created_at`` are copies, so which one survives does not matter.
    """
    newest_first = Window.partitionBy("transaction_id").orderBy(F.col("created_at").desc())
    return (
        feed.withColumn("_version_rank", F.row_number().over(newest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def latest_matching(feed: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``latest_per_transaction`` that meet ``condition``, without deduping the rest.

    A first scan, to which the condition is pushed down, finds the ids of which any version
    meets it; only their versions are compared. A later version may no longer meet it, so the
    condition is tested again on the latest.
    """
    candidates = feed.where(condition).select(F.col("transaction_id").alias("_candidate"))
    versions = feed.join(candidates, F.col("transaction_id").eqNullSafe(F.col("_candidate")), "left_semi")
    return latest_per_transaction(versions).where(condition)


def touched_by(feed: DataFrame, arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The part of ``feed`` that rows ``arrived`` in it may change the detection of, and its accounts.

    These are all versions of the transactions of every account and device that occurs with an
    arrived transaction. The accounts returned are held entirely.
    """
    ids = arrived.select("transaction_id").distinct()
    versions = materialize(feed.join(ids, "transaction_id", "left_semi").select("transaction_id", "account_id", "device_id").distinct())
    accounts = versions.where("account_id IS NOT NULL").select("account_id").distinct()
    devices = versions.where("device_id IS NOT NULL").select("device_id").distinct()
    related = versions.select("transaction_id").union(
        feed.join(accounts, "account_id", "left_semi").select("transaction_id")
    ).union(feed.join(devices, "device_id", "left_semi").select("transaction_id")).distinct()
    return feed.join(related, "transaction_id", "left_semi"), accounts


def can_alert() -> Column:
    """Whether a row can raise an alert: customer, account and time are known."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("account_id").isNotNull()
        & F.col("transaction_timestamp").isNotNull()
    )


def alertable(txn: DataFrame) -> DataFrame:
    """Deduped rows that can raise an alert."""
    return txn.where(can_alert())


def validate_feed(feed: DataFrame, accounts: DataFrame, store: bool = False) -> DataFrame:
    """The feed with ``reject_reason``: NULL for a usable row, else the first problem.

    A row is unusable when a required column is NULL or its account has no record.

    The feed's distinct account ids (aggregated map-side) are checked against the
    accounts first, and the feed is joined only to the unknown ones. With ``store`` these are
    stored, so their size is known before the join is planned: a small set, as healthy data
    gives, is broadcast and the feed itself is not shuffled by account; a large one takes a
    shuffle join.
    """
    used = feed.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    known = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    # A left join and a NULL test rather than an anti join: the optimizer would push an
    # anti join below the distinct, so every row, not every id, would meet the accounts.
    unknown = used.join(known, "account_id", "left").where(F.col("_known").isNull()).select(
        "account_id", F.lit(True).alias("_unknown_account")
    )
    checked = feed.join(materialize(unknown) if store else unknown, "account_id", "left")
    reason = F.lit(None).cast("string")
    for col in reversed(REQUIRED_COLUMNS):
        reason = F.when(F.col(col).isNull(), F.lit(f"missing {col}")).otherwise(reason)
    reason = F.when(reason.isNotNull(), reason).when(
        F.col("_unknown_account").isNotNull(), F.lit("unknown account_id")
    )
    return checked.withColumn("reject_reason", reason).select(*feed.columns, "reject_reason")


def ingest_transactions(feed: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (clean, quarantine).

    ``clean`` has one row per surviving id: the latest version of each id, kept only if
    that version is usable (an id whose latest version is bad is not replaced by an
    older good one). ``suspicious_flag`` NULL becomes false; nothing else changes.
    ``quarantine`` holds every unusable row as given, with its ``reject_reason``.
    """
    checked = validate_feed(feed, accounts, store=True)
    latest = latest_per_transaction(checked)
    clean = (
        latest.where(F.col("reject_reason").isNull())
        .withColumn("suspicious_flag", F.coalesce(F.col("suspicious_flag"), F.lit(False)))
        .select(*feed.columns)
    )
    quarantine = checked.where(F.col("reject_reason").isNotNull())
    return clean, quarantine


def backfill_label_columns(feed: DataFrame) -> DataFrame:
    """Every row as given, with a NULL ``suspicious_flag`` set to false.

    Rows loaded before the label columns existed carry NULL labels; ``scenario_type``
    stays NULL for them.
    """
    return feed.withColumn(
        "suspicious_flag", F.coalesce(F.col("suspicious_flag"), F.lit(False))
    )


def corrections_merge(existing: DataFrame, changes: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Merge a batch of corrections into the current table.

    Both sides are first reduced to their latest version per id. For an id in either,
    the change row wins when there is one, even where it holds NULLs; otherwise the
    existing row stays. One row per id, all columns kept.
    """
    current = latest_per_transaction(existing) if key == "transaction_id" else existing
    newest = latest_per_transaction(changes) if key == "transaction_id" else changes
    return upsert(current, newest, [key], keep=())
