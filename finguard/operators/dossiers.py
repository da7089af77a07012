"""Case files: everything reviewers and examiners need about a case, in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finguard.operators.transactions import latest_per_transaction


def case_dossiers(
    cases: DataFrame, inv: DataFrame, links: DataFrame, alerts: DataFrame, feed: DataFrame, sars: DataFrame
) -> DataFrame:
    """One row per case: its investigation's outcome, its alerts with their transactions, its reports.

    A case's alerts are those linked to it and the one its investigation reviewed. Of ``feed``, the
    postings as delivered, only the versions of alerted transactions are deduped.
    """
    files = cases.select("case_id", "customer_id", "case_status", "risk_rating", "investigation_id").join(
        inv.select("investigation_id", "alert_id", "disposition", "notes"), "investigation_id", "left"
    )
    listed = links.select("case_id", "alert_id").unionByName(
        files.where("alert_id IS NOT NULL").select("case_id", "alert_id")
    ).distinct()
    raised = listed.join(alerts.select("alert_id", "rule_id", "alert_date", "transaction_id"), "alert_id", "left")
    wanted = raised.select("transaction_id").distinct()
    postings = latest_per_transaction(feed.join(wanted, "transaction_id", "left_semi")).select(
        "transaction_id", "transaction_timestamp", "transaction_type", "amount"
    )
    entry = F.struct(
        "alert_id", "rule_id", "alert_date", "transaction_id", "transaction_timestamp", "transaction_type", "amount"
    )
    entries = raised.join(postings, "transaction_id", "left").groupBy("case_id").agg(
        F.sort_array(F.collect_list(entry)).alias("alerts")
    )
    reports = sars.groupBy("case_id").agg(F.sort_array(F.collect_list("sar_id")).alias("sar_ids"))
    # A transaction with several alerts counts once.
    amounts = F.array_distinct(F.transform("alerts", lambda a: F.struct(a["transaction_id"], a["amount"].alias("amount"))))
    total = F.aggregate(
        amounts, F.lit(0).cast("decimal(28,2)"),
        lambda done, a: (done + F.coalesce(a["amount"], F.lit(0))).cast("decimal(28,2)"),
    )
    return files.join(entries, "case_id", "left").join(reports, "case_id", "left").select(
        "case_id", "customer_id", "case_status", "risk_rating", "disposition", "notes",
        F.coalesce("alerts", F.array().cast(entries.schema["alerts"].dataType)).alias("alerts"),
        F.coalesce(total, F.lit(0)).cast("decimal(28,2)").alias("alerted_amount"),
        F.coalesce("sar_ids", F.array().cast("array<string>")).alias("sar_ids"),
    )
