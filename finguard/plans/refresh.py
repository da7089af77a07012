"""The nightly monitoring run, end to end.

1. Ingest the feed into the clean transaction table (bad rows quarantined), stored
   partitioned by posting month.
2. Run the eight rules over every current posting, those set aside included (an account
   without a record deserves an alert), and append new alerts to the alert history.
3. Label scenarios in the clean table, then rebuild customer features and risk scores.
4. Rebuild the rule marts (performance, tuning, volume, conversion, what-ifs, overlap,
   false positives, executive summary), the investigator marts and the funnel.

Every stage is written as a table under the target folder and read back before the
next stage uses it, so each later plan starts from stored data (short lineage, and a
lost executor only recomputes the stage it was in). The alert history there is
appended to rather than rebuilt; the marts are replaced. Marts that do not depend on each other
are submitted as concurrent Spark jobs, so small marts share the cluster instead of
queueing. The result lists each table written with its row count.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finguard.operators import customers, investigators, kpis, reconcile, rules, transactions, tuning
from finguard.plans.common import current_transactions, load, maintained_table
from finguard.plans.detection import RULE_INPUT_COLUMNS
from finguard.schemas import BANK_TRANSACTIONS
from finguard.session import materialize, scratch_path
from finguard.sources.tables import append_rows


class _Run:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.written: list[tuple[str, str]] = []
        self._lock = threading.Lock()

    def store(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = f"{self.base}/{name}"
        writer = df.write.mode("overwrite")
        if partition_by:
            # Right-sized files per partition value rather than one file per task and value.
            writer = df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by)
        writer.parquet(path)
        with self._lock:
            self.written.append((name, path))
        stored = self.spark.read.parquet(path)
        return stored.select(*df.columns) if partition_by else stored

    def store_all(self, jobs: dict[str, object], workers: int = 4) -> dict[str, DataFrame]:
        """Write independent marts concurrently; each value is a zero-argument builder."""
        with ThreadPoolExecutor(max_workers=workers) as pool:
            futures = {name: pool.submit(lambda n=name, b=build: self.store(n, b())) for name, build in jobs.items()}
            return {name: f.result() for name, f in futures.items()}


def monitoring_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    run = _Run(spark, target or scratch_path(spark, "monitoring_refresh"))

    feed = load(spark, folder, "bank_transactions")
    clean, quarantine = transactions.ingest_transactions(feed, load(spark, folder, "accounts"))
    month = F.trunc(F.to_date("transaction_timestamp"), "MM")
    txn = run.store("transactions", clean.withColumn("posting_month", month), partition_by="posting_month")
    txn = txn.select(*[f.name for f in BANK_TRANSACTIONS.fields])
    run.store("transactions_quarantine", quarantine)

    # The alert history is kept in place under the target: seeded on the first run,
    # appended to on later ones, never rewritten.
    alerts_path = f"{run.base}/alerts"
    alerts = maintained_table(spark, alerts_path, load(spark, folder, "alerts"))
    postings = materialize(current_transactions(spark, folder).select(*RULE_INPUT_COLUMNS))
    new = rules.new_rule_alerts(postings, load(spark, folder, "merchants"), alerts)
    append_rows(new, alerts_path)
    alerts = spark.read.schema(alerts.schema).parquet(alerts_path)
    with run._lock:
        run.written.append(("alerts", alerts_path))

    inv = load(spark, folder, "investigations")
    links = load(spark, folder, "case_alerts")
    sars = load(spark, folder, "sar_reports")
    cases = load(spark, folder, "cases")
    employees = load(spark, folder, "employees")

    first = run.store_all({
        "customer_risk_scores": lambda: customers.customer_risk_scores(
            run.store("customer_features", customers.customer_features(rules.label_scenarios(txn)))),
        "rule_performance": lambda: tuning.rule_performance(alerts, inv, links, sars),
        "false_positive_analysis": lambda: tuning.false_positive_analysis(alerts, inv, links, sars),
        "rule_overlap": lambda: tuning.rule_overlap(alerts, links, sars),
        "alert_volume": lambda: tuning.alert_volume(alerts),
        "score_threshold_impact": lambda: tuning.score_threshold_impact(alerts, links, sars),
        "amount_threshold_impact": lambda: tuning.amount_threshold_impact(alerts, postings, links, sars),
        "investigator_workload": lambda: investigators.investigator_workload(inv, cases, sars),
        "investigator_workload_summary": lambda: investigators.investigator_workload_summary(employees, inv),
        "investigation_sla": lambda: investigators.investigation_sla(inv),
        "investigator_dispositions": lambda: investigators.investigator_dispositions(inv, employees),
        "investigator_conversion": lambda: investigators.investigator_conversion(inv, cases, sars, employees),
        "capacity_utilization": lambda: reconcile.capacity_utilization(inv, employees),
        "kpi_funnel": lambda: kpis.kpi_funnel(alerts, inv, cases, sars),
    })
    perf, fp = first["rule_performance"], first["false_positive_analysis"]
    run.store_all({
        "executive_summary": lambda: tuning.executive_summary(perf, fp, tuning.overlapping_alerts(alerts)),
        "rule_tuning": lambda: tuning.rule_tuning(perf),
        "case_conversion": lambda: tuning.case_conversion(perf),
        "sar_conversion": lambda: tuning.sar_conversion(perf),
        "customer_risk_distribution": lambda: customers.customer_risk_distribution(
            first["customer_risk_scores"], alerts, links, sars),
    })

    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("location"), "row_count"
        )
        for name, path in sorted(run.written)
    ]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return summary
