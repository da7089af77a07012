"""Staff decisions on investigations, cases and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finguard.sources.tables import update_from

# What may be decided about each kind of record.
OUTCOMES = {
    "Investigation": ["False Positive", "Escalated", "Monitoring Required", "Closed - No Issue"],
    "Case": ["Open", "Closed"],
    "Report": ["Filed", "Under Review"],
}


def check_decisions(decisions: DataFrame, inv: DataFrame, cases: DataFrame, sars: DataFrame) -> DataFrame:
    """The decisions with ``record_type`` and ``reason``, why one can't be used (NULL if it can)."""
    ids = [
        records.select(F.col(key).alias("record_id"), F.lit(kind).alias("record_type")).distinct()
        for kind, records, key in (
            ("Investigation", inv, "investigation_id"), ("Case", cases, "case_id"), ("Report", sars, "sar_id"))
    ]
    known = ids[0].unionByName(ids[1]).unionByName(ids[2])
    valid = F.lit(False)
    for kind, outcomes in OUTCOMES.items():
        valid = F.when(F.col("record_type") == kind, F.col("decision").isin(outcomes)).otherwise(valid)
    reason = (
        F.when(F.col("decided_at").isNull(), "no decision time")
        .when(F.col("record_type").isNull(), "unknown record")
        .when(~F.coalesce(valid, F.lit(False)), "not an outcome of this kind of record")
    )
    return decisions.join(known, "record_id", "left").select(*decisions.columns, "record_type", reason.alias("reason"))


def latest_decisions(checked: DataFrame) -> DataFrame:
    """The usable decision that stands for each record: the latest, ties by largest id."""
    last = F.max(F.struct("decided_at", "decision_id", "decision")).alias("last")
    return checked.where("reason IS NULL").groupBy("record_type", "record_id").agg(last).select(
        "record_type", "record_id", "last.*"
    )


def _decided(records: DataFrame, standing: DataFrame, kind: str, key: str, changes: dict[str, Column]) -> DataFrame:
    """``records`` with ``changes`` made where a decision stands, and that decision's id."""
    made = standing.where(F.col("record_type") == kind).select(
        F.col("record_id").alias(key), "decision_id", *[value.alias(name) for name, value in changes.items()])
    return update_from(records.withColumn("decision_id", F.lit(None).cast("string")), made, [key], ["decision_id", *changes])


def decided_investigations(inv: DataFrame, standing: DataFrame) -> DataFrame:
    changes = {"disposition": F.col("decision"), "investigation_end": F.col("decided_at")}
    return _decided(inv, standing, "Investigation", "investigation_id", changes)


def decided_cases(cases: DataFrame, standing: DataFrame) -> DataFrame:
    """An Open case loses its close date."""
    closed = F.when(F.col("decision") == "Closed", F.to_date("decided_at"))
    return _decided(cases, standing, "Case", "case_id", {"case_status": F.col("decision"), "case_close_date": closed})


def decided_reports(sars: DataFrame, standing: DataFrame) -> DataFrame:
    """A report under review keeps its filing date."""
    decided = _decided(sars, standing, "Report", "sar_id", {"sar_status": F.col("decision")})
    filed = standing.where("record_type = 'Report' AND decision = 'Filed'").select(
        F.col("record_id").alias("sar_id"), F.to_date("decided_at").alias("filing_date"))
    return update_from(decided, filed, ["sar_id"], ["filing_date"])


def outcomes(inv: DataFrame, cases: DataFrame, sars: DataFrame) -> DataFrame:
    """The current outcome and date of every record, with the decision behind it."""
    parts = [
        records.select(
            F.lit(kind).alias("record_type"), F.col(key).alias("record_id"), "decision_id",
            F.col(status).alias("outcome"), F.to_date(day).alias("outcome_date"),
        )
        for kind, records, key, status, day in (
            ("Investigation", inv, "investigation_id", "disposition", "investigation_end"),
            ("Case", cases, "case_id", "case_status", "case_close_date"),
            ("Report", sars, "sar_id", "sar_status", "filing_date"),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
