"""The audit trail: one event per workflow change, merged under a stable key.

The key is (event_type, entity_type, source_record_id); a rerun against a written
log adds nothing. Events carry the related customer, alert, investigation, case and
report so that coverage can be counted per entity.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finguard.functions.sequence import number_rows
from finguard.schemas import AUDIT_EVENT_COLUMNS

AUDIT_KEY = ["event_type", "entity_type", "source_record_id"]
UNSTARTED_ASSIGNMENT_TIME = datetime.datetime(2026, 1, 1)
_LOGGED = "_logged"


def _null() -> Column:
    return F.lit(None).cast("string")


def _at(day: Column, hour: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hour), day.cast("timestamp_ntz"))


def _event(df: DataFrame, **cols: Column) -> DataFrame:
    """Shape rows as audit events; columns not given are NULL. Events that ``mark_logged`` found are left out."""
    if _LOGGED in df.columns:
        df = df.where(~F.array_contains(_LOGGED, cols["event_type"]))
    return df.select(*[cols.get(c, _null()).alias(c) for c in AUDIT_EVENT_COLUMNS])


def mark_logged(records: DataFrame, id_col: str, entity_type: str, log: DataFrame) -> DataFrame:
    """``records`` with the types of their events that ``log`` holds already.

    The event builders then make only the missing events. Spark applies that filter before it
    joins the records to other tables, so unchanged records go no further.
    """
    logged = (
        log.where(F.col("entity_type") == entity_type)
        .groupBy(F.col("source_record_id").alias("_record"))
        .agg(F.collect_set("event_type").alias(_LOGGED))
    )
    marked = records.join(logged, F.col(id_col).cast("string").eqNullSafe(F.col("_record")), "left").drop("_record")
    return marked.withColumn(_LOGGED, F.coalesce(_LOGGED, F.array().cast("array<string>")))


def audit_alert_events(alerts: DataFrame) -> DataFrame:
    """ALERT_CREATED at 08:00 on the alert date, new value the status, no actor."""
    return _event(
        alerts,
        event_type=F.lit("ALERT_CREATED"), entity_type=F.lit("ALERT"),
        source_record_id=F.col("alert_id"), related_customer_id=F.col("customer_id"),
        related_alert_id=F.col("alert_id"),
        event_timestamp=_at(F.col("alert_date"), 8).cast("timestamp_ntz"),
        new_value=F.col("alert_status"),
    )


def audit_investigation_events(inv: DataFrame, alerts: DataFrame) -> DataFrame:
    """INVESTIGATION_ASSIGNED at the start (2026-01-01 when unknown) and, once ended,
    INVESTIGATION_COMPLETED from Open to the disposition; the investigator acts."""
    rows = inv.join(alerts.select("alert_id", "customer_id"), "alert_id", "inner")
    common = dict(
        entity_type=F.lit("INVESTIGATION"), source_record_id=F.col("investigation_id"),
        related_customer_id=F.col("customer_id"), related_alert_id=F.col("alert_id"),
        related_investigation_id=F.col("investigation_id"), performed_by=F.col("investigator_id"),
    )
    assigned = _event(
        rows, event_type=F.lit("INVESTIGATION_ASSIGNED"),
        event_timestamp=F.coalesce(
            F.col("investigation_start"), F.lit(UNSTARTED_ASSIGNMENT_TIME).cast("timestamp_ntz")
        ),
        new_value=F.col("investigator_id"), **common,
    )
    completed = _event(
        rows.where(F.col("investigation_end").isNotNull()), event_type=F.lit("INVESTIGATION_COMPLETED"),
        event_timestamp=F.col("investigation_end"), old_value=F.lit("Open"), new_value=F.col("disposition"),
        **common,
    )
    return assigned.unionByName(completed)


def audit_case_events(cases: DataFrame, inv: DataFrame) -> DataFrame:
    """CASE_CREATED at 09:00 on the open date (new value the rating) and, when closed,
    CASE_CLOSED at 16:00 on the close date; the investigation's investigator acts."""
    rows = cases.join(
        inv.select("investigation_id", F.col("alert_id").alias("_alert"), F.col("investigator_id").alias("_by")),
        "investigation_id", "left",
    )
    common = dict(
        entity_type=F.lit("CASE"), source_record_id=F.col("case_id"),
        related_customer_id=F.col("customer_id"), related_alert_id=F.col("_alert"),
        related_investigation_id=F.col("investigation_id"), related_case_id=F.col("case_id"),
        performed_by=F.col("_by"),
    )
    created = _event(
        rows.where(F.col("case_open_date").isNotNull()), event_type=F.lit("CASE_CREATED"),
        event_timestamp=_at(F.col("case_open_date"), 9), new_value=F.col("risk_rating"), **common,
    )
    closed = _event(
        rows.where(F.col("case_close_date").isNotNull()), event_type=F.lit("CASE_CLOSED"),
        event_timestamp=_at(F.col("case_close_date"), 16), old_value=F.lit("Open"),
        new_value=F.lit("Closed"), **common,
    )
    return created.unionByName(closed)


def audit_sar_events(sars: DataFrame, cases: DataFrame, inv: DataFrame) -> DataFrame:
    """SAR_FILED at 14:00 on the filing date, new value the status (Under Review too)."""
    rows = (
        sars.where(F.col("filing_date").isNotNull())
        .join(cases.select("case_id", "investigation_id"), "case_id", "inner")
        .join(
            inv.select("investigation_id", F.col("alert_id").alias("_alert"), F.col("investigator_id").alias("_by")),
            "investigation_id", "left",
        )
    )
    return _event(
        rows, event_type=F.lit("SAR_FILED"), entity_type=F.lit("SAR"), source_record_id=F.col("sar_id"),
        related_customer_id=F.col("customer_id"), related_alert_id=F.col("_alert"),
        related_investigation_id=F.col("investigation_id"), related_case_id=F.col("case_id"),
        related_sar_id=F.col("sar_id"), performed_by=F.col("_by"),
        event_timestamp=_at(F.col("filing_date"), 14), new_value=F.col("sar_status"),
    )


def audit_action_events(actions: DataFrame, alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """INVESTIGATOR_ACTION_COMPLETED per action at its time, new value the outcome.

    The related case is the smallest case id opened from the action's investigation. An
    action gives one event, also where its alert id is repeated.
    """
    customer = alerts.groupBy("alert_id").agg(F.min("customer_id").alias("customer_id"))
    first_case = (
        cases.where(F.col("investigation_id").isNotNull())
        .groupBy("investigation_id")
        .agg(F.min("case_id").alias("_case"))
    )
    rows = actions.join(customer, "alert_id", "left").join(
        first_case, "investigation_id", "left"
    )
    return _event(
        rows, event_type=F.lit("INVESTIGATOR_ACTION_COMPLETED"), entity_type=F.lit("ACTION"),
        source_record_id=F.col("action_id").cast("string"), related_customer_id=F.col("customer_id"),
        related_alert_id=F.col("alert_id"), related_investigation_id=F.col("investigation_id"),
        related_case_id=F.col("_case"), performed_by=F.col("investigator_id"),
        event_timestamp=F.col("action_timestamp"), new_value=F.col("action_outcome"),
    )


def event_description(event_type: Column) -> Column:
    """Readable text for an event; a missing investigator reads ``unassigned``."""
    who = F.coalesce(F.col("performed_by"), F.lit("unassigned"))
    value = F.coalesce(F.col("new_value"), F.lit("none"))
    rid = F.col("source_record_id")
    return (
        F.when(event_type == "ALERT_CREATED", F.format_string("Alert %s created with status %s.", rid, value))
        .when(event_type == "INVESTIGATION_ASSIGNED", F.format_string("Investigation %s assigned to %s.", rid, who))
        .when(
            event_type == "INVESTIGATION_COMPLETED",
            F.format_string("Investigation %s completed by %s with disposition %s.", rid, who, value),
        )
        .when(event_type == "CASE_CREATED", F.format_string("Case %s opened by %s with %s risk.", rid, who, value))
        .when(event_type == "CASE_CLOSED", F.format_string("Case %s closed by %s.", rid, who))
        .when(event_type == "SAR_FILED", F.format_string("Report %s recorded by %s as %s.", rid, who, value))
        .when(
            event_type == "INVESTIGATOR_ACTION_COMPLETED",
            F.format_string("Action %s completed by %s with outcome %s.", rid, who, value),
        )
        .otherwise(F.format_string("%s on %s %s.", event_type, F.col("entity_type"), rid))
    )


def merge_events(records: list[DataFrame], actions: DataFrame) -> DataFrame:
    """All events, one per key. Actions have serial ids of their own, so only the events of
    other records are checked for repeats."""
    merged = records[0]
    for more in records[1:]:
        merged = merged.unionByName(more)
    return merged.dropDuplicates(AUDIT_KEY).unionByName(actions)


def audit_log(events: DataFrame, last_id: int = 0) -> DataFrame:
    """Log rows for new events; ``audit_id`` continues ``last_id`` in the order of the key."""
    numbered = number_rows(events, AUDIT_KEY, out_col="audit_id", start=last_id + 1)
    return numbered.select(
        "audit_id", *AUDIT_EVENT_COLUMNS, event_description(F.col("event_type")).alias("event_description")
    )
