"""Case workflow: investigations, assignment, cases, case links, reports and timelines.

People decide review outcomes, case status and report filing. Their decisions come in as
optional tables, one row per key; what nobody has decided stays open.
Serial ids continue the largest existing number and are allocated without a
single-partition window (see ``finguard.functions.sequence``).
"""

from __future__ import annotations

import heapq
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finguard.functions.hashing import keyed_hash, keyed_uniform
from finguard.functions.sequence import allocate_ids, number_rows
from finguard.operators.catalog import RULE_NAMES
from finguard.schemas import CASE_NOTES, CASES, INVESTIGATOR_ACTIONS

INVESTIGATOR_ROLES = ["Investigator I", "Senior Investigator", "Lead Investigator"]
CASE_DISPOSITIONS = ["Escalated", "Monitoring Required"]

# Case type by rule; every type is followed by " Investigation".
CASE_TYPES = {
    "TM001": "Structuring",
    "TM002": "High-Risk Geography",
    "TM003": "Dormant Account",
    "TM004": "Rapid Movement of Funds",
    "TM005": "Shared Device",
    "TM006": "Large Wire",
    "TM007": "Round Dollar Pattern",
    "TM008": "High-Risk Merchant",
}
DEFAULT_CASE_TYPE = "Transaction Monitoring"

# Investigator playbook: the middle steps by rule, between Transaction Review and
# Escalation Assessment. An unknown rule gets the two default steps.
PLAYBOOK_FIRST = "Transaction Review"
PLAYBOOK_LAST = "Escalation Assessment"
PLAYBOOK_MIDDLE = {
    "TM001": ["Cash Activity Review", "KYC Review", "Customer Profile Review"],
    "TM002": ["Geography Review", "KYC Review", "Customer Profile Review"],
    "TM003": ["Account History Review", "Dormancy Review", "KYC Review"],
    "TM004": ["Velocity Analysis", "Source and Use of Funds Review", "Customer Profile Review"],
    "TM005": ["Device Analysis", "Login Activity Review", "Related Customer Review"],
    "TM006": ["Wire Transfer Review", "Beneficiary Review", "KYC Review"],
    "TM007": ["Pattern Analysis", "Round-Dollar Activity Review", "Customer Profile Review"],
    "TM008": ["Merchant Risk Review", "Merchant Category Review", "Customer Profile Review"],
}
PLAYBOOK_DEFAULT_MIDDLE = ["Customer Profile Review", "KYC Review"]

# Report propensity: base by case rating, then disposition and score adjustments.
PROPENSITY_BASE = {"Critical": Decimal("0.82"), "High": Decimal("0.52"), "Medium": Decimal("0.12")}
PROPENSITY_OTHER = Decimal("0.08")
PROPENSITY_FLOOR = Decimal("0.01")
PROPENSITY_CEILING = Decimal("0.95")

# Days from opening a case to the deadline for filing its report.
REPORT_FILING_DAYS = 30


def _lookup(key: Column, mapping: dict, default) -> Column:
    out = F.lit(default)
    for k, v in mapping.items():
        out = F.when(key == k, F.lit(v)).otherwise(out)
    return out


def _without(rows: DataFrame, recorded: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not yet recorded; a missing key counts as a value."""
    known = recorded.select(F.col(key).alias("_known")).distinct()
    return rows.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")


def _next_id(recorded: DataFrame | None, column: str) -> int:
    if recorded is None:
        return 1
    return int(recorded.agg(F.coalesce(F.max(column), F.lit(0)).alias("top")).first()["top"]) + 1


# --- investigations ---------------------------------------------------------------


def open_investigations(alerts: DataFrame, existing: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """One new, unassigned investigation per alert that has none.

    Ids are INV + 9 digits continuing the largest existing number, in ``alert_id``
    order. ``reviews`` (alert_id, investigation_start, investigation_end, disposition)
    supplies the review outcome; without it those columns are NULL.
    """
    pending = alerts.select("alert_id").distinct().join(existing.select("alert_id"), "alert_id", "left_anti")
    if reviews is not None:
        pending = pending.join(
            reviews.select("alert_id", "investigation_start", "investigation_end", "disposition"),
            "alert_id", "left",
        )
    else:
        pending = pending.select(
            "alert_id",
            F.lit(None).cast("timestamp_ntz").alias("investigation_start"),
            F.lit(None).cast("timestamp_ntz").alias("investigation_end"),
            F.lit(None).cast("string").alias("disposition"),
        )
    numbered = allocate_ids(pending, existing, "investigation_id", "INV", 9, ["alert_id"])
    notes = F.when(
        F.col("disposition").isNotNull(), F.format_string("Review concluded: %s.", F.col("disposition"))
    )
    return numbered.select(
        "investigation_id", "alert_id", F.lit(None).cast("string").alias("investigator_id"),
        "investigation_start", "investigation_end", "disposition", notes.alias("notes"),
    )


def active_investigators(employees: DataFrame) -> DataFrame:
    """Staff in an investigator role whose status is Active or unknown."""
    status = F.col("employment_status")
    return employees.where(
        F.col("role_name").isin(INVESTIGATOR_ROLES) & (status.isNull() | (status == "Active"))
    )


def capacity_targets(employees: DataFrame, inv: DataFrame) -> DataFrame:
    """Largest-remainder split of all investigations in proportion to capacity.

    Each active investigator gets floor(N x capacity / total); the N minus that sum
    left over go one each to the largest remainders, ties by employee id. Raises
    ``ValueError`` when the roster is empty, total capacity is not positive, or N
    exceeds it. The roster is staff-sized, so its unpartitioned windows are bounded.
    """
    roster = active_investigators(employees).select(
        "employee_id", F.coalesce(F.col("workload_capacity"), F.lit(0)).alias("workload_capacity")
    )
    totals = roster.agg(F.count(F.lit(1)).alias("members"), F.sum("workload_capacity").alias("capacity")).first()
    n = inv.count()
    members, capacity = totals["members"], totals["capacity"] or 0
    if members == 0:
        raise ValueError("no active investigators to assign work to")
    if capacity <= 0:
        raise ValueError("active investigators have no capacity")
    if n > capacity:
        raise ValueError(f"{n} investigations exceed total capacity {capacity}")
    share = F.lit(n).cast("long") * F.col("workload_capacity")
    remainder = share % F.lit(capacity)
    base = roster.select(
        "employee_id", "workload_capacity",
        ((share - remainder).cast("decimal(38,0)") / F.lit(capacity)).cast("long").alias("_floor"),
        remainder.alias("_rem"),
    )
    everyone = Window.partitionBy()
    order = Window.orderBy(F.col("_rem").desc(), F.col("employee_id").asc())
    return base.select(
        "employee_id", "workload_capacity",
        (
            F.col("_floor")
            + F.when(F.row_number().over(order) <= F.lit(n) - F.sum("_floor").over(everyone), 1).otherwise(0)
        ).cast("long").alias("target_investigations"),
    )


def assign_investigations(inv: DataFrame, targets: DataFrame, seed: int = 42) -> DataFrame:
    """Deal every investigation to an investigator so each gets exactly its target.

    Investigations are put in a seeded pseudo-random order (a keyed hash, ties by id)
    and numbered 0..N-1; investigator k takes the positions between the running totals
    of the targets before and after it, in employee id order. Earlier assignments are
    overwritten; all other columns are unchanged.
    """
    ordered = inv.withColumn("_draw", keyed_hash(F.lit(f"assign{seed}"), F.col("investigation_id")))
    positioned = number_rows(ordered, ["_draw", "investigation_id"], out_col="_pos", start=0)
    upto = Window.orderBy("employee_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounds = targets.select(
        "employee_id",
        (F.sum("target_investigations").over(upto) - F.col("target_investigations")).alias("_lo"),
        F.sum("target_investigations").over(upto).alias("_hi"),
    )
    # The range join runs as an equi-join on fixed-width bins of positions: each
    # investigator's range is listed once per bin it touches (about two rows each when
    # the width is N / investigators), so neither side needs to fit in a broadcast.
    n, members = positioned.count(), bounds.count()
    width = max(1, -(-n // max(members, 1)))
    spans = bounds.where(F.col("_hi") > F.col("_lo")).withColumn(
        "_bin", F.explode(F.sequence(F.floor(F.col("_lo") / width), F.floor((F.col("_hi") - 1) / width)))
    )
    dealt = positioned.withColumn("_bin", F.floor(F.col("_pos") / width)).join(
        spans.withColumnRenamed("_bin", "_span_bin"),
        (F.col("_bin") == F.col("_span_bin")) & (F.col("_pos") >= F.col("_lo")) & (F.col("_pos") < F.col("_hi")),
        "left",
    )
    return dealt.select(
        *[F.col("employee_id").alias(c) if c == "investigator_id" else F.col(c) for c in inv.columns]
    )


def even_additions(loads: dict[str, int], capacities: dict[str, int], n: int) -> dict[str, int]:
    """How many of ``n`` further items each person gets, so that loads stay even by capacity.

    As if each item went to the person whose load, with it, is the smallest share of capacity
    (ties to the smaller id). Most are dealt at once, by the highest common share that ``n``
    items reach; fewer than one per person are left to deal singly.
    """
    whole = sum(capacities.values())

    def added(level: int) -> dict[str, int]:
        return {p: max(0, level * capacities[p] // whole - loads[p]) for p in capacities}

    low, high = 0, sum(loads.values()) + n + whole
    high *= max(2, len(capacities))
    while low + 1 < high:
        middle = (low + high) // 2
        low, high = (middle, high) if sum(added(middle).values()) <= n else (low, middle)
    dealt = added(low)
    queue = [(Fraction(loads[p] + dealt[p] + 1, capacities[p]), p) for p in capacities]
    heapq.heapify(queue)
    for _ in range(n - sum(dealt.values())):
        share, person = queue[0]
        dealt[person] += 1
        heapq.heapreplace(queue, (share + Fraction(1, capacities[person]), person))
    return dealt


def hand_over(inv: DataFrame, employees: DataFrame) -> DataFrame:
    """New holders for open investigations that nobody at work holds, evenly by capacity.

    At work are active investigators with a capacity. Only their loads reach the driver. Raises
    ``ValueError`` when investigations wait and nobody is at work.
    """
    at_work = active_investigators(employees).where("workload_capacity > 0").select(
        F.col("employee_id").alias("investigator_id"), "workload_capacity"
    ).dropDuplicates(["investigator_id"])
    unfinished = inv.where("investigation_end IS NULL").select("investigation_id", "investigator_id")
    waiting = unfinished.join(at_work, "investigator_id", "left_anti").withColumn(
        "previous_investigator_id", F.col("investigator_id"))
    held = unfinished.groupBy("investigator_id").agg(F.count(F.lit(1)).alias("held"))
    staff = at_work.join(held, "investigator_id", "left").fillna(0, ["held"]).collect()
    n = waiting.count()
    if n and not staff:
        raise ValueError(f"{n} open investigations need a new holder, but no investigator is at work")
    shares = even_additions(
        {p.investigator_id: p.held for p in staff}, {p.investigator_id: p.workload_capacity for p in staff}, n
    ) if staff else {}
    targets = inv.sparkSession.createDataFrame(list(shares.items()), "employee_id string, target_investigations long")
    return assign_investigations(waiting, targets).select(
        "investigation_id", "previous_investigator_id", "investigator_id")


# --- cases ------------------------------------------------------------------------


def case_candidates(inv: DataFrame, alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Escalated or monitored investigations with no case yet, with their alert."""
    pending = inv.where(F.col("disposition").isin(CASE_DISPOSITIONS)).join(
        cases.where(F.col("investigation_id").isNotNull()).select("investigation_id"),
        "investigation_id", "left_anti",
    )
    return pending.select(
        "investigation_id", "alert_id", "disposition", "investigation_start", "investigator_id"
    ).join(alerts.select("alert_id", "customer_id", "rule_id", "alert_score", "priority"), "alert_id", "inner").select(
        "investigation_id", "alert_id", "disposition", "investigation_start", "investigator_id",
        "customer_id", "rule_id", "alert_score", "priority",
    )


def case_risk_points(score: Column, priority: Column, disposition: Column) -> Column:
    score_pts = F.when(score >= 90, 3).when(score >= 80, 2).when(score >= 70, 1).otherwise(0)
    prio = F.lower(priority)
    prio_pts = F.when(prio == "high", 2).when(prio == "medium", 1).otherwise(0)
    disp_pts = F.when(disposition == "Escalated", 2).when(disposition == "Monitoring Required", 1).otherwise(0)
    return (score_pts + prio_pts + disp_pts).cast("int")


def case_risk_rating(candidates: DataFrame) -> DataFrame:
    """Candidates with ``risk_points`` and ``risk_rating`` (Critical >= 6, High >= 4, else Medium)."""
    points = case_risk_points(F.col("alert_score"), F.col("priority"), F.col("disposition"))
    return candidates.withColumn("risk_points", points).withColumn(
        "risk_rating",
        F.when(F.col("risk_points") >= 6, "Critical").when(F.col("risk_points") >= 4, "High").otherwise("Medium"),
    )


def case_type(rule: Column) -> Column:
    return F.concat(_lookup(rule, CASE_TYPES, DEFAULT_CASE_TYPE), F.lit(" Investigation"))


def open_cases(rated: DataFrame, existing: DataFrame, decisions: DataFrame | None = None) -> DataFrame:
    """New case rows for rated candidates, CASE + 8 digits in investigation id order.

    ``decisions`` (investigation_id, case_status, case_open_date, case_close_date)
    supplies status and dates; a case nobody has decided on is Open from the
    investigation's start date. An Open case never carries a close date.
    """
    status, opened, closed = F.lit("Open"), F.to_date("investigation_start"), F.lit(None).cast("date")
    rows = rated
    if decisions is not None:
        made = decisions.select(
            "investigation_id", F.col("case_status").alias("_status"), F.col("case_open_date").alias("_opened"),
            F.col("case_close_date").alias("_closed"),
        )
        rows = rated.join(made, "investigation_id", "left")
        status, opened, closed = F.coalesce("_status", status), F.coalesce("_opened", opened), F.col("_closed")
    rows = rows.select(
        "investigation_id", "customer_id", "rule_id", "risk_rating", status.alias("case_status"),
        opened.alias("case_open_date"), closed.alias("case_close_date"),
    )
    numbered = allocate_ids(rows, existing, "case_id", "CASE", 8, ["investigation_id"])
    return numbered.select(
        "case_id", "customer_id", "case_open_date",
        F.when(F.col("case_status") != "Open", F.col("case_close_date")).alias("case_close_date"),
        "case_status", case_type(F.col("rule_id")).alias("case_type"), "risk_rating", "investigation_id",
    ).select(*[f.name for f in CASES.fields])


def link_case_alerts(cases: DataFrame, alerts: DataFrame, existing: DataFrame, k: int = 3) -> DataFrame:
    """The case-alert bridge: existing pairs plus each case's customer's first ``k`` alerts.

    Alerts are ranked per customer by date then id; Spark keeps a partial top-k per
    customer before the shuffle, so a customer with many alerts never moves them all.
    """
    first = Window.partitionBy("customer_id").orderBy("alert_date", "alert_id")
    top = (
        alerts.select("customer_id", "alert_id", "alert_date")
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") <= k)
        .select("customer_id", "alert_id")
    )
    new = cases.select("case_id", "customer_id").join(top, "customer_id", "inner").select("case_id", "alert_id")
    return existing.select("case_id", "alert_id").unionByName(new).distinct()


# --- reports ----------------------------------------------------------------------


def sar_candidates(cases: DataFrame, sars: DataFrame, inv: DataFrame, alerts: DataFrame) -> DataFrame:
    """Cases with no report, with the disposition, rule and score behind them (NULL
    without lineage)."""
    open_ = cases.join(sars.select("case_id"), "case_id", "left_anti")
    lineage = inv.select("investigation_id", "alert_id", "disposition").join(
        alerts.select("alert_id", "rule_id", "alert_score"), "alert_id", "left"
    )
    return open_.join(lineage, "investigation_id", "left").select(
        "case_id", "customer_id", "case_open_date", "case_close_date", "case_status", "case_type",
        "risk_rating", "disposition", "rule_id", "alert_score",
    )


def sar_propensity(candidates: DataFrame) -> DataFrame:
    """Candidates with ``sar_propensity``, an exact decimal(4,2) in [0.01, 0.95]."""
    base = _lookup(F.col("risk_rating"), PROPENSITY_BASE, PROPENSITY_OTHER)
    disp = (
        F.when(F.col("disposition") == "Escalated", F.lit(Decimal("0.08")))
        .when(F.col("disposition") == "Monitoring Required", F.lit(Decimal("-0.02")))
        .otherwise(F.lit(Decimal("0.00")))
    )
    score = (
        F.when(F.col("alert_score") >= 90, F.lit(Decimal("0.05")))
        .when(F.col("alert_score") >= 80, F.lit(Decimal("0.02")))
        .otherwise(F.lit(Decimal("0.00")))
    )
    raw = base + disp + score
    clamped = F.least(F.greatest(raw, F.lit(PROPENSITY_FLOOR)), F.lit(PROPENSITY_CEILING))
    return candidates.withColumn("sar_propensity", clamped.cast("decimal(4,2)"))


def sar_sample(scored: DataFrame, seed: str = "sar") -> DataFrame:
    """Keep each case with probability equal to its propensity.

    The draw is a keyed hash of the case id, so a rerun keeps the same cases and
    reports never pile up without new data.
    """
    return scored.where(keyed_uniform(F.lit(seed), F.col("case_id")) < F.col("sar_propensity"))


def draft_sars(selected: DataFrame, existing: DataFrame, filings: DataFrame | None = None) -> DataFrame:
    """Report drafts with SAR + 8 digit ids in case id order.

    ``filings`` (case_id, filing_date, sar_status) supplies what has been decided. Other
    drafts are Under Review and carry the filing deadline, ``REPORT_FILING_DAYS`` after the
    case opened. The narrative names the case, the customer, the rule that fired, the case
    type and the rating.
    """
    status, filed = F.lit("Under Review"), F.date_add("case_open_date", REPORT_FILING_DAYS)
    rows = selected
    if filings is not None:
        made = filings.select(
            "case_id", F.col("sar_status").alias("_status"), F.col("filing_date").alias("_filed")
        )
        rows = selected.join(made, "case_id", "left")
        status, filed = F.coalesce("_status", status), F.coalesce("_filed", filed)
    narrative = F.format_string(
        "Case %s concerns customer %s. The monitoring rule that raised it is %s. The %s is rated %s risk.",
        F.col("case_id"),
        F.coalesce(F.col("customer_id"), F.lit("unknown")),
        _lookup(F.col("rule_id"), RULE_NAMES, "not recorded"),
        F.coalesce(F.lower(F.col("case_type")), F.lit("case")),
        F.coalesce(F.lower(F.col("risk_rating")), F.lit("unrated")),
    )
    rows = rows.select(
        "case_id", "customer_id", filed.alias("filing_date"), status.alias("sar_status"), narrative.alias("narrative")
    )
    return allocate_ids(rows, existing, "sar_id", "SAR", 8, ["case_id"]).select(
        "sar_id", "case_id", "customer_id", "filing_date", "sar_status", "narrative"
    )


# --- timelines --------------------------------------------------------------------


def _spaced(start: Column, end: Column, step: Column, steps: Column) -> Column:
    """Step ``step`` of ``steps`` spread evenly over [start, end], in whole seconds.

    The offset is floor(span x step / (steps + 1)) clamped to [1, span - 1]; a span of
    zero or less becomes one day.
    """
    raw = F.timestamp_diff("SECOND", start, end)
    span = F.when(raw <= 0, F.lit(86400)).otherwise(raw)
    offset = F.floor(span * step / (steps + 1))
    clamped = F.greatest(F.lit(1), F.least(span - 1, offset))
    return F.timestamp_add("SECOND", clamped, start)


def playbook(rule: Column) -> Column:
    """The ordered action types of a rule's investigation playbook."""
    middle = F.array(*[F.lit(s) for s in PLAYBOOK_DEFAULT_MIDDLE])
    for rid, steps in reversed(list(PLAYBOOK_MIDDLE.items())):
        middle = F.when(rule == rid, F.array(*[F.lit(s) for s in steps])).otherwise(middle)
    return F.concat(F.array(F.lit(PLAYBOOK_FIRST)), middle, F.array(F.lit(PLAYBOOK_LAST)))


def playbook_actions(
    inv: DataFrame, alerts: DataFrame, existing: DataFrame | None = None, horizon_days: int = 11
) -> DataFrame:
    """The actions of each investigation without any, not yet numbered; ``step`` orders them.

    Investigations need a start; open ones run to start + ``horizon_days``. The last
    step's outcome is the disposition, earlier ones are Completed.
    """
    todo = inv.where(F.col("investigation_start").isNotNull())
    if existing is not None:
        todo = _without(todo, existing, "investigation_id")
    rows = todo.select(
        "investigation_id", "alert_id", "investigator_id", "investigation_start", "investigation_end",
        "disposition",
    ).join(alerts.select("alert_id", "rule_id"), "alert_id", "inner")
    end = F.coalesce(
        F.col("investigation_end"), F.timestamp_add("DAY", F.lit(horizon_days), F.col("investigation_start"))
    )
    steps = rows.select("*", F.posexplode(playbook(F.col("rule_id"))).alias("step", "action_type")).withColumn(
        "_n", F.size(playbook(F.col("rule_id")))
    )
    i = F.col("step") + 1
    return steps.select(
        "investigation_id", "alert_id", "investigator_id", "action_type", "step",
        _spaced(F.col("investigation_start"), end, i, F.col("_n")).alias("action_timestamp"),
        F.when(i == F.col("_n"), F.col("disposition")).otherwise(F.lit("Completed")).alias("action_outcome"),
        F.format_string("Step %d of %d of the review of alert %s.", i, F.col("_n"), F.col("alert_id")).alias(
            "action_notes"
        ),
    )


def action_timeline(
    inv: DataFrame, alerts: DataFrame, existing: DataFrame | None = None, horizon_days: int = 11
) -> DataFrame:
    """``playbook_actions`` with ``action_id`` continuing the largest existing id, in
    investigation then step order."""
    actions = playbook_actions(inv, alerts, existing, horizon_days)
    numbered = number_rows(
        actions, ["investigation_id", "step"], out_col="action_id", start=_next_id(existing, "action_id")
    )
    return numbered.select(*INVESTIGATOR_ACTIONS.names)


NOTE_TEXT = {
    "OPENED": "Case opened for review.",
    "CUSTOMER_REVIEW": "Customer profile and KYC history reviewed.",
    "TRANSACTION_REVIEW": "Alerted transactions and surrounding activity reviewed.",
    "RULE_REVIEW": "Triggering rule and alert score reviewed.",
    "GEOGRAPHY_REVIEW": "Counterparty countries and routes reviewed.",
    "DEVICE_REVIEW": "Shared device and linked customers reviewed.",
    "MERCHANT_REVIEW": "Merchant category and risk rating reviewed.",
    "KYC_REVIEW": "Enhanced due diligence completed for an elevated rating.",
    "ESCALATION": "Case escalated and remains open.",
    "CLOSURE": "Case closed after review.",
}


def note_sequence(rule: Column, rating: Column, status: Column) -> Column:
    """The ordered note types of a case."""
    return F.array_compact(
        F.array(
            F.lit("OPENED"), F.lit("CUSTOMER_REVIEW"), F.lit("TRANSACTION_REVIEW"), F.lit("RULE_REVIEW"),
            F.when(rule == "TM002", F.lit("GEOGRAPHY_REVIEW")),
            F.when(rule == "TM005", F.lit("DEVICE_REVIEW")),
            F.when(rule == "TM008", F.lit("MERCHANT_REVIEW")),
            F.when(rating.isin("High", "Critical"), F.lit("KYC_REVIEW")),
            F.when(status == "Open", F.lit("ESCALATION")).otherwise(F.lit("CLOSURE")),
        )
    )


def review_notes(
    cases: DataFrame, inv: DataFrame, alerts: DataFrame, existing: DataFrame | None = None, horizon_days: int = 17
) -> DataFrame:
    """The standard notes of each case without any, not yet numbered; ``step`` orders them.

    Notes run from 00:00 on the open date to 17:00 on the close date (open date +
    ``horizon_days`` while open), evenly spaced. Rule and author come from the case's
    investigation and alert.
    """
    todo = cases.where(F.col("case_open_date").isNotNull())
    if existing is not None:
        todo = _without(todo, existing, "case_id")
    lineage = inv.select("investigation_id", "alert_id", F.col("investigator_id").alias("author_employee_id")).join(
        alerts.select("alert_id", "rule_id"), "alert_id", "left"
    )
    rows = todo.join(lineage, "investigation_id", "left")
    start = F.col("case_open_date").cast("timestamp_ntz")
    last_day = F.coalesce(F.col("case_close_date"), F.date_add("case_open_date", horizon_days))
    end = F.timestamp_add("HOUR", F.lit(17), last_day.cast("timestamp_ntz"))
    seq = note_sequence(F.col("rule_id"), F.col("risk_rating"), F.col("case_status"))
    steps = rows.select("*", F.posexplode(seq).alias("step", "note_type"), F.size(seq).alias("_n"))
    i = F.col("step") + 1
    return steps.select(
        "case_id", "investigation_id", "author_employee_id", "note_type", "step",
        _spaced(start, end, i, F.col("_n")).alias("note_timestamp"),
        _lookup(F.col("note_type"), NOTE_TEXT, "Case note.").alias("note_text"),
    )


def case_note_timeline(
    cases: DataFrame, inv: DataFrame, alerts: DataFrame, existing: DataFrame | None = None, horizon_days: int = 17
) -> DataFrame:
    """``review_notes`` with ``note_id`` continuing the largest existing id, in case then
    note order."""
    notes = review_notes(cases, inv, alerts, existing, horizon_days)
    numbered = number_rows(notes, ["case_id", "step"], out_col="note_id", start=_next_id(existing, "note_id"))
    return numbered.select(*CASE_NOTES.names)
