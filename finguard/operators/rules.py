"""The eight transaction-monitoring rules, scenario labelling and the alert table.

Every rule takes the deduped transaction table (one row per ``transaction_id``, see
``latest_per_transaction``) and returns alert rows with the columns of ``ALERTS``.
Rows with no customer, account or timestamp raise nothing. The alert date is the
transaction's date and the status is ``Open``.

Alert scores: the rules say nothing about risk inside a rule, so the score is a
placeholder drawn by a keyed hash of (rule, transaction) inside the rule's range. It
is repeatable, so a rerun scores an alert the same way.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finguard.functions.hashing import keyed_score
from finguard.functions.sequence import allocate_ids
from finguard.operators.transactions import alertable, can_alert
from finguard.schemas import ALERT_COLUMNS
from finguard.session import materialize

# Countries treated as high risk for origin or destination (and merchant location).
HIGH_RISK_COUNTRIES = ["RU", "NG", "KY", "PA", "TR", "AE"]
# Merchant categories treated as high risk.
HIGH_RISK_MERCHANT_CATEGORIES = ["Money Services", "Crypto Exchange", "Gaming", "Jewelry", "Pawn Shop"]

# Score range (inclusive) and default priority of each rule.
SCORE_RANGES = {
    "TM001": (70, 90),
    "TM002": (80, 95),
    "TM003": (82, 94),
    "TM004": (65, 85),
    "TM005": (70, 90),
    "TM006": (75, 95),
    "TM007": (68, 86),
    "TM008": (72, 92),
}

# The amount each rule turns on: the upper bound of TM001, the minimum of the others.
RULE_AMOUNTS = {
    "TM001": Decimal(10000),
    "TM003": Decimal(10000),
    "TM004": Decimal(10000),
    "TM006": Decimal(25000),
    "TM007": Decimal(1000),
    "TM008": Decimal(500),
}

# Scenario labels and the rule, priority they raise.
SCENARIO_RULES = {
    "Structuring": ("TM001", "High"),
    "Large Wire Transfer": ("TM006", "High"),
    "High Velocity Online Transfer": ("TM004", "Medium"),
}

TS = "transaction_timestamp"


def shape_alerts(hits: DataFrame, rule_id: str, priority: Column | str, keep_time: bool = False) -> DataFrame:
    """Alert rows for qualifying transactions of one rule, id ``<rule>_<transaction>``."""
    lo, hi = SCORE_RANGES[rule_id]
    prio = F.lit(priority) if isinstance(priority, str) else priority
    cols = [
        F.concat(F.lit(f"{rule_id}_"), F.col("transaction_id")).alias("alert_id"),
        "transaction_id",
        "customer_id",
        "account_id",
        F.lit(rule_id).alias("rule_id"),
        F.to_date(TS).alias("alert_date"),
        keyed_score(lo, hi, rule_id, F.col("transaction_id")).alias("alert_score"),
        prio.alias("priority"),
        F.lit("Open").alias("alert_status"),
    ]
    if keep_time:
        cols.append(F.col(TS).alias("_event_time"))
    return hits.select(*cols)


def is_structuring(low: float = 8500, high: float = 10000) -> Column:
    return (F.col("transaction_type") == "CASH_DEPOSIT") & F.col("amount").between(low, high)


def is_rapid_movement(min_amount: float = 10000) -> Column:
    return (F.col("transaction_type") == "ONLINE_TRANSFER") & (F.col("amount") >= min_amount)


def is_large_wire(min_amount: float = 25000) -> Column:
    return (F.col("transaction_type") == "WIRE_TRANSFER") & (F.col("amount") >= min_amount)


def is_large_purchase(min_amount: float = 500) -> Column:
    return (F.col("transaction_type") == "CARD_PURCHASE") & (F.col("amount") >= min_amount)


def tm001_structuring(txn: DataFrame, low: float = 8500, high: float = 10000, keep_time: bool = False) -> DataFrame:
    """Cash deposits just under the reporting threshold: low <= amount <= high."""
    hits = alertable(txn).where(is_structuring(low, high))
    return shape_alerts(hits, "TM001", "High", keep_time)


def tm002_geography(txn: DataFrame, countries: list[str] | None = None, keep_time: bool = False) -> DataFrame:
    """Transactions sent from or to a high-risk country."""
    countries = countries or HIGH_RISK_COUNTRIES
    hits = alertable(txn).where(
        F.col("origin_country").isin(countries) | F.col("destination_country").isin(countries)
    )
    return shape_alerts(hits, "TM002", "High", keep_time)


def previous_event_time(
    df: DataFrame,
    group_col: str,
    time_col: str,
    tie_col: str,
    bucket: str = "day",
    keep: Column | None = None,
) -> DataFrame:
    """Add ``_previous_time``: the time of the group's previous row in (time, tie) order.

    A plain window over ``group_col`` would put a hot account into one task. Instead the
    rows are windowed per (group, time bucket). Only the first row of a bucket has to look
    further back, to the last row of the group's previous non-empty bucket. A second window
    over these first and last rows (at most two per group and bucket) finds it, so the input
    is read once. ``keep`` filters the returned rows after the windows have seen all of them.
    """
    unit = {"day": None, "hour": "HOUR", "month": "MONTH"}[bucket]
    b = F.to_date(time_col) if unit is None else F.date_trunc(unit, time_col)
    in_bucket = Window.partitionBy(group_col, "_bucket").orderBy(time_col, tie_col)
    previous, following = F.col("_prev_in_bucket"), F.col("_next_in_bucket")
    rows = (
        df.withColumns({"_bucket": b, "_keep": F.lit(True) if keep is None else keep})
        .where(F.col(group_col).isNotNull() & F.col("_bucket").isNotNull())
        .withColumns({"_prev_in_bucket": F.lag(time_col).over(in_bucket), "_next_in_bucket": F.lead(time_col).over(in_bucket)})
        .where(F.col("_keep") | following.isNull())
    )
    # Of rows that are only there to be looked back at, the second shuffle takes no more than the time.
    rows = rows.withColumns({c: F.when(F.col("_keep"), F.col(c)) for c in df.columns if c not in (group_col, time_col)})
    # Rows between a bucket's first and last stay apart by bucket. NULL sorts first, and so does a bucket's first row.
    rows = rows.withColumn("_between", F.when(previous.isNotNull() & following.isNotNull(), F.col("_bucket")))
    across = Window.partitionBy(group_col, "_between").orderBy("_bucket", "_prev_in_bucket")
    return (
        rows.withColumn("_previous_time", F.coalesce(previous, F.lag(time_col).over(across)))
        .where("_keep")
        .select(*df.columns, "_previous_time")
    )


def tm003_dormant(
    txn: DataFrame, days: int = 180, min_amount: float = 10000, bucket: str = "day", keep_time: bool = False
) -> DataFrame:
    """Large transactions waking an account with no activity for ``days`` x 24 hours.

    The gap is to the account's previous transaction of any size and type, ordered by
    timestamp then id; an account's first transaction never fires. The amount test is
    applied after the gap is measured.
    """
    history = txn.where(F.col("account_id").isNotNull() & F.col(TS).isNotNull()).select(
        "transaction_id", "account_id", "customer_id", TS, "amount"
    )
    candidates = previous_event_time(
        history, "account_id", TS, "transaction_id", bucket, keep=F.col("amount") >= min_amount
    )
    previous = F.col("_previous_time")
    gap = F.make_dt_interval(F.lit(days))
    hits = alertable(candidates.where(previous.isNotNull() & (F.col(TS) >= previous + gap)))
    return shape_alerts(hits, "TM003", "High", keep_time)


def shared_devices(txn: DataFrame, min_customers: int = 3) -> DataFrame:
    """Devices seen with at least ``min_customers`` distinct customers over all history."""
    pairs = txn.where(F.col("device_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "device_id", "customer_id"
    ).distinct()
    return (
        pairs.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("customers_on_device"))
        .where(F.col("customers_on_device") >= min_customers)
    )


def tm004_rapid_movement(txn: DataFrame, min_amount: float = 10000, keep_time: bool = False) -> DataFrame:
    """Large online transfers: possible rapid movement of funds."""
    hits = alertable(txn).where(is_rapid_movement(min_amount))
    return shape_alerts(hits, "TM004", "Medium", keep_time)


def tm005_shared_device(
    txn: DataFrame, min_customers: int = 3, keep_time: bool = False, store: bool = False
) -> DataFrame:
    """Every transaction, old ones too, on a device used by ``min_customers`` or more.

    With ``store`` these devices are stored, so their size is known before the join is planned:
    a small set is broadcast and the transactions are not shuffled by device; a large one takes
    a shuffle join.
    """
    devices = shared_devices(txn, min_customers).select("device_id")
    if store:
        devices = materialize(devices)
    hits = alertable(txn).where(F.col("device_id").isNotNull()).join(devices, "device_id", "left_semi")
    return shape_alerts(hits, "TM005", "Medium", keep_time)


def tm006_large_wire(txn: DataFrame, min_amount: float = 25000, keep_time: bool = False) -> DataFrame:
    """Wire transfers of ``min_amount`` or more."""
    hits = alertable(txn).where(is_large_wire(min_amount))
    return shape_alerts(hits, "TM006", "High", keep_time)


def tm007_round_amount(txn: DataFrame, min_amount: float = 1000, keep_time: bool = False) -> DataFrame:
    """Round-dollar amounts (no cents) of ``min_amount`` or more; exact decimal test."""
    hits = alertable(txn).where((F.col("amount") >= min_amount) & (F.col("amount") % 1 == 0))
    return shape_alerts(hits, "TM007", "Medium", keep_time)


def risky_merchants(merchants: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Merchants rated High or trading in a high-risk category."""
    categories = categories or HIGH_RISK_MERCHANT_CATEGORIES
    return merchants.where(
        (F.col("merchant_risk_rating") == "High") | F.col("merchant_category").isin(categories)
    ).select("merchant_id", "merchant_risk_rating")


def tm008_risky_merchant(
    txn: DataFrame, merchants: DataFrame, min_amount: float = 500, keep_time: bool = False
) -> DataFrame:
    """Card purchases of ``min_amount`` or more at a risky merchant.

    Priority is High when the merchant is rated High, else Medium. Unknown merchants
    never qualify.
    """
    purchases = alertable(txn).where(is_large_purchase(min_amount))
    hits = purchases.join(risky_merchants(merchants), "merchant_id", "inner")
    priority = F.when(F.col("merchant_risk_rating") == "High", "High").otherwise("Medium")
    return shape_alerts(hits, "TM008", priority, keep_time)


def single_row_rule_alerts(
    txn: DataFrame, merchants: DataFrame, keep_time: bool = False, amounts: dict[str, Decimal] | None = None,
    verdicts: bool = False,
) -> DataFrame:
    """Alerts of the rules that look at one transaction at a time (all but TM003, TM005).

    Each transaction carries an array of the rules it trips, which is then exploded, so the
    input is scanned once for all six. A card purchase of 500 or more trips TM008 for now; after
    the explode, these hits are looked up among the risky merchants and dropped if the merchant
    is not there. Hits of the other rules match no merchant. If the risky merchants are too many
    to broadcast, each of these hits is shuffled by its own transaction, so they don't share one
    key, and transactions that trip nothing are not shuffled at all.
    ``amounts`` replaces entries of ``RULE_AMOUNTS``. With ``verdicts``, every transaction is
    returned, with its ``created_at``: a rule that it doesn't trip after all, or no rule at all,
    gives a row whose alert columns are NULL.
    """
    limits = RULE_AMOUNTS | (amounts or {})
    kind, amount = F.col("transaction_type"), F.col("amount")
    countries = HIGH_RISK_COUNTRIES

    def hit(cond: Column, rule_id: str, priority: str) -> Column:
        return F.when(cond, F.struct(F.lit(rule_id).alias("rule_id"), F.lit(priority).alias("priority")))

    purchase = (kind == "CARD_PURCHASE") & (amount >= limits["TM008"]) & F.col("merchant_id").isNotNull()
    hits = F.array_compact(
        F.array(
            hit((kind == "CASH_DEPOSIT") & amount.between(8500, limits["TM001"]), "TM001", "High"),
            hit(F.col("origin_country").isin(countries) | F.col("destination_country").isin(countries), "TM002", "High"),
            hit((kind == "ONLINE_TRANSFER") & (amount >= limits["TM004"]), "TM004", "Medium"),
            hit((kind == "WIRE_TRANSFER") & (amount >= limits["TM006"]), "TM006", "High"),
            hit((amount >= limits["TM007"]) & (amount % 1 == 0), "TM007", "Medium"),
            hit(purchase, "TM008", "Medium"),
        )
    )
    rule = F.col("_hit.rule_id")
    at_merchant = rule == "TM008"
    keys = ["transaction_id", "customer_id", "account_id", TS, F.col("merchant_id").alias("_merchant")]
    if verdicts:
        judged = F.when(can_alert() & F.col("transaction_id").isNotNull(), hits)
        exploded = txn.select(*keys, "created_at", F.explode_outer(judged).alias("_hit"))
    else:
        exploded = alertable(txn).select(*keys, F.explode(hits).alias("_hit"))
    exploded = exploded.withColumn("_merchant", F.when(at_merchant, F.col("_merchant")).otherwise(F.col("transaction_id")))
    found = exploded.join(
        risky_merchants(merchants), at_merchant & (F.col("_merchant") == F.col("merchant_id")), "left"
    )
    raised = ~at_merchant | F.col("merchant_id").isNotNull()
    score = F.lit(None).cast("decimal(8,2)")
    for rid, (lo, hi) in SCORE_RANGES.items():
        score = F.when(rule == rid, keyed_score(lo, hi, rid, F.col("transaction_id"))).otherwise(score)
    cols = [
        F.concat(rule, F.lit("_"), F.col("transaction_id")).alias("alert_id"),
        "transaction_id", "customer_id", "account_id",
        rule.alias("rule_id"),
        F.to_date(TS).alias("alert_date"),
        score.alias("alert_score"),
        F.when(F.col("merchant_risk_rating") == "High", "High").otherwise(F.col("_hit.priority")).alias("priority"),
        F.lit("Open").alias("alert_status"),
    ]
    if keep_time:
        cols.append(F.col(TS).alias("_event_time"))
    if not verdicts:
        return found.where(raised).select(*cols)
    rows = found.select(*cols, "created_at", raised.alias("_raised"))
    alert = [c for c in rows.columns if c not in ("transaction_id", "created_at", "_raised")]
    return rows.select("transaction_id", "created_at", *[F.when(F.col("_raised"), F.col(c)).alias(c) for c in alert])


def rule_hits(
    txn: DataFrame, merchants: DataFrame, keep_time: bool = False, amounts: dict[str, Decimal] | None = None
) -> DataFrame:
    """Alerts of all eight rules, one row per (rule, transaction) hit.

    ``amounts`` replaces entries of ``RULE_AMOUNTS``.
    """
    dormant = (RULE_AMOUNTS | (amounts or {}))["TM003"]
    return (
        single_row_rule_alerts(txn, merchants, keep_time, amounts)
        .unionByName(tm003_dormant(txn, min_amount=dormant, keep_time=keep_time))
        .unionByName(tm005_shared_device(txn, keep_time=keep_time, store=True))
    )


def catalogue_alerts(txn: DataFrame, merchants: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Hits of the rules that ``catalogue`` holds as Active, with its amounts and severities.

    A rule fires only on transactions dated from its effective to its expiry date, both
    included (NULL: no limit). Rules that the catalogue lacks, and rules it has but this
    module doesn't, raise nothing. Of repeated rows for a rule, one counts. At most one row
    for each of the eight rules is broadcast and read by the driver.
    """
    active = catalogue.where((F.col("status") == "Active") & F.col("rule_id").isin(list(SCORE_RANGES))).select(
        "rule_id", "threshold_value", "severity", "effective_date", "expiry_date"
    )
    one = active.groupBy("rule_id").agg(F.max(F.struct(*active.columns[1:])).alias("_rule"))
    amounts = {
        r["rule_id"]: r["_rule"]["threshold_value"] for r in one.collect() if r["_rule"]["threshold_value"] is not None
    }
    day = F.col("alert_date")
    in_force = (
        F.coalesce(day >= F.col("_rule.effective_date"), F.lit(True))
        & F.coalesce(day <= F.col("_rule.expiry_date"), F.lit(True))
    )
    hits = rule_hits(txn, merchants, amounts=amounts).join(F.broadcast(one), "rule_id").where(in_force)
    return hits.withColumn("priority", F.col("_rule.severity")).select(*ALERT_COLUMNS)


def scenario_label(txn: DataFrame) -> Column:
    """The scenario a transaction matches, or NULL: structuring, large wire, rapid online."""
    kind = F.col("transaction_type")
    amount = F.col("amount")
    return (
        F.when((kind == "CASH_DEPOSIT") & amount.between(8500, 10000), F.lit("Structuring"))
        .when((kind == "WIRE_TRANSFER") & (amount >= 25000), F.lit("Large Wire Transfer"))
        .when((kind == "ONLINE_TRANSFER") & (amount >= 10000), F.lit("High Velocity Online Transfer"))
    )


def label_scenarios(txn: DataFrame) -> DataFrame:
    """Set ``suspicious_flag`` and ``scenario_type`` on rows matching a scenario.

    Every row is returned. Matching rows get the flag and the scenario name; other rows
    keep their labels, with a NULL flag becoming false.
    """
    matched = txn.withColumn("_scenario", scenario_label(txn))
    return (
        matched.withColumn(
            "suspicious_flag",
            F.when(F.col("_scenario").isNotNull(), F.lit(True)).otherwise(
                F.coalesce(F.col("suspicious_flag"), F.lit(False))
            ),
        )
        .withColumn("scenario_type", F.coalesce(F.col("_scenario"), F.col("scenario_type")))
        .drop("_scenario")
    )


def scenario_alerts(labeled: DataFrame, existing: DataFrame) -> DataFrame:
    """New alerts for flagged transactions, with ``AL`` ids continuing ``existing``.

    The scenario picks rule, score range and priority; an unknown scenario gives NULL
    for all three. A (rule, transaction) pair that already has an alert is skipped
    (NULL rules compared null-safely, so a rerun adds nothing). Ids are AL + 10 digits,
    dense from 1 + the largest AL suffix, in order of timestamp then transaction id.
    """
    flagged = alertable(labeled.where(F.col("suspicious_flag")))
    rule = F.lit(None).cast("string")
    prio = F.lit(None).cast("string")
    score = F.lit(None).cast("decimal(8,2)")
    for name, (rid, p) in SCENARIO_RULES.items():
        lo, hi = SCORE_RANGES[rid]
        hit = F.col("scenario_type") == name
        rule = F.when(hit, F.lit(rid)).otherwise(rule)
        prio = F.when(hit, F.lit(p)).otherwise(prio)
        score = F.when(hit, keyed_score(lo, hi, rid, F.col("transaction_id"))).otherwise(score)
    candidates = flagged.select(
        "transaction_id", "customer_id", "account_id",
        rule.alias("rule_id"),
        F.to_date(TS).alias("alert_date"),
        score.alias("alert_score"),
        prio.alias("priority"),
        F.lit("Open").alias("alert_status"),
        F.col(TS).alias("_event_time"),
    )
    known = existing.select("rule_id", "transaction_id")
    fresh = candidates.join(
        known,
        candidates["rule_id"].eqNullSafe(known["rule_id"])
        & (candidates["transaction_id"] == known["transaction_id"]),
        "left_anti",
    )
    numbered = allocate_ids(
        fresh, existing, "alert_id", "AL", 10, ["_event_time", "transaction_id"]
    )
    return numbered.select(*ALERT_COLUMNS)


def claimed_pairs(existing: DataFrame) -> DataFrame:
    """What the alert history already holds, per (rule_id, transaction_id).

    ``_present``: an alert exists for the pair. ``_taken``: the id ``<rule>_<transaction>``
    is in use (rule ids hold no underscore, so an id splits at its first one). Both facts
    are keyed on the pair, so new hits meet the history in a single shuffle.
    """
    pair = existing.where(F.col("transaction_id").isNotNull()).select(
        "rule_id", "transaction_id", F.lit(True).alias("_present"), F.lit(None).cast("boolean").alias("_taken")
    )
    cut = F.instr(F.col("alert_id"), "_")
    by_id = existing.where(cut > 1).select(
        F.expr("substring(alert_id, 1, instr(alert_id, '_') - 1)").alias("rule_id"),
        F.expr("substring(alert_id, instr(alert_id, '_') + 1)").alias("transaction_id"),
        F.lit(None).cast("boolean").alias("_present"),
        F.lit(True).alias("_taken"),
    )
    return pair.unionByName(by_id).groupBy("rule_id", "transaction_id").agg(
        F.max("_present").alias("_present"), F.max("_taken").alias("_taken")
    )


def new_rule_alerts(
    txn: DataFrame, merchants: DataFrame, existing: DataFrame, whole_accounts: DataFrame | None = None
) -> DataFrame:
    """Hits of the eight rules whose (rule, transaction) pair has no alert yet.

    TM001, TM004 and TM006 get AL ids continuing the existing numbering (in order of
    time, transaction and rule); the others get ``<rule>_<transaction>``, unless that id is
    already taken, in which case they are numbered as AL ids too. New ids therefore never
    repeat an existing one. Only the rows that need an AL id go through the numbering;
    the hits are stored once so that both branches read the same rows. If ``txn`` is only a
    part of the feed, ``whole_accounts`` lists the accounts it holds entirely: the dormancy rule
    speaks for no others.
    """
    hits = rule_hits(txn, merchants, keep_time=True)
    if whole_accounts is not None:
        whole = whole_accounts.select("account_id", F.lit(True).alias("_whole")).distinct()
        hits = hits.join(whole, "account_id", "left").where((F.col("rule_id") != "TM003") | F.col("_whole")).drop("_whole")
    fresh = (
        hits.join(claimed_pairs(existing), ["rule_id", "transaction_id"], "left")
        .where(F.col("_present").isNull())
        .withColumn(
            "_numbered", F.col("rule_id").isin("TM001", "TM004", "TM006") | F.col("_taken").isNotNull()
        )
        .drop("_present", "_taken")
    )
    fresh = materialize(fresh)
    plain = fresh.where(~F.col("_numbered")).select(*ALERT_COLUMNS)
    numbered = allocate_ids(
        fresh.where(F.col("_numbered")).drop("alert_id"), existing, "alert_id", "AL", 10,
        ["_event_time", "transaction_id", "rule_id"],
    )
    return numbered.select(*ALERT_COLUMNS).unionByName(plain)


def all_alerts(txn: DataFrame, merchants: DataFrame, existing: DataFrame) -> DataFrame:
    """The alert table after a detection run: existing alerts unchanged plus new hits.

    Appending only ``new_rule_alerts`` gives the same table; a rerun adds nothing.
    """
    return existing.select(*ALERT_COLUMNS).unionByName(new_rule_alerts(txn, merchants, existing))
