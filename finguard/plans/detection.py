"""Detection jobs: the eight rules, scenario labelling and the alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finguard.operators import networks, rules
from finguard.operators.transactions import latest_per_transaction, touched_by
from finguard.plans.common import (
    DEDUPED_FEED_SQL,
    current_matching,
    current_transactions,
    load,
    maintained_table,
    sql_score,
    write_and_read,
)
from finguard.session import materialize, scratch_path
from finguard.sources.tables import append_rows, table_files


# Feed columns the eight rules read.
RULE_INPUT_COLUMNS = [
    "transaction_id", "account_id", "customer_id", "merchant_id", "device_id", "transaction_timestamp",
    "transaction_type", "amount", "origin_country", "destination_country",
]


def tm001_structuring(spark: SparkSession, folder: str) -> DataFrame:
    return rules.tm001_structuring(current_matching(spark, folder, rules.is_structuring()))


def tm002_geography(spark: SparkSession, folder: str) -> DataFrame:
    return rules.tm002_geography(current_transactions(spark, folder))


def tm003_dormant(spark: SparkSession, folder: str) -> DataFrame:
    """Dormant-account alerts over the current transactions.

    The deduped history is stored before the rule's windows, so that a lost executor reads it
    again instead of deduplicating the feed again.
    """
    history = current_transactions(spark, folder).select(
        "transaction_id", "account_id", "customer_id", "transaction_timestamp", "amount"
    )
    return rules.tm003_dormant(materialize(history))


def tm004_rapid_movement(spark: SparkSession, folder: str) -> DataFrame:
    return rules.tm004_rapid_movement(current_matching(spark, folder, rules.is_rapid_movement()))


def tm005_shared_device(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on shared devices. The rule reads its input twice, so it is deduped once and stored."""
    postings = current_transactions(spark, folder).where("device_id IS NOT NULL AND customer_id IS NOT NULL").select(
        "transaction_id", "account_id", "customer_id", "device_id", "transaction_timestamp"
    )
    return rules.tm005_shared_device(materialize(postings))


def tm006_large_wire(spark: SparkSession, folder: str) -> DataFrame:
    return rules.tm006_large_wire(current_matching(spark, folder, rules.is_large_wire()))


def tm007_round_amount(spark: SparkSession, folder: str) -> DataFrame:
    return rules.tm007_round_amount(current_transactions(spark, folder))


def tm008_risky_merchant(spark: SparkSession, folder: str) -> DataFrame:
    purchases = current_matching(spark, folder, rules.is_large_purchase())
    return rules.tm008_risky_merchant(purchases, load(spark, folder, "merchants"))


def label_scenarios(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Label the current transactions and write the labelled snapshot."""
    labeled = rules.label_scenarios(current_transactions(spark, folder))
    return write_and_read(labeled, "labeled_transactions", target).select(
        "transaction_id", "suspicious_flag", "scenario_type"
    )


def scenario_alerts(spark: SparkSession, folder: str) -> DataFrame:
    labeled = rules.label_scenarios(current_transactions(spark, folder))
    return rules.scenario_alerts(labeled, load(spark, folder, "alerts"))


def all_alerts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run all eight rules and append the new alerts to the alert table at ``target``.

    On the first run ``target`` is seeded with the folder's alert history; later runs read
    the table in place and append only new alerts, so the history is never rewritten and
    a rerun appends nothing.

    Beside it, ``<target>-inputs`` records which feed files have been processed. While these are
    unchanged, a run reads new files and the accounts and devices they touch, and raises the same
    alerts as a run over the whole feed. A changed or removed file, or a change of the risky
    merchants, makes the next run read everything again.
    """
    path = (target or scratch_path(spark, "alerts")).rstrip("/")
    stored = maintained_table(spark, path, load(spark, folder, "alerts"))
    merchants = load(spark, folder, "merchants")
    record = maintained_table(spark, f"{path}-inputs", spark.createDataFrame([], "run long, input string, version string"))
    run, inputs, arrived = unprocessed_inputs(record, _detection_inputs(spark, folder, merchants))
    feed = load(spark, folder, "bank_transactions").select(*RULE_INPUT_COLUMNS, "created_at")
    accounts = None
    if arrived is not None:
        if not arrived:
            return spark.read.schema(stored.schema).parquet(path)
        feed, accounts = touched_by(feed, spark.read.schema(feed.schema).parquet(*arrived))
    # Three rule families read the deduped feed; dedupe it once and share it.
    txn = materialize(latest_per_transaction(feed).select(*RULE_INPUT_COLUMNS))
    new = rules.new_rule_alerts(txn, merchants, stored, accounts)
    # The numbering checkpoints the new rows, so appending does not disturb their plan.
    append_rows(new, path)
    # Recorded last: after an interruption the files are processed again, which adds nothing.
    append_rows(inputs.select(F.lit(run).alias("run"), "input", "version"), f"{path}-inputs")
    return spark.read.schema(stored.schema).parquet(path)


def _detection_inputs(spark: SparkSession, folder: str, merchants: DataFrame) -> DataFrame:
    """What alerts depend on: the feed's files, and the risky merchants as one more input."""
    risky = rules.risky_merchants(merchants).agg(
        F.lit("merchants").alias("input"),
        F.concat_ws(" ", F.count(F.lit(1)), F.sum(F.xxhash64("merchant_id", "merchant_risk_rating").cast("decimal(20,0)"))).alias("version"))
    return table_files(spark, folder, "bank_transactions").unionByName(risky)


def unprocessed_inputs(record: DataFrame, inputs: DataFrame) -> tuple[int, DataFrame, list[str] | None]:
    """The number to record a run under, the inputs to record, and the new files among them.

    The files are None if everything must be read: on the first run, or when an input that the
    record's latest number lists has changed or gone. Only paths of new files reach the driver.
    """
    last = record.agg(F.max("run")).first()[0]
    inputs = materialize(inputs)
    if last is None:
        return 1, inputs, None
    known = record.where(F.col("run") == last).select("input", "version")
    if not known.join(inputs, ["input", "version"], "left_anti").isEmpty():
        return last + 1, inputs, None
    new = materialize(inputs.join(known, ["input", "version"], "left_anti"))
    return last, new, [r["input"] for r in new.collect()]


def catalogue_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the house's own rule catalogue, whether or not alerted before."""
    txn = materialize(current_transactions(spark, folder).select(*RULE_INPUT_COLUMNS))
    return rules.catalogue_alerts(txn, load(spark, folder, "merchants"), load(spark, folder, "alert_rules"))


def customer_communities(spark: SparkSession, folder: str) -> DataFrame:
    return networks.customer_communities(current_transactions(spark, folder), load(spark, folder, "sar_reports"))


def structuring_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return networks.structuring_patterns(current_transactions(spark, folder))


def rapid_movement_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return networks.rapid_movement_patterns(current_transactions(spark, folder))


def network_centrality(spark: SparkSession, folder: str) -> DataFrame:
    return networks.network_centrality(current_transactions(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the rule jobs return.

RAPID_MOVEMENT_PATTERNS_SQL = f"""
WITH f AS (SELECT * FROM ({DEDUPED_FEED_SQL}) WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL),
p AS (
  SELECT d.transaction_id, d.customer_id, d.transaction_timestamp, d.amount, t.amount AS moved, t.transaction_timestamp AS moved_at,
         sum(t.amount) OVER (PARTITION BY d.transaction_id ORDER BY t.transaction_timestamp) AS total
  FROM f d JOIN f t ON d.customer_id = t.customer_id
   AND t.transaction_timestamp BETWEEN d.transaction_timestamp AND d.transaction_timestamp + INTERVAL 168 HOUR
  WHERE d.transaction_type = 'CASH_DEPOSIT' AND d.amount >= 5000
    AND t.transaction_type IN ('ACH_TRANSFER', 'WIRE_TRANSFER', 'ONLINE_TRANSFER') AND t.amount > 0
)
SELECT transaction_id, customer_id, transaction_timestamp, amount, count(*) AS transfer_count,
       CAST(sum(moved) AS DECIMAL(28,2)) AS transferred_amount, min(moved_at) FILTER (total >= amount) AS moved_out_at
FROM p GROUP BY ALL HAVING sum(moved) >= amount
"""

STRUCTURING_PATTERNS_SQL = f"""
WITH d AS (
  SELECT * FROM ({DEDUPED_FEED_SQL}) WHERE transaction_type = 'CASH_DEPOSIT' AND amount > 0 AND amount <= 10000
    AND customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
)
SELECT transaction_id, customer_id, transaction_timestamp, min(transaction_timestamp) OVER w AS window_start,
       count(*) OVER w AS deposit_count, count(DISTINCT account_id) OVER w AS account_count,
       sum(amount) OVER w AS window_amount
FROM d
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_timestamp
             RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND CURRENT ROW)
QUALIFY sum(amount) OVER w > 10000
"""

CUSTOMER_COMMUNITIES_SQL = f"""
WITH RECURSIVE p AS (
  SELECT DISTINCT customer_id, device_id FROM ({DEDUPED_FEED_SQL}) WHERE customer_id IS NOT NULL
),
e AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM p a JOIN p b ON a.device_id = b.device_id),
reach AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM p
  UNION SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a
),
c AS (SELECT a AS customer_id, min(b) AS community_id FROM reach GROUP BY 1),
g AS (
  SELECT community_id, count(DISTINCT c.customer_id) AS customer_count, count(DISTINCT device_id) AS device_count,
         count(DISTINCT CASE WHEN c.customer_id IN (SELECT customer_id FROM sar_reports WHERE customer_id IS NOT NULL)
                             THEN c.customer_id END) AS reported_customers
  FROM c JOIN p ON c.customer_id = p.customer_id GROUP BY 1
)
SELECT c.customer_id, community_id, customer_count, device_count, reported_customers FROM c JOIN g USING (community_id)
"""

# Plain PageRank rounds, so many that what remains of the start is below 1e-10.
NETWORK_CENTRALITY_SQL = f"""
WITH RECURSIVE t AS (SELECT * FROM ({DEDUPED_FEED_SQL}) WHERE customer_id IS NOT NULL),
l AS (
  SELECT DISTINCT 'Customer' AS a_type, customer_id AS a, 'Device' AS b_type, device_id AS b FROM t WHERE device_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'Customer', customer_id, 'Merchant', merchant_id FROM t WHERE merchant_id IS NOT NULL
),
e AS (SELECT * FROM l UNION ALL SELECT b_type, b, a_type, a FROM l),
v AS (SELECT a_type AS node_type, a AS node_id, count(*) AS degree, count(*) OVER () AS n FROM e GROUP BY 1, 2),
h AS (SELECT e.*, v.degree, v.n FROM e JOIN v ON e.a_type = v.node_type AND e.a = v.node_id),
r AS (
  SELECT 0 AS round, node_type, node_id, 1.0::DOUBLE / n AS score FROM v
  UNION ALL
  SELECT any_value(r.round) + 1, h.b_type, h.b, 0.15 / any_value(h.n) + 0.85 * sum(r.score / h.degree)
  FROM r JOIN h ON r.node_type = h.a_type AND r.node_id = h.a WHERE r.round < 150 GROUP BY h.b_type, h.b
)
SELECT node_type, node_id, degree, degree / (n - 1) AS degree_centrality, score AS pagerank_score
FROM v JOIN r USING (node_type, node_id) WHERE round = 150
"""

_ALERTABLE = (
    "customer_id IS NOT NULL AND account_id IS NOT NULL AND transaction_timestamp IS NOT NULL"
)


def _rule_sql(rule: str, where: str, priority: str, source: str = "t", joins: str = "") -> str:
    lo, hi = rules.SCORE_RANGES[rule]
    return f"""
WITH t AS ({DEDUPED_FEED_SQL})
SELECT '{rule}_' || t.transaction_id AS alert_id, t.transaction_id, t.customer_id, t.account_id,
       '{rule}' AS rule_id, CAST(t.transaction_timestamp AS DATE) AS alert_date,
       {sql_score(lo, hi, f"'{rule}'", 't.transaction_id')} AS alert_score,
       {priority} AS priority, 'Open' AS alert_status
FROM {source} {joins}
WHERE t.customer_id IS NOT NULL AND t.account_id IS NOT NULL AND t.transaction_timestamp IS NOT NULL
  AND ({where})
"""


_COUNTRIES = ", ".join(f"'{c}'" for c in rules.HIGH_RISK_COUNTRIES)
_CATEGORIES = ", ".join(f"'{c}'" for c in rules.HIGH_RISK_MERCHANT_CATEGORIES)

TM001_STRUCTURING_SQL = _rule_sql(
    "TM001", "t.transaction_type = 'CASH_DEPOSIT' AND t.amount BETWEEN 8500 AND 10000", "'High'"
)
TM002_GEOGRAPHY_SQL = _rule_sql(
    "TM002", f"t.origin_country IN ({_COUNTRIES}) OR t.destination_country IN ({_COUNTRIES})", "'High'"
)
TM003_DORMANT_SQL = f"""
WITH d AS ({DEDUPED_FEED_SQL}),
h AS (
  SELECT *, lag(transaction_timestamp) OVER (
      PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id) AS prev_ts
  FROM d WHERE account_id IS NOT NULL AND transaction_timestamp IS NOT NULL
)
SELECT 'TM003_' || transaction_id AS alert_id, transaction_id, customer_id, account_id,
       'TM003' AS rule_id, CAST(transaction_timestamp AS DATE) AS alert_date,
       {sql_score(82, 94, "'TM003'", 'transaction_id')} AS alert_score,
       'High' AS priority, 'Open' AS alert_status
FROM h
WHERE customer_id IS NOT NULL AND amount >= 10000 AND prev_ts IS NOT NULL
  AND prev_ts + INTERVAL 180 DAY <= transaction_timestamp
"""
TM004_RAPID_MOVEMENT_SQL = _rule_sql(
    "TM004", "t.transaction_type = 'ONLINE_TRANSFER' AND t.amount >= 10000", "'Medium'"
)
TM005_SHARED_DEVICE_SQL = f"""
WITH t AS ({DEDUPED_FEED_SQL}),
s AS (
  SELECT device_id FROM t WHERE device_id IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY device_id HAVING count(DISTINCT customer_id) >= 3
)
SELECT 'TM005_' || t.transaction_id AS alert_id, t.transaction_id, t.customer_id, t.account_id,
       'TM005' AS rule_id, CAST(t.transaction_timestamp AS DATE) AS alert_date,
       {sql_score(70, 90, "'TM005'", 't.transaction_id')} AS alert_score,
       'Medium' AS priority, 'Open' AS alert_status
FROM t JOIN s ON t.device_id = s.device_id
WHERE t.customer_id IS NOT NULL AND t.account_id IS NOT NULL AND t.transaction_timestamp IS NOT NULL
"""
TM006_LARGE_WIRE_SQL = _rule_sql(
    "TM006", "t.transaction_type = 'WIRE_TRANSFER' AND t.amount >= 25000", "'High'"
)
TM007_ROUND_AMOUNT_SQL = _rule_sql("TM007", "t.amount >= 1000 AND t.amount = floor(t.amount)", "'Medium'")
TM008_RISKY_MERCHANT_SQL = _rule_sql(
    "TM008",
    "t.transaction_type = 'CARD_PURCHASE' AND t.amount >= 500 AND "
    f"(m.merchant_risk_rating = 'High' OR m.merchant_category IN ({_CATEGORIES}))",
    "CASE WHEN m.merchant_risk_rating = 'High' THEN 'High' ELSE 'Medium' END",
    joins="JOIN merchants m ON t.merchant_id = m.merchant_id",
)

LABEL_SCENARIOS_SQL = f"""
WITH t AS ({DEDUPED_FEED_SQL}),
s AS (
  SELECT transaction_id, suspicious_flag, scenario_type,
    CASE WHEN transaction_type = 'CASH_DEPOSIT' AND amount BETWEEN 8500 AND 10000 THEN 'Structuring'
         WHEN transaction_type = 'WIRE_TRANSFER' AND amount >= 25000 THEN 'Large Wire Transfer'
         WHEN transaction_type = 'ONLINE_TRANSFER' AND amount >= 10000 THEN 'High Velocity Online Transfer'
    END AS scen
  FROM t
)
SELECT transaction_id,
       CASE WHEN scen IS NOT NULL THEN TRUE ELSE coalesce(suspicious_flag, FALSE) END AS suspicious_flag,
       coalesce(scen, scenario_type) AS scenario_type
FROM s
"""

SCENARIO_ALERTS_SQL = f"""
WITH t AS ({DEDUPED_FEED_SQL}),
s AS (
  SELECT *,
    CASE WHEN transaction_type = 'CASH_DEPOSIT' AND amount BETWEEN 8500 AND 10000 THEN 'Structuring'
         WHEN transaction_type = 'WIRE_TRANSFER' AND amount >= 25000 THEN 'Large Wire Transfer'
         WHEN transaction_type = 'ONLINE_TRANSFER' AND amount >= 10000 THEN 'High Velocity Online Transfer'
    END AS scen
  FROM t
),
l AS (
  SELECT transaction_id, customer_id, account_id, transaction_timestamp,
         coalesce(scen, scenario_type) AS scenario_type
  FROM s
  WHERE (scen IS NOT NULL OR coalesce(suspicious_flag, FALSE))
    AND {_ALERTABLE}
),
r AS (
  SELECT l.*,
    CASE scenario_type WHEN 'Structuring' THEN 'TM001' WHEN 'Large Wire Transfer' THEN 'TM006'
         WHEN 'High Velocity Online Transfer' THEN 'TM004' END AS rule_id
  FROM l
),
n AS (
  SELECT r.* FROM r
  WHERE NOT EXISTS (SELECT 1 FROM alerts a
                    WHERE a.transaction_id = r.transaction_id AND a.rule_id IS NOT DISTINCT FROM r.rule_id)
),
base AS (
  SELECT coalesce(max(CAST(substr(alert_id, 3) AS BIGINT)), 0) AS top
  FROM alerts WHERE regexp_full_match(alert_id, 'AL[0-9]{{10}}')
)
SELECT 'AL' || lpad(CAST(base.top + row_number() OVER (ORDER BY transaction_timestamp, transaction_id) AS VARCHAR), 10, '0') AS alert_id,
       transaction_id, customer_id, account_id, rule_id,
       CAST(transaction_timestamp AS DATE) AS alert_date,
       CASE rule_id WHEN 'TM001' THEN {sql_score(70, 90, "'TM001'", 'transaction_id')}
                    WHEN 'TM006' THEN {sql_score(75, 95, "'TM006'", 'transaction_id')}
                    WHEN 'TM004' THEN {sql_score(65, 85, "'TM004'", 'transaction_id')} END AS alert_score,
       CASE rule_id WHEN 'TM001' THEN 'High' WHEN 'TM006' THEN 'High' WHEN 'TM004' THEN 'Medium' END AS priority,
       'Open' AS alert_status
FROM n, base
"""
