"""Continuous detection over the posting feed.

* ``RuleVerdictWriter``: the single-row rules through ``foreachBatch``. Each batch
  writes, for the latest version of every transaction id it saw, that version's rule
  hits (possibly none) to a verdict log keyed by batch id. ``current_rule_alerts``
  resolves the log: a transaction's alerts are those of its newest version, so a later
  correction replaces what an earlier version raised. No state is kept in the stream.
* ``DormancyBatchWriter``: the dormant-account rule through ``foreachBatch``, with each
  account's latest activity kept in a table (the state) that is compacted regularly.
  Gaps inside a batch use the batch rule's per-(account, day) windows, so a hot account
  never lands in one task.
* ``SharedDeviceBatchWriter``: shared-device alerts through ``foreachBatch``. A
  device's older transactions must be alerted when it reaches its third customer, so
  each batch appends the device rows it sees to a history table and its new
  (device, customer) pairs to a pairs table; customers are counted from the pairs, and
  the history is read back only for devices that reach the threshold in that batch.
  Every write is keyed by batch id, so a replayed batch overwrites its own output and
  the result stays exactly-once.

No stream remembers transaction ids. Each batch is deduped by itself; a posting that a later
batch delivers again is no newer than its account's activity, and shared-device alerts are
checked against those already raised.

All take the stream as read with the feed's schema and run with a checkpoint, so a
restart resumes without duplicate or lost alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finguard.functions.hashing import keyed_score
from finguard.operators.rules import SCORE_RANGES, previous_event_time, single_row_rule_alerts
from finguard.operators.transactions import latest_per_transaction
from finguard.schemas import ALERT_COLUMNS, ALERTS, BANK_TRANSACTIONS
from finguard.sources.tables import table_path

TS = "transaction_timestamp"


def read_feed_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The posting feed as a stream, with its declared schema."""
    reader = spark.readStream.schema(BANK_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(location, "bank_transactions")
    if path.endswith(".parquet"):
        # A table stored as one file: name it as a glob, or the file becomes the
        # partition base path, which must be a folder.
        folder, name = path.rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


class RuleVerdictWriter:
    """``foreachBatch`` handler writing the single-row rules' verdicts per batch.

    The verdict log is partitioned by ``batch_id`` and written with dynamic partition
    overwrite, so a replayed batch replaces its own verdicts.
    """

    def __init__(self, verdicts: str, merchants: DataFrame):
        self.verdicts = verdicts
        self.merchants = merchants

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Hits and transactions without any come from one pass, so the batch is read and deduped once.
        verdicts = single_row_rule_alerts(latest_per_transaction(batch), self.merchants, verdicts=True)
        verdicts = verdicts.withColumn("batch_id", F.lit(batch_id).cast("long"))
        verdicts.write.mode("overwrite").partitionBy("batch_id").parquet(self.verdicts)


def current_rule_alerts(spark: SparkSession, verdicts: str) -> DataFrame:
    """The alerts of each transaction's newest version in the verdict log.

    Versions with the same load time are copies, so ties keep the latest batch.
    """
    newest = Window.partitionBy("transaction_id").orderBy(F.col("created_at").desc(), F.col("batch_id").desc())
    return (
        spark.read.parquet(verdicts)
        .withColumn("_rank", F.rank().over(newest))
        .where((F.col("_rank") == 1) & F.col("alert_id").isNotNull() & F.col("created_at").isNotNull())
        .select(*ALERT_COLUMNS)
    )


def run_rule_verdicts(stream: DataFrame, merchants: DataFrame, verdicts: str, checkpoint: str) -> None:
    """Drive the rule verdict handler until the stream has caught up."""
    query = (
        stream.writeStream.foreachBatch(RuleVerdictWriter(verdicts, merchants))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- dormancy -----------------------------------------------------------------------


class DormancyBatchWriter:
    """``foreachBatch`` handler raising TM003 alerts as postings arrive.

    The state is ``activity``: per batch, each account's latest posting (time and id) in
    that batch. Every ``compact_every``-th batch writes the latest posting of all accounts so
    far instead, and later batches read no further back than that. Within a batch the gap to the previous posting is measured with the
    batch rule's per-(account, day) windows, so a hot account is spread over many tasks.
    A posting is compared with the later of its previous posting in the batch and the
    latest activity of earlier batches; a posting older than activity already seen never
    fires, and an alert once raised is not withdrawn when a late posting fills the gap.
    Earlier activity is looked up only for accounts with a large posting in the batch.
    ``activity`` and ``alerts`` are partitioned by ``batch_id`` and written with dynamic
    partition overwrite, so a replayed batch replaces its own output.
    """

    def __init__(
        self, activity: str, alerts: str, days: int = 180, min_amount: float = 10000, compact_every: int = 20
    ):
        self.compact_every = compact_every
        self.activity = activity
        self.alerts = alerts
        self.days = days
        self.min_amount = min_amount

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        rows = latest_per_transaction(batch).where(F.col("account_id").isNotNull() & F.col(TS).isNotNull()).select(
            "transaction_id", "customer_id", "account_id", TS, "amount"
        )
        rows.persist()
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        latest = rows.groupBy("account_id").agg(
            F.max(F.struct(F.col(TS).alias("last_time"), F.col("transaction_id").alias("last_id"))).alias("_last")
        ).select("account_id", "_last.*", tag)
        # Appending nothing makes the folder before its first batch.
        latest.limit(0).write.mode("append").partitionBy("batch_id").parquet(self.activity)
        compacted = (batch_id - 1) // self.compact_every * self.compact_every
        before = spark.read.schema(latest.schema).parquet(self.activity).where(
            F.col("batch_id").between(compacted, batch_id - 1)
        )
        state = latest
        if batch_id % self.compact_every == 0:
            state = before.unionByName(latest).groupBy("account_id").agg(
                F.max(F.struct("last_time", "last_id")).alias("_last")
            ).select("account_id", "_last.*", tag)
        state.write.mode("overwrite").partitionBy("batch_id").parquet(self.activity)

        candidates = previous_event_time(
            rows, "account_id", TS, "transaction_id", keep=F.col("amount") >= self.min_amount
        )
        earlier = (
            before.join(candidates.select("account_id").distinct(), "account_id", "left_semi")
            .groupBy("account_id")
            .agg(F.max(F.struct(F.col("last_time").alias("t"), F.col("last_id").alias("id"))).alias("_seen"))
        )
        seen_time, seen_id = F.col("_seen.t"), F.col("_seen.id")
        previous = F.greatest(F.col("_previous_time"), seen_time)
        newer = seen_time.isNull() | (F.col(TS) > seen_time) | (
            (F.col(TS) == seen_time) & (F.col("transaction_id") > seen_id)
        )
        hits = candidates.join(earlier, "account_id", "left").where(
            previous.isNotNull()
            & (F.col(TS) >= previous + F.make_dt_interval(F.lit(self.days)))
            & F.col("customer_id").isNotNull()
            & newer
        )
        lo, hi = SCORE_RANGES["TM003"]
        alerts = hits.select(
            F.concat(F.lit("TM003_"), F.col("transaction_id")).alias("alert_id"),
            "transaction_id", "customer_id", "account_id",
            F.lit("TM003").alias("rule_id"),
            F.to_date(TS).alias("alert_date"),
            keyed_score(lo, hi, "TM003", F.col("transaction_id")).alias("alert_score"),
            F.lit("High").alias("priority"),
            F.lit("Open").alias("alert_status"),
            tag,
        )
        alerts.write.mode("overwrite").partitionBy("batch_id").parquet(self.alerts)
        rows.unpersist()


def run_dormancy(
    stream: DataFrame, activity: str, alerts: str, checkpoint: str,
    days: int = 180, min_amount: float = 10000,
) -> None:
    """Drive the dormancy handler until the stream has caught up."""
    handler = DormancyBatchWriter(activity, alerts, days, min_amount)
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- shared devices -----------------------------------------------------------------


class SharedDeviceBatchWriter:
    """``foreachBatch`` handler raising TM005 alerts as devices reach ``min_customers``.

    Three tables, each partitioned by ``batch_id`` and written with dynamic partition
    overwrite, so replaying a batch is harmless: ``history`` (the device postings),
    ``pairs`` (each distinct (device, customer) pair, under the batch that first saw it)
    and ``alerts``. Distinct customers are counted from the pairs of the devices a batch
    touches, which are far fewer than postings; the postings history is read only when
    some device reaches the threshold in this batch, to alert its older transactions.
    """

    def __init__(self, history: str, alerts: str, min_customers: int = 3, pairs: str | None = None):
        self.history = history
        self.alerts = alerts
        self.min_customers = min_customers
        self.pairs = pairs or f"{history.rstrip('/')}_pairs"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        rows = latest_per_transaction(batch).where(F.col("device_id").isNotNull()).select(
            "transaction_id", "customer_id", "account_id", "device_id", TS, tag
        )
        rows.write.mode("overwrite").partitionBy("batch_id").parquet(self.history)
        stored = spark.read.schema(rows.schema).parquet(self.history)
        rows = stored.where(F.col("batch_id") == batch_id)

        fresh = rows.where(F.col("customer_id").isNotNull()).select("device_id", "customer_id").distinct()
        tagged = fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
        # Appending nothing makes the folder before its first pairs; other read errors surface.
        tagged.limit(0).write.mode("append").partitionBy("batch_id").parquet(self.pairs)
        earlier = spark.read.schema(tagged.schema).parquet(self.pairs).where(F.col("batch_id") < batch_id)
        earlier = earlier.select("device_id", "customer_id")
        touched = rows.select("device_id").distinct()
        known = earlier.join(touched, "device_id", "left_semi").withColumn("_before", F.lit(True))
        added = fresh.join(known.select("device_id", "customer_id"), ["device_id", "customer_id"], "left_anti")
        counts = (
            known.unionByName(added.withColumn("_before", F.lit(False)))
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("_now"), F.count_if(F.col("_before")).alias("_before"))
        )
        counts = counts.persist()
        newly = counts.where((F.col("_now") >= self.min_customers) & (F.col("_before") < self.min_customers))
        already = counts.where(F.col("_before") >= self.min_customers)
        hits = rows.join(already.select("device_id"), "device_id", "left_semi")
        if not newly.isEmpty():
            older = stored.where(F.col("batch_id") <= batch_id)
            older = older.join(newly.select("device_id"), "device_id", "left_semi")
            hits = hits.unionByName(older.dropDuplicates(["transaction_id"]))
        hits = hits.where(
            F.col("customer_id").isNotNull() & F.col("account_id").isNotNull() & F.col(TS).isNotNull()
        )
        lo, hi = SCORE_RANGES["TM005"]
        alerts = hits.select(
            F.concat(F.lit("TM005_"), F.col("transaction_id")).alias("alert_id"),
            "transaction_id", "customer_id", "account_id",
            F.lit("TM005").alias("rule_id"),
            F.to_date(TS).alias("alert_date"),
            keyed_score(lo, hi, "TM005", F.col("transaction_id")).alias("alert_score"),
            F.lit("Medium").alias("priority"),
            F.lit("Open").alias("alert_status"),
            tag,
        )
        alerts.limit(0).write.mode("append").partitionBy("batch_id").parquet(self.alerts)
        raised = spark.read.schema(alerts.schema).parquet(self.alerts).where(F.col("batch_id") < batch_id)
        # Few of the earlier alerts are of this batch's transactions, so only these are compared.
        again = raised.select("alert_id").join(alerts.select("alert_id"), "alert_id", "left_semi")
        alerts = alerts.join(again, "alert_id", "left_anti").select(*alerts.columns)
        alerts.write.mode("overwrite").partitionBy("batch_id").parquet(self.alerts)
        added.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").partitionBy(
            "batch_id"
        ).parquet(self.pairs)
        counts.unpersist()


def run_shared_devices(
    stream: DataFrame, history: str, alerts: str, checkpoint: str, min_customers: int = 3,
) -> None:
    """Drive the shared-device handler until the stream has caught up."""
    handler = SharedDeviceBatchWriter(history, alerts, min_customers)
    query = (
        stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(path).select(*ALERT_COLUMNS)
