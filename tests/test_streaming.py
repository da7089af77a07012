"""Streams agree with the batch rules and restart without duplicates."""

import datetime
import os
import shutil
from decimal import Decimal

from finguard.plans.common import current_transactions, load
from finguard.operators import rules
from finguard.streaming import rules as streaming
from tests.helpers import table, txn


def _ids(df):
    return sorted((r["rule_id"], r["transaction_id"]) for r in df.collect())


def test_rule_verdicts_follow_the_latest_version_across_batches(spark, scratch):
    feed = os.path.join(scratch, "feed")
    first = table(spark, "bank_transactions", [
        txn("T1", transaction_type="WIRE_TRANSFER", amount=Decimal("30000.00"),
            created_at=datetime.datetime(2024, 1, 2)),
        txn("T2", transaction_type="CASH_DEPOSIT", amount=Decimal("9000.50")),
    ])
    first.write.parquet(os.path.join(feed, "part1"))
    merchants = table(spark, "merchants", [{"merchant_id": "M1", "merchant_risk_rating": "High"}])
    verdicts, ckpt = os.path.join(scratch, "verdicts"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(first.schema).option("recursiveFileLookup", "true").parquet(feed)
    streaming.run_rule_verdicts(stream, merchants, verdicts, ckpt)
    assert _ids(streaming.current_rule_alerts(spark, verdicts)) == [("TM001", "T2"), ("TM006", "T1"), ("TM007", "T1")]
    # A later correction of T1 (made up for the test) loses its customer, so it raises nothing.
    correction = table(spark, "bank_transactions", [
        txn("T1", transaction_type="WIRE_TRANSFER", amount=Decimal("30000.00"), customer_id=None,
            created_at=datetime.datetime(2024, 3, 1)),
    ])
    correction.write.parquet(os.path.join(feed, "part2"))
    stream = spark.readStream.schema(first.schema).option("recursiveFileLookup", "true").parquet(feed)
    streaming.run_rule_verdicts(stream, merchants, verdicts, ckpt)
    assert _ids(streaming.current_rule_alerts(spark, verdicts)) == [("TM001", "T2")]
    # Restarting with nothing new changes nothing.
    streaming.run_rule_verdicts(stream, merchants, verdicts, ckpt)
    assert _ids(streaming.current_rule_alerts(spark, verdicts)) == [("TM001", "T2")]


def test_verdicts_of_odd_rows_and_purchases_in_one_pass(spark, scratch):
    """Made-up rows: purchases at safe merchants, rows without id or load time, and a later harmless version."""
    buy = {"transaction_type": "CARD_PURCHASE", "amount": Decimal("2000.00")}
    merchants = table(spark, "merchants", [
        {"merchant_id": "M1", "merchant_risk_rating": "High"}, {"merchant_id": "M2", "merchant_risk_rating": "Low"}])
    first = table(spark, "bank_transactions", [
        txn("T1", merchant_id="M1", **buy), txn("T2", merchant_id="M2", **buy), txn("T3", merchant_id="M1", **buy),
        txn("T4", customer_id=None, merchant_id="M1", **buy), txn("T5"), txn(None, merchant_id="M1", **buy),
        txn("T6", created_at=None, merchant_id="M1", **buy),
    ])
    correction = table(spark, "bank_transactions", [txn("T3", created_at=datetime.datetime(2024, 3, 1))])
    writer = streaming.RuleVerdictWriter(f"{scratch}/verdicts", merchants)
    for _ in range(2):  # replayed
        writer(first, 0)
        writer(correction, 1)
    assert _ids(streaming.current_rule_alerts(spark, f"{scratch}/verdicts")) == [("TM007", "T1"), ("TM007", "T2"), ("TM008", "T1")]
    log = spark.read.parquet(f"{scratch}/verdicts")
    assert {r[0] for r in log.where("batch_id = 0").select("transaction_id").collect()} == {"T1", "T2", "T3", "T4", "T5", "T6", None}
    assert log.where("alert_id IS NULL AND (customer_id IS NOT NULL OR alert_status IS NOT NULL)").count() == 0
    current = streaming.current_rule_alerts(spark, f"{scratch}/verdicts")
    assert current._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    verdicts = rules.single_row_rule_alerts(first, merchants, verdicts=True)
    assert verdicts._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD [transaction_id") == 1


def test_rule_stream_restart_adds_nothing(spark, sf_small, scratch):
    merchants = load(spark, sf_small, "merchants")
    verdicts, ckpt = os.path.join(scratch, "verdicts"), os.path.join(scratch, "ckpt")
    batch = _ids(rules.single_row_rule_alerts(current_transactions(spark, sf_small), merchants))
    for _ in range(2):
        streaming.run_rule_verdicts(streaming.read_feed_stream(spark, sf_small), merchants, verdicts, ckpt)
        assert _ids(streaming.current_rule_alerts(spark, verdicts)) == batch


def test_dormancy_stream_matches_batch_in_one_pass(spark, sf_small, scratch):
    out, activity, ckpt = (os.path.join(scratch, n) for n in ("dormant", "activity", "ckpt"))
    streaming.run_dormancy(streaming.read_feed_stream(spark, sf_small), activity, out, ckpt)
    got = _ids(streaming.read_alerts(spark, out))
    assert got == _ids(rules.tm003_dormant(current_transactions(spark, sf_small)))


def test_dormancy_stream_measures_gaps_across_batches_and_ignores_late_postings(spark, scratch):
    day0 = datetime.datetime(2024, 1, 1, 9, 0, 0)

    def at(days):
        return day0 + datetime.timedelta(days=days)

    big = Decimal("20000.00")
    feed = os.path.join(scratch, "feed")
    out, activity, ckpt = (os.path.join(scratch, n) for n in ("dormant", "activity", "ckpt"))
    first = [
        txn("A1", account_id="A", transaction_timestamp=at(0)),
        txn("A2", account_id="A", transaction_timestamp=at(200), amount=big),
        txn("B1", account_id="B", transaction_timestamp=at(100)),
    ]
    schema = table(spark, "bank_transactions", first).schema

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(feed)
        streaming.run_dormancy(stream, activity, out, ckpt)

    table(spark, "bank_transactions", first).write.parquet(os.path.join(feed, "part1"))
    run()
    assert _ids(streaming.read_alerts(spark, out)) == [("TM003", "A2")]
    table(spark, "bank_transactions", [
        # A late posting older than A's known activity: it never fires, and it does not
        # shorten the gap of A3, which is only 100 days after A2.
        txn("A0", account_id="A", transaction_timestamp=at(10), amount=big),
        txn("A3", account_id="A", transaction_timestamp=at(300), amount=big),
        # B's previous posting is in the first batch, 400 days earlier.
        txn("B2", account_id="B", transaction_timestamp=at(500), amount=big),
    ]).write.parquet(os.path.join(feed, "part2"))
    run()
    assert _ids(streaming.read_alerts(spark, out)) == [("TM003", "A2"), ("TM003", "B2")]
    run()
    assert _ids(streaming.read_alerts(spark, out)) == [("TM003", "A2"), ("TM003", "B2")]


def test_shared_device_stream_backfills_older_transactions(spark, scratch):
    feed = os.path.join(scratch, "feed")
    rows = [txn("T1", device_id="D1", customer_id="CA"), txn("T2", device_id="D1", customer_id="CB")]
    table(spark, "bank_transactions", rows).write.parquet(os.path.join(feed, "part1"))
    history, alerts, ckpt = (os.path.join(scratch, n) for n in ("history", "alerts", "ckpt"))
    schema = table(spark, "bank_transactions", rows).schema

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(feed)
        streaming.run_shared_devices(stream, history, alerts, ckpt)

    run()
    assert not os.path.exists(alerts) or streaming.read_alerts(spark, alerts).count() == 0
    table(spark, "bank_transactions", [txn("T3", device_id="D1", customer_id="CC")]).write.parquet(
        os.path.join(feed, "part2")
    )
    run()
    assert _ids(streaming.read_alerts(spark, alerts)) == [("TM005", "T1"), ("TM005", "T2"), ("TM005", "T3")]
    table(spark, "bank_transactions", [txn("T4", device_id="D1", customer_id="CA")]).write.parquet(
        os.path.join(feed, "part3")
    )
    run()
    assert [t for _, t in _ids(streaming.read_alerts(spark, alerts))] == ["T1", "T2", "T3", "T4"]
    shutil.rmtree(scratch, ignore_errors=True)


def test_postings_delivered_again_raise_nothing_new(spark, scratch):
    """The rows are made up: every batch sends all earlier postings again, and a later version of each."""
    day0 = datetime.datetime(2023, 1, 1, 9, 0, 0)
    steps = [(0, "CA"), (200, "CB"), (400, "CC"), (500, "CD"), (700, "CA")]
    postings = [
        txn(f"T{i}", account_id="A", device_id="D1", customer_id=customer, amount=Decimal("20000.00"),
            transaction_timestamp=day0 + datetime.timedelta(days=days))
        for i, (days, customer) in enumerate(steps)
    ]
    dormant = streaming.DormancyBatchWriter(f"{scratch}/activity", f"{scratch}/dormant", compact_every=2)
    shared = streaming.SharedDeviceBatchWriter(f"{scratch}/history", f"{scratch}/shared")
    for number in range(len(postings)):
        later = [{**p, "created_at": datetime.datetime(2026, 1, 1 + number)} for p in postings[: number + 1]]
        batch = table(spark, "bank_transactions", postings[: number + 1] + later)
        for _ in range(2 if number == 2 else 1):  # the third batch is replayed
            dormant(batch, number)
            shared(batch, number)
    assert [t for _, t in _ids(streaming.read_alerts(spark, f"{scratch}/dormant"))] == ["T1", "T2", "T4"]
    assert [t for _, t in _ids(streaming.read_alerts(spark, f"{scratch}/shared"))] == ["T0", "T1", "T2", "T3", "T4"]
    activity = spark.read.parquet(f"{scratch}/activity")
    assert activity.where("batch_id = 4").count() == 1
