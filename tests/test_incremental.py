"""Detection on new feed files only, against detection on the whole feed. All rows are made up."""

import datetime
from decimal import Decimal

from finguard.operators import rules
from finguard.operators.transactions import latest_matching, latest_per_transaction
from finguard.plans import detection
from finguard.plans.common import load
from tests.helpers import table, txn


def _at(day, month=1):
    return datetime.datetime(2024, month, day, 12)


EARLIER = [
    txn("T1", account_id="A1", customer_id="C1", transaction_timestamp=_at(1)),
    txn("T2", account_id="A1", customer_id="C1", transaction_timestamp=_at(1, 9), amount=Decimal(20000)),
    txn("T3", account_id="A2", customer_id="C2", device_id="D1", transaction_timestamp=_at(1)),
    txn("T4", account_id="A3", customer_id="C3", device_id="D1", transaction_timestamp=_at(2)),
    txn("T5", account_id="A3", customer_id="C3", transaction_type="WIRE_TRANSFER", amount=Decimal(30000)),
    # Each of these two looks dormant when the account's other postings are left out.
    txn("T6", account_id="A3", customer_id="C3", transaction_timestamp=_at(5, 8)),
    txn("T7", account_id="A3", customer_id="C3", device_id="D2", transaction_timestamp=_at(6, 8), amount=Decimal(10001)),
]
LATER = [
    txn("N1", account_id="A4", customer_id="C4", device_id="D1", transaction_timestamp=_at(3)),
    txn("N2", account_id="A1", customer_id="C1", transaction_timestamp=_at(1, 12), amount=Decimal(9000), transaction_type="CASH_DEPOSIT"),
    txn("N3", account_id="A2", customer_id="C2", device_id="D2", transaction_timestamp=_at(1, 11), amount=Decimal(50000)),
    txn("T5", account_id="A3", customer_id="C3", amount=Decimal(10), created_at=_at(9)),
]
MERCHANTS = [{"merchant_id": "M1", "merchant_risk_rating": "Low"}]


def _pairs(frame):
    return sorted((r.rule_id, r.transaction_id, r.alert_id) for r in frame.collect())


def test_new_files_raise_what_the_whole_feed_would(spark, scratch, monkeypatch):
    folder, target = f"{scratch}/in", f"{scratch}/alerts"
    table(spark, "alerts", []).write.parquet(f"{folder}/alerts.parquet")
    table(spark, "merchants", MERCHANTS).write.parquet(f"{folder}/merchants.parquet")
    table(spark, "bank_transactions", EARLIER).coalesce(1).write.parquet(f"{folder}/bank_transactions.parquet")
    read = []
    real = rules.new_rule_alerts
    monkeypatch.setattr(rules, "new_rule_alerts", lambda t, *rest: read.append(t.count()) or real(t, *rest))
    before = detection.all_alerts(spark, folder, target)
    before = spark.createDataFrame(before.collect(), before.schema)
    assert ("TM006", "T5") in [p[:2] for p in _pairs(before)]

    table(spark, "bank_transactions", [txn("X", account_id="A9", device_id="D9"), *LATER]).coalesce(1).write.mode("append").parquet(
        f"{folder}/bank_transactions.parquet")
    whole = latest_per_transaction(load(spark, folder, "bank_transactions"))
    expected = before.unionByName(real(whole, load(spark, folder, "merchants"), before))
    after = detection.all_alerts(spark, folder, target)
    assert _pairs(after) == _pairs(expected)
    assert {("TM005", "T3"), ("TM003", "N3"), ("TM001", "N2")} <= {p[:2] for p in _pairs(after)}

    # Nothing new: no rule runs. A file about one other account: only its rows are read.
    detection.all_alerts(spark, folder, target)
    assert len(read) == 2
    table(spark, "bank_transactions", [txn("Y", account_id="A9", amount=Decimal(2000))]).coalesce(1).write.mode("append").parquet(
        f"{folder}/bank_transactions.parquet")
    assert ("TM007", "Y", "TM007_Y") in _pairs(detection.all_alerts(spark, folder, target))
    assert read[2] == 2

    # Merchants rated anew concern old purchases, so the whole feed is read again.
    table(spark, "merchants", [{"merchant_id": "M1", "merchant_risk_rating": "High"}]).write.mode("overwrite").parquet(f"{folder}/merchants.parquet")
    detection.all_alerts(spark, folder, target)
    detection.all_alerts(spark, folder, target)
    assert read[3:] == [len(EARLIER) + len(LATER) + 1]


def test_only_the_latest_version_counts(spark):
    feed = table(spark, "bank_transactions", [*EARLIER, *LATER])
    assert [r.transaction_id for r in latest_matching(feed, rules.is_large_wire()).collect()] == []
    assert [r.transaction_id for r in latest_matching(table(spark, "bank_transactions", EARLIER), rules.is_large_wire()).collect()] == ["T5"]
