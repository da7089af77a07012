"""Detection rules on hand-built postings, boundaries and odd rows included."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from finguard.operators import rules
from finguard.operators.transactions import latest_per_transaction
from tests.helpers import rows_of, table, txn

D = Decimal
T0 = datetime.datetime(2024, 1, 1, 12, 0, 0)


def ids(df):
    return sorted(r["transaction_id"] for r in df.collect())


def test_structuring_bounds_are_inclusive(spark):
    t = table(spark, "bank_transactions", [
        txn("T1", transaction_type="CASH_DEPOSIT", amount=D("8499.99")),
        txn("T2", transaction_type="CASH_DEPOSIT", amount=D("8500.00")),
        txn("T3", transaction_type="CASH_DEPOSIT", amount=D("10000.00")),
        txn("T4", transaction_type="CASH_DEPOSIT", amount=D("10000.01")),
        txn("T5", transaction_type="cash_deposit", amount=D("9000.00")),
        txn("T6", transaction_type="CASH_DEPOSIT", amount=D("9000.00"), customer_id=None),
    ])
    out = rules.tm001_structuring(t)
    assert ids(out) == ["T2", "T3"]
    row = out.where("transaction_id = 'T2'").first()
    assert row["priority"] == "High" and row["alert_status"] == "Open"
    assert D("70") <= row["alert_score"] <= D("90")
    assert row["alert_date"] == T0.date()


def test_geography_null_country_matches_nothing(spark):
    t = table(spark, "bank_transactions", [
        txn("T1", origin_country=None, destination_country="RU"),
        txn("T2", origin_country=None, destination_country="US"),
        txn("T3", origin_country="RU", destination_country="NG"),
        txn("T4", origin_country=None, destination_country=None),
    ])
    out = rules.tm002_geography(t)
    assert ids(out) == ["T1", "T3"]
    assert {r["alert_id"] for r in out.collect()} == {"TM002_T1", "TM002_T3"}


def test_dormancy_gap_is_exact_and_measured_before_amount(spark):
    day = datetime.timedelta(days=1)
    rows = [
        # A: exactly 180 days -> fires
        txn("A1", account_id="A1", transaction_timestamp=T0),
        txn("A2", account_id="A1", transaction_timestamp=T0 + 180 * day, amount=D("10000.00")),
        # B: one second short -> no alert
        txn("B1", account_id="B1", transaction_timestamp=T0),
        txn("B2", account_id="B1", transaction_timestamp=T0 + 180 * day - datetime.timedelta(seconds=1),
            amount=D("10000.00")),
        # C: first transaction never fires
        txn("C1", account_id="C1", transaction_timestamp=T0, amount=D("50000.00")),
        # D: a small purchase the day before closes the gap
        txn("D1", account_id="D1", transaction_timestamp=T0),
        txn("D2", account_id="D1", transaction_timestamp=T0 + 179 * day, amount=D("5.00")),
        txn("D3", account_id="D1", transaction_timestamp=T0 + 180 * day, amount=D("10000.00")),
        # E: previous row has no customer but still counts as activity; same-time tie by id
        txn("E1", account_id="E1", transaction_timestamp=T0, customer_id=None),
        txn("E2", account_id="E1", transaction_timestamp=T0 + 200 * day, amount=D("20000.00")),
        txn("E3", account_id="E1", transaction_timestamp=T0 + 200 * day, amount=D("20000.00")),
    ]
    out = rules.tm003_dormant(table(spark, "bank_transactions", rows))
    assert ids(out) == ["A2", "E2"]


def test_dormancy_buckets_agree_with_a_plain_window(spark, sf_small):
    from finguard.plans.common import current_transactions
    from pyspark.sql import Window

    t = current_transactions(spark, sf_small)
    got = set(ids(rules.tm003_dormant(t, bucket="day")))
    assert got == set(ids(rules.tm003_dormant(t, bucket="month")))
    w = Window.partitionBy("account_id").orderBy("transaction_timestamp", "transaction_id")
    plain = (
        t.where(F.col("account_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
        .withColumn("prev", F.lag("transaction_timestamp").over(w))
        .where(
            F.col("customer_id").isNotNull() & (F.col("amount") >= 10000) & F.col("prev").isNotNull()
            & (F.col("transaction_timestamp") >= F.col("prev") + F.expr("INTERVAL 180 DAYS"))
        )
    )
    assert got == set(ids(plain))


def test_previous_time_on_odd_rows(spark):
    """Rows are made up: several a day, same times, repeated rows, and rows without account or time."""
    hour, day = datetime.timedelta(hours=1), datetime.timedelta(days=1)
    times = {
        "A": [("1", T0), ("2", T0 + hour), ("3", T0 + hour), ("4", T0 + 2 * hour), ("5", T0 + 3 * day), ("5", T0 + 3 * day), ("6", T0 + 9 * day)],
        "B": [("7", T0), (None, T0 + day)],
        None: [("8", T0), ("9", T0 + day)],
    }
    rows = [(a, i, t, n) for a, own in times.items() for n, (i, t) in enumerate(own)] + [("A", "0", None, 0)]
    df = spark.createDataFrame(rows, "account string, id string, at timestamp, n int")

    def found(**more):
        return sorted((r["account"], r["n"], r["_previous_time"]) for r in rules.previous_event_time(df, "account", "at", "id", **more).collect())

    expected = [("A", n, times["A"][n - 1][1] if n else None) for n in range(7)] + [("B", 0, None), ("B", 1, T0)]
    # Either of two equal rows may come first, so only their times are compared.
    plain = sorted((a, times[a][n][1], p or datetime.datetime.min) for a, n, p in expected)
    for bucket in ("hour", "day", "month"):
        assert sorted((a, times[a][n][1], p or datetime.datetime.min) for a, n, p in found(bucket=bucket)) == plain
    assert found(keep=F.col("n") == 3) == [("A", 3, T0 + hour)]
    assert found(keep=F.when(F.col("n") == 6, True)) == [("A", 6, T0 + 3 * day)]
    assert rules.previous_event_time(df.limit(0), "account", "at", "id").count() == 0


def test_shared_device_needs_three_distinct_customers(spark):
    t = table(spark, "bank_transactions", [
        txn("T1", device_id="D1", customer_id="CA"),
        txn("T2", device_id="D1", customer_id="CA"),
        txn("T3", device_id="D1", customer_id="CB"),
        txn("T4", device_id="D2", customer_id="CA"),
        txn("T5", device_id="D2", customer_id="CB"),
        txn("T6", device_id="D2", customer_id="CC"),
        txn("T7", device_id=None, customer_id="CA"),
        txn("T8", device_id=None, customer_id="CB"),
        txn("T9", device_id=None, customer_id="CC"),
    ])
    assert ids(rules.tm005_shared_device(t)) == ["T4", "T5", "T6"]


def test_amount_rules_at_their_bounds(spark):
    t = table(spark, "bank_transactions", [
        txn("O1", transaction_type="ONLINE_TRANSFER", amount=D("9999.99")),
        txn("O2", transaction_type="ONLINE_TRANSFER", amount=D("10000.00")),
        txn("W1", transaction_type="WIRE_TRANSFER", amount=D("24999.99")),
        txn("W2", transaction_type="WIRE_TRANSFER", amount=D("25000.00")),
        txn("R1", amount=D("999.00")),
        txn("R2", amount=D("1000.00")),
        txn("R3", amount=D("1000.01")),
        txn("R4", amount=D("1234.00")),
    ])
    assert ids(rules.tm004_rapid_movement(t)) == ["O2"]
    assert ids(rules.tm006_large_wire(t)) == ["W2"]
    assert ids(rules.tm007_round_amount(t)) == ["O2", "R2", "R4", "W2"]


def test_risky_merchant_priority_and_unknown_merchants(spark):
    merchants = table(spark, "merchants", [
        {"merchant_id": "M1", "merchant_category": "Grocery", "merchant_risk_rating": "High"},
        {"merchant_id": "M2", "merchant_category": "Gaming", "merchant_risk_rating": "Low"},
        {"merchant_id": "M3", "merchant_category": "Gaming", "merchant_risk_rating": "High"},
        {"merchant_id": "M4", "merchant_category": "Grocery", "merchant_risk_rating": None},
    ])
    t = table(spark, "bank_transactions", [
        txn("T1", transaction_type="CARD_PURCHASE", merchant_id="M1", amount=D("500.00")),
        txn("T2", transaction_type="CARD_PURCHASE", merchant_id="M2", amount=D("500.00")),
        txn("T3", transaction_type="CARD_PURCHASE", merchant_id="M3", amount=D("499.99")),
        txn("T4", transaction_type="CARD_PURCHASE", merchant_id="M9", amount=D("900.00")),
        txn("T5", transaction_type="CARD_PURCHASE", merchant_id="M4", amount=D("900.00")),
    ])
    out = rules.tm008_risky_merchant(t, merchants)
    assert rows_of(out, "transaction_id", "priority") == [("T1", "High"), ("T2", "Medium")]
    single = rules.single_row_rule_alerts(t, merchants).where("rule_id = 'TM008'")
    assert rows_of(single, "transaction_id", "priority") == [("T1", "High"), ("T2", "Medium")]


def test_merchant_hits_beside_other_hits_and_odd_merchants(spark):
    """Made-up rows: a merchant listed twice counts twice, and ids of transactions and merchants may be equal."""
    merchants = table(spark, "merchants", [
        {"merchant_id": i, "merchant_category": "Gaming", "merchant_risk_rating": r}
        for i, r in [("M1", "High"), ("M2", "Low"), ("M2", "High"), ("T4", "High"), (None, "High")]
    ])
    buy = {"transaction_type": "CARD_PURCHASE", "amount": D("2000.00")}
    t = table(spark, "bank_transactions", [
        txn("T1", merchant_id="M1", **buy),
        txn("T2", merchant_id="M2", **{**buy, "amount": D("500.50")}),
        txn("T3", merchant_id=None, **buy),
        txn("T4", merchant_id="M9", **buy),
        txn("T5", merchant_id="M1", amount=D("3000.00")),
        txn("T6", merchant_id="M1", **{**buy, "customer_id": None}),
    ])
    expected = [
        ("TM007", "T1", "Medium"), ("TM007", "T3", "Medium"), ("TM007", "T4", "Medium"), ("TM007", "T5", "Medium"),
        ("TM008", "T1", "High"), ("TM008", "T2", "High"), ("TM008", "T2", "Medium"),
    ]
    assert rows_of(rules.single_row_rule_alerts(t, merchants), "rule_id", "transaction_id", "priority") == expected
    assert rules.single_row_rule_alerts(t, merchants.limit(0)).where("rule_id = 'TM008'").count() == 0


def test_dedupe_keeps_latest_version(spark):
    t = table(spark, "bank_transactions", [
        txn("T1", created_at=datetime.datetime(2024, 1, 2), transaction_status="Posted"),
        txn("T1", created_at=datetime.datetime(2024, 1, 2), transaction_status="Posted"),
        txn("T1", created_at=datetime.datetime(2024, 3, 1), transaction_status="Reversed"),
        txn("T2"),
    ])
    out = latest_per_transaction(t)
    assert rows_of(out, "transaction_id", "transaction_status") == [("T1", "Reversed"), ("T2", None)]


def test_every_scenario_match_is_labelled(spark):
    t = table(spark, "bank_transactions", [
        txn("T1", transaction_type="CASH_DEPOSIT", amount=D("9000.00")),
        txn("T2", transaction_type="CASH_DEPOSIT", amount=D("9100.00")),
        txn("T3", transaction_type="WIRE_TRANSFER", amount=D("30000.00"), suspicious_flag=None),
        txn("T4", suspicious_flag=None, scenario_type=None),
        txn("T5", suspicious_flag=True, scenario_type="Manual Referral"),
    ])
    out = rules.label_scenarios(t)
    assert rows_of(out, "transaction_id", "suspicious_flag", "scenario_type") == [
        ("T1", True, "Structuring"), ("T2", True, "Structuring"), ("T3", True, "Large Wire Transfer"),
        ("T4", False, None), ("T5", True, "Manual Referral"),
    ]


def test_scenario_alerts_continue_numbering_and_rerun_adds_nothing(spark):
    t = table(spark, "bank_transactions", [
        txn("T1", transaction_type="CASH_DEPOSIT", amount=D("9000.00"), transaction_timestamp=T0),
        txn("T2", transaction_type="WIRE_TRANSFER", amount=D("30000.00"),
            transaction_timestamp=T0 - datetime.timedelta(days=1)),
        txn("T3", suspicious_flag=True, scenario_type="Manual Referral"),
    ])
    existing = table(spark, "alerts", [
        {"alert_id": "AL0000000007", "transaction_id": "T9", "rule_id": "TM001"},
        {"alert_id": "TM002_T1", "transaction_id": "T1", "rule_id": "TM002"},
    ])
    labeled = rules.label_scenarios(t)
    new = rules.scenario_alerts(labeled, existing)
    got = rows_of(new, "alert_id", "transaction_id", "rule_id")
    assert got == [("AL0000000008", "T2", "TM006"), ("AL0000000009", "T1", "TM001"), ("AL0000000010", "T3", None)]
    again = rules.scenario_alerts(labeled, existing.unionByName(new))
    assert again.count() == 0


def test_all_alerts_rerun_adds_nothing(spark, sf_small):
    from finguard.plans.common import current_transactions, load

    t = current_transactions(spark, sf_small)
    merchants = load(spark, sf_small, "merchants")
    existing = load(spark, sf_small, "alerts")
    built = rules.all_alerts(t, merchants, existing)
    first = spark.createDataFrame(built.collect(), built.schema)
    assert first.select("alert_id").distinct().count() == first.count()
    assert first.count() >= existing.count()
    second = rules.new_rule_alerts(t, merchants, first)
    assert second.count() == 0
    hits = rules.rule_hits(t, merchants).select("rule_id", "transaction_id")
    assert hits.join(first, ["rule_id", "transaction_id"], "left_anti").count() == 0


def test_new_rule_alerts_skip_known_pairs_and_renumber_taken_ids(spark):
    t = table(spark, "bank_transactions", [
        # Round amount: TM007 on each.
        txn("T1", amount=D("2000.00"), transaction_timestamp=T0),
        txn("T2", amount=D("3000.00"), transaction_timestamp=T0 + datetime.timedelta(hours=1)),
        txn("T3", amount=D("4000.00"), transaction_timestamp=T0 + datetime.timedelta(hours=2)),
        # Large wire: TM006 (numbered) and TM007.
        txn("T4", transaction_type="WIRE_TRANSFER", amount=D("30000.00"),
            transaction_timestamp=T0 + datetime.timedelta(hours=3)),
    ])
    merchants = table(spark, "merchants", [])
    existing = table(spark, "alerts", [
        # T1's TM007 pair is known; T2's plain id is held by an unrelated alert.
        {"alert_id": "AL0000000041", "transaction_id": "T1", "rule_id": "TM007"},
        {"alert_id": "TM007_T2", "transaction_id": "T9", "rule_id": "TM002"},
    ])
    new = rules.new_rule_alerts(t, merchants, existing)
    assert rows_of(new, "alert_id", "transaction_id", "rule_id") == [
        ("AL0000000042", "T2", "TM007"),
        ("AL0000000043", "T4", "TM006"),
        ("TM007_T3", "T3", "TM007"),
        ("TM007_T4", "T4", "TM007"),
    ]
    assert rules.new_rule_alerts(t, merchants, existing.unionByName(new)).count() == 0


def test_all_alerts_job_appends_in_place_on_rerun(spark, sf_small, scratch):
    from finguard.plans import detection

    target = f"{scratch}/alerts"
    first = detection.all_alerts(spark, sf_small, target=target).count()
    second = detection.all_alerts(spark, sf_small, target=target)
    assert second.count() == first
    assert second.select("alert_id").distinct().count() == first
