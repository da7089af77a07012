"""Alert triage and the network's hubs. All rows are made up."""

import datetime
import random
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel

from finguard.operators.networks import dealt_by, network_centrality
from finguard.operators.triage import alert_outcomes, alert_traits, report_probability
from tests.helpers import rows_of, table, txn

ENDED = datetime.datetime(2025, 3, 1)


def _triage(spark, scratch, alerts, reported, undecided=()):
    """Triage where ``reported`` maps decided alerts to their outcome; ``undecided`` are under review."""
    reviews = [{"investigation_id": f"I{a}", "alert_id": a, "investigation_end": ENDED} for a in reported]
    reviews += [{"investigation_id": f"I{a}", "alert_id": a} for a in undecided]
    led = [a for a, yes in reported.items() if yes]
    outcomes = alert_outcomes(
        table(spark, "investigations", reviews),
        table(spark, "cases", [{"case_id": f"K{a}", "customer_id": "C1", "investigation_id": f"I{a}"} for a in led]),
        table(spark, "sar_reports", [{"sar_id": f"S{a}{i}", "case_id": f"K{a}"} for a in led for i in (1, 2)]))
    traits = alert_traits(
        table(spark, "alerts", alerts), table(spark, "bank_transactions", [txn("T1"), txn("T1")]),
        table(spark, "customers", [{"customer_id": "C1", "kyc_risk_rating": "High"}]))
    rows = report_probability(traits, outcomes, f"{scratch}/models").collect()
    assert len(rows) == len(alerts)
    return {r["alert_id"]: (r["reported"], r["report_probability"]) for r in rows}


def _alert(name, **kw):
    return {"alert_id": name, "transaction_id": "T1", "customer_id": "C1", "rule_id": "TM001", "alert_score": Decimal("80"), **kw}


def test_learns_rates_and_leaves_own_outcome_out(spark, scratch):
    draw = random.Random(3)
    alerts, reported = [], {}
    for i in range(600):
        rule = ["TM001", "TM002", None][i % 3]
        alerts.append(_alert(f"A{i}", rule_id=rule, alert_score=None if i % 50 == 0 else Decimal(draw.randint(60, 99))))
        reported[f"A{i}"] = draw.random() < {"TM001": 0.7, "TM002": 0.1, None: 0.3}[rule]
    found = _triage(spark, f"{scratch}/1", alerts, reported)
    for start in range(3):
        group = [found[f"A{i}"] for i in range(start, 600, 3)]
        assert sum(p for _, p in group) / 200 == pytest.approx(sum(r for r, _ in group) / 200, abs=0.03)

    # Reopening a review changes nothing about its own alert.
    open_again = {a: r for a, r in reported.items() if a != "A7"}
    again = _triage(spark, f"{scratch}/2", alerts, open_again, undecided=["A7"])
    assert again["A7"] == (None, pytest.approx(found["A7"][1], abs=1e-9))

    encoder = PipelineModel.load(f"{scratch}/1/models/encoder")
    model = LogisticRegressionModel.load(f"{scratch}/1/models/part-0")
    assert model.numFeatures == len(encoder.transform(alert_traits(
        table(spark, "alerts", alerts[:1]), table(spark, "bank_transactions", []), table(spark, "customers", []))).first()["traits"])


def test_few_outcomes_give_the_rate_of_the_other_alerts(spark, scratch):
    alerts = [_alert("A1"), _alert("A2"), _alert("A3", transaction_id="T9", customer_id="C9", rule_id=None)]
    found = _triage(spark, f"{scratch}/1", alerts, {"A1": True, "A2": False}, undecided=["A3"])
    assert found == {"A1": (True, 0.0), "A2": (False, 1.0), "A3": (None, 0.5)}
    alone = _triage(spark, f"{scratch}/2", alerts, {"A1": True})
    assert alone == {"A1": (True, None), "A2": (None, 1.0), "A3": (None, 1.0)}
    assert _triage(spark, f"{scratch}/3", [], {}) == {}


def test_centrality_equals_repeated_rounds(spark):
    draw = random.Random(5)
    links = {(f"C{draw.randint(0, 30)}", kind, f"X{draw.randint(0, 12)}") for _ in range(60) for kind in ("device_id", "merchant_id")}
    links |= {(f"C{i}", "merchant_id", "HUB") for i in range(31)} | {("APART", "device_id", "APART")}
    rows = [txn(f"T{i}", customer_id=c, **{kind: x}) for i, (c, kind, x) in enumerate(sorted(links))]
    rows += [txn("N1", customer_id=None, device_id="X1"), txn("N2", customer_id="NONE")]

    names = {"device_id": "Device", "merchant_id": "Merchant"}
    near = {}
    for c, kind, x in links:
        near.setdefault(("Customer", c), []).append((names[kind], x))
        near.setdefault((names[kind], x), []).append(("Customer", c))
    score = dict.fromkeys(near, 1 / len(near))
    for _ in range(200):
        score = {v: 0.15 / len(near) + 0.85 * sum(score[u] / len(near[u]) for u in near[v]) for v in near}

    got = network_centrality(table(spark, "bank_transactions", rows + rows[:3])).collect()
    assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in got} == {
        v: (len(near[v]), pytest.approx(len(near[v]) / (len(near) - 1)), pytest.approx(score[v], rel=1e-7)) for v in near}
    assert rows_of(network_centrality(table(spark, "bank_transactions", [txn("T1")])), "node_id") == []


def test_links_dealt_out_once_are_not_moved_by_joins(spark):
    links = spark.range(100).selectExpr("id % 7 AS customer", "id AS other")
    held = dealt_by(links, "customer")
    try:
        shares = spark.range(7).selectExpr("id AS customer", "id * 2 AS share").hint("merge")
        joined = held.join(shares, "customer")
        assert joined.count() == 100
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        above = plan[:plan.index("InMemoryRelation")]
        assert above.count("Exchange hashpartitioning") <= 1 and "Exchange hashpartitioning" not in above[:above.index("InMemoryTableScan")]
    finally:
        held.unpersist()
