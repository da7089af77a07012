"""Plan checks: work stays in the JVM, scans are pruned, no Cartesian products, and
no window over a fact table runs in a single partition."""

import re
from decimal import Decimal

import pytest

from finguard.plans import detection, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [detection.tm003_dormant, detection.tm005_shared_device, detection.tm008_risky_merchant,
     reports.kpi_top_customers
     ],
)
def test_no_python_or_cartesian(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_dormancy_window_is_salted_by_day(spark, sf_small):
    plan = _plan(detection.tm003_dormant(spark, sf_small))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows, plan
    # The per-row window is keyed by account and day; only the first and last rows of
    # each day are windowed by account alone.
    assert any("_bucket" in w for w in windows)


def test_dormancy_rule_reads_its_input_once(spark, sf_small):
    from finguard.operators import rules
    from finguard.plans.common import load

    assert _logical(rules.tm003_dormant(load(spark, sf_small, "bank_transactions"))).count("Relation [") == 1


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = reports.kpi_by_type(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    cols = set(re.findall(r"(\w+):", schema))
    assert cols == {"transaction_id", "transaction_type", "amount", "created_at"}


@pytest.mark.parametrize(
    "job", [detection.tm001_structuring, detection.tm004_rapid_movement, detection.tm006_large_wire, detection.tm008_risky_merchant])
def test_amounts_are_filtered_by_the_scan(spark, sf_small, job):
    df = job(spark, sf_small)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = re.findall(r"PushedFilters: (.*)", plan)
    assert any("GreaterThanOrEqual(amount," in filters for filters in pushed), pushed


def test_full_rows_are_shuffled_for_repeated_ids_only(spark, sf_small):
    from finguard.plans import quality

    lines = _logical(quality.dq_key_violations(spark, sf_small)).split("\n")
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert all("Aggregate [transaction_id" in line for line in lines[join:] if "Aggregate" in line)


def test_no_single_partition_exchange_over_transactions(spark, sf_small):
    for job in (detection.tm003_dormant, detection.tm005_shared_device, reports.customer_features):
        df = job(spark, sf_small)
        assert "SinglePartition" not in _plan(df)


def _logical(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_card_purchases_meet_the_merchants(spark, sf_small):
    from finguard.operators import rules
    from finguard.plans.common import current_transactions, load

    df = rules.single_row_rule_alerts(current_transactions(spark, sf_small), load(spark, sf_small, "merchants"))
    lines = _logical(df).split("\n")
    joins = [i for i, line in enumerate(lines) if "Join" in line]
    assert len(joins) == 1 and "merchant_id" in lines[joins[0]]
    below = "\n".join(lines[joins[0]:])
    feed_scan = below.index("Relation [transaction_id")
    assert "CARD_PURCHASE" in below[:feed_scan]


def test_single_row_rules_read_the_postings_once(spark, sf_small):
    from finguard.operators import rules
    from finguard.plans.common import load

    df = rules.single_row_rule_alerts(load(spark, sf_small, "bank_transactions"), load(spark, sf_small, "merchants"))
    assert _logical(df).count("Relation [transaction_id") == 1


def test_few_shared_devices_do_not_move_the_postings(spark):
    from finguard.operators import rules
    from tests.helpers import rows_of, table, txn

    used = [("D1", "CA"), ("D1", "CB"), ("D1", "CC"), ("D1", None), ("D2", "CA"), (None, "CA"), (None, "CB"), (None, "CC")]
    feed = table(spark, "bank_transactions", [txn(f"T{i}", device_id=d, customer_id=c) for i, (d, c) in enumerate(used)])
    hits = rules.rule_hits(feed, table(spark, "merchants", [])).where("rule_id = 'TM005'")
    assert rows_of(hits, "transaction_id") == [("T0",), ("T1",), ("T2",)]
    alone = rules.tm005_shared_device(feed, store=True)
    assert rows_of(alone, "transaction_id") == [("T0",), ("T1",), ("T2",)]
    assert "Exchange hashpartitioning" not in _plan(alone)


def test_feed_accounts_are_checked_as_distinct_ids(spark, sf_small):
    from finguard.operators import transactions
    from finguard.plans.common import load

    df = transactions.validate_feed(load(spark, sf_small, "bank_transactions"), load(spark, sf_small, "accounts"))
    lines = _logical(df).split("\n")
    # The feed's ids are made distinct before they meet the accounts.
    inner = [i for i, line in enumerate(lines) if "Join" in line][1]
    below = "\n".join(lines[inner:])
    assert below.index("Aggregate [account_id") < below.index("Relation [transaction_id")


def test_orphan_counts_collapse_keys_before_the_join(spark, sf_small):
    from finguard.operators import quality
    from finguard.plans.common import load

    df = quality.orphan_summary(
        "alerts.customer_id -> customers.customer_id", load(spark, sf_small, "alerts"), "customer_id",
        load(spark, sf_small, "customers"), "customer_id",
    )
    lines = _logical(df).split("\n")
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[join:])
    assert below.index("Aggregate [customer_id") < below.index("Relation [alert_id")


def test_few_unknown_accounts_do_not_move_the_feed(spark):
    from finguard.operators import transactions
    from tests.helpers import rows_of, table, txn

    feed = table(spark, "bank_transactions", [txn("T1"), txn("T2", account_id="A9"), txn("T3", account_id=None)])
    clean, quarantine = transactions.ingest_transactions(feed, table(spark, "accounts", [{"account_id": "A000000001"}]))
    assert rows_of(clean, "transaction_id") == [("T1",)]
    assert rows_of(quarantine, "transaction_id", "reject_reason") == [("T2", "unknown account_id"), ("T3", "missing account_id")]
    assert "SortMergeJoin" not in quarantine._jdf.queryExecution().sparkPlan().toString()
