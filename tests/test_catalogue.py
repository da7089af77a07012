"""Detection by a house's own rule catalogue."""

import datetime
from decimal import Decimal

from finguard.operators import rules
from tests.helpers import rows_of, table, txn


def test_catalogue_sets_rules_amounts_severities_and_dates(spark):
    def rule(rule_id, status="Active", **more):
        return {"rule_id": rule_id, "status": status, **more}

    catalogue = table(spark, "alert_rules", [
        rule("TM001", threshold_value=Decimal("9000.00"), severity="Low"),
        rule("TM006", "Retired", threshold_value=Decimal("1.00")),
        rule("TM007", effective_date=datetime.date(2024, 1, 1), expiry_date=datetime.date(2024, 1, 31), severity="High"),
        rule("TM099", severity="High"),
    ])
    feed = table(spark, "bank_transactions", [
        txn("T1", transaction_type="CASH_DEPOSIT", amount=Decimal("8999.50")),
        txn("T2", transaction_type="CASH_DEPOSIT", amount=Decimal("9000.01")),
        txn("T3", transaction_type="WIRE_TRANSFER", amount=Decimal("30000.50")),
        txn("T4", amount=Decimal("1000.00"), transaction_timestamp=datetime.datetime(2024, 1, 31, 23, 59)),
        txn("T5", amount=Decimal("1000.00"), transaction_timestamp=datetime.datetime(2024, 2, 1)),
    ])
    got = rules.catalogue_alerts(feed, table(spark, "merchants", []), catalogue)
    assert rows_of(got, "rule_id", "transaction_id", "priority") == [("TM001", "T1", "Low"), ("TM007", "T4", "High")]
