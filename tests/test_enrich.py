"""Enrichment rules on hand-built rows."""

import datetime
from decimal import Decimal

from finguard.operators import enrich
from tests.helpers import rows_of, table


def test_loan_schedule_month_ends_and_clamping(spark):
    loans = table(spark, "loans", [
        {"loan_id": "L1", "customer_id": "C1", "origination_date": datetime.date(2025, 8, 31),
         "original_balance": Decimal("3600.00"), "term_months": 36},
        {"loan_id": "L2", "customer_id": "C2", "origination_date": datetime.date(2024, 1, 31),
         "original_balance": Decimal("100.00"), "term_months": 3},
        {"loan_id": "L3", "customer_id": "C3", "origination_date": datetime.date(2026, 5, 1),
         "original_balance": Decimal("100.00"), "term_months": 12},
        {"loan_id": "L4", "customer_id": "C4", "origination_date": None, "original_balance": Decimal("1.00"),
         "term_months": 12},
        {"loan_id": "L5", "customer_id": "C5", "origination_date": datetime.date(2020, 1, 1),
         "original_balance": Decimal("1.00"), "term_months": 0},
    ])
    out = enrich.loan_schedule(loans)
    l1 = rows_of(out.where("loan_id = 'L1'"), "payment_number", "payment_due_date", "due_amount")
    assert l1 == [
        (1, datetime.date(2025, 8, 31), Decimal("100.00")),
        (2, datetime.date(2025, 9, 30), Decimal("100.00")),
        (3, datetime.date(2025, 10, 31), Decimal("100.00")),
        (4, datetime.date(2025, 11, 30), Decimal("100.00")),
    ]
    l2 = rows_of(out.where("loan_id = 'L2'"), "payment_due_date")
    assert l2[:3] == [(datetime.date(2024, 1, 31),), (datetime.date(2024, 2, 29),), (datetime.date(2024, 3, 31),)]
    assert len(l2) == 23
    assert out.where("loan_id = 'L2'").first()["due_amount"] == Decimal("33.33")
    assert out.where("loan_id = 'L3'").count() == 1
    assert out.where("loan_id IN ('L4', 'L5')").count() == 0


def test_kyc_and_card_bands(spark):
    customers = table(spark, "customers", [
        {"customer_id": "C1", "income_band": "<30K"}, {"customer_id": "C2", "income_band": None},
        {"customer_id": "C3", "income_band": "150K+"},
    ])
    kyc = rows_of(enrich.kyc_expected_activity(customers), "customer_id", "expected_monthly_income",
                  "expected_volume_low", "expected_volume_high")
    assert kyc[0] == ("C1", Decimal("2083.33"), Decimal("1250.00"), Decimal("4583.33"))
    assert kyc[1] == ("C2", Decimal("5000.00"), Decimal("3000.00"), Decimal("11000.00"))
    accounts = table(spark, "accounts", [
        {"account_id": "A1", "customer_id": "C1", "account_type": "Credit Card"},
        {"account_id": "A2", "customer_id": "C2", "account_type": "Credit Card"},
        {"account_id": "A3", "customer_id": "C3", "account_type": "Savings"},
        {"account_id": "A4", "customer_id": "C9", "account_type": "Credit Card"},
    ])
    got = rows_of(enrich.card_limit_bands(accounts, customers), "account_id", "limit_min", "limit_max")
    assert got == [("A1", Decimal("500.00"), Decimal("2500.00")), ("A2", Decimal("1000.00"), Decimal("5000.00"))]


def test_merchant_tier(spark):
    merchants = table(spark, "merchants", [
        {"merchant_id": "M1", "merchant_category": "Gaming", "merchant_country": "US", "merchant_risk_rating": "Low"},
        {"merchant_id": "M2", "merchant_category": "Grocery", "merchant_country": "RU", "merchant_risk_rating": "High"},
        {"merchant_id": "M3", "merchant_category": None, "merchant_country": None, "merchant_risk_rating": None},
    ])
    got = rows_of(enrich.merchant_risk_tier(merchants), "merchant_id", "elevated", "rating_floor", "rating_consistent")
    assert got == [("M1", True, "Medium", False), ("M2", True, "Medium", True), ("M3", False, "Low", None)]
