"""Reference-data enrichment: loan schedules, expected activity, risk tiers and limits."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finguard.operators.rules import HIGH_RISK_COUNTRIES, HIGH_RISK_MERCHANT_CATEGORIES

# Annual income assumed for each income band, lowest band first; unknown bands 60,000.
ANNUAL_INCOME_BY_BAND = {
    "<30K": Decimal("25000"),
    "30K-50K": Decimal("40000"),
    "50K-75K": Decimal("62500"),
    "75K-100K": Decimal("87500"),
    "100K-150K": Decimal("125000"),
    "150K+": Decimal("180000"),
}
ANNUAL_INCOME_DEFAULT = Decimal("60000")
# Expected monthly volume as multiples of monthly income.
VOLUME_LOW_FACTOR = Decimal("0.6")
VOLUME_HIGH_FACTOR = Decimal("2.2")

# Credit-card limit range by income band, lowest band first; unknown bands 1,000-5,000.
CARD_LIMITS_BY_BAND = {
    "<30K": (Decimal("500"), Decimal("2500")),
    "30K-50K": (Decimal("1000"), Decimal("5000")),
    "50K-75K": (Decimal("2000"), Decimal("8000")),
    "75K-100K": (Decimal("5000"), Decimal("12000")),
    "100K-150K": (Decimal("8000"), Decimal("20000")),
    "150K+": (Decimal("15000"), Decimal("35000")),
}
CARD_LIMITS_DEFAULT = (Decimal("1000"), Decimal("5000"))

RATING_ORDER = ["Low", "Medium", "High"]


def _lookup(key: Column, mapping: dict, default) -> Column:
    out = F.lit(default)
    for k, v in mapping.items():
        out = F.when(key == k, F.lit(v)).otherwise(out)
    return out


def loan_schedule(
    loans: DataFrame, as_of: datetime.date | str = "2025-12-31", max_months: int = 36
) -> DataFrame:
    """Monthly due dates and equal principal instalments for each loan.

    n = calendar months from origination to ``as_of`` (days ignored), clamped to
    [1, max_months]; payment m (from 0) is due ``m`` months after origination, always
    counted from the origination date, so month ends stay month ends. No interest.
    """
    if isinstance(as_of, str):
        as_of = datetime.date.fromisoformat(as_of)
    orig = F.col("origination_date")
    months = F.lit(as_of.year * 12 + as_of.month) - (F.year(orig) * 12 + F.month(orig))
    n = F.least(F.greatest(months, F.lit(1)), F.lit(max_months))
    usable = loans.where(
        orig.isNotNull() & F.col("original_balance").isNotNull() & (F.col("term_months") > 0)
    )
    due = F.round(F.col("original_balance") / F.col("term_months"), 2).cast("decimal(18,2)")
    return usable.select(
        "loan_id", "customer_id", "origination_date", due.alias("due_amount"),
        F.explode(F.sequence(F.lit(0), n - 1)).alias("_m"),
    ).select(
        "loan_id", "customer_id",
        (F.col("_m") + 1).cast("int").alias("payment_number"),
        F.add_months("origination_date", F.col("_m")).alias("payment_due_date"),
        "due_amount",
    )


def kyc_expected_activity(customers: DataFrame) -> DataFrame:
    """Expected monthly income and volume range from the customer's income band."""
    annual = _lookup(F.col("income_band"), ANNUAL_INCOME_BY_BAND, ANNUAL_INCOME_DEFAULT)
    monthly = F.round(annual / F.lit(Decimal(12)), 2)
    return customers.select(
        "customer_id", monthly.cast("decimal(18,2)").alias("expected_monthly_income")
    ).select(
        "customer_id", "expected_monthly_income",
        F.round(F.col("expected_monthly_income") * F.lit(VOLUME_LOW_FACTOR), 2).cast("decimal(18,2)").alias(
            "expected_volume_low"
        ),
        F.round(F.col("expected_monthly_income") * F.lit(VOLUME_HIGH_FACTOR), 2).cast("decimal(18,2)").alias(
            "expected_volume_high"
        ),
    )


def _tiered(df: DataFrame, id_col: str, elevated: Column, rating_col: str) -> DataFrame:
    elevated = F.coalesce(elevated, F.lit(False))
    floor = F.when(elevated, "Medium").otherwise("Low")
    ceiling = F.when(elevated, "High").otherwise("Medium")
    rating = F.col(rating_col)
    consistent = F.when(
        rating.isNotNull(),
        F.when(elevated, rating.isin("Medium", "High")).otherwise(rating.isin("Low", "Medium")),
    )
    return df.select(
        id_col, elevated.alias("elevated"), floor.alias("rating_floor"), ceiling.alias("rating_ceiling"),
        consistent.alias("rating_consistent"),
    )


def merchant_risk_tier(merchants: DataFrame) -> DataFrame:
    """Elevated merchants (risky category or country) belong in Medium-High, others Low-Medium."""
    elevated = F.col("merchant_category").isin(HIGH_RISK_MERCHANT_CATEGORIES) | F.col("merchant_country").isin(
        HIGH_RISK_COUNTRIES
    )
    return _tiered(merchants, "merchant_id", elevated, "merchant_risk_rating")


def ip_risk_tier(ips: DataFrame) -> DataFrame:
    """IP addresses located in a high-risk country belong in Medium-High, others Low-Medium."""
    return _tiered(ips, "ip_id", F.col("ip_country").isin(HIGH_RISK_COUNTRIES), "risk_rating")


def card_limit_bands(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Allowed credit-limit range for each credit-card account from its owner's income band."""
    cards = accounts.where(F.col("account_type") == "Credit Card").select("account_id", "customer_id")
    owned = cards.join(customers.select("customer_id", "income_band"), "customer_id", "inner")
    lows = {k: v[0] for k, v in CARD_LIMITS_BY_BAND.items()}
    highs = {k: v[1] for k, v in CARD_LIMITS_BY_BAND.items()}
    band = F.col("income_band")
    return owned.select(
        "account_id", "customer_id", "income_band",
        _lookup(band, lows, CARD_LIMITS_DEFAULT[0]).cast("decimal(18,2)").alias("limit_min"),
        _lookup(band, highs, CARD_LIMITS_DEFAULT[1]).cast("decimal(18,2)").alias("limit_max"),
    )


def kyc_activity_deviation(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's monthly transaction volume against the KYC expected range.

    ``txn`` holds one row per transaction id. Per customer and calendar month with
    activity: ``transaction_count``, ``monthly_volume`` (sum of amounts) and the expected
    range from the income band; ``deviation`` is Above Expected, Below Expected or
    Within Expected. Customers without a customer record fall back to the default band.
    """
    month = F.trunc(F.to_date("transaction_timestamp"), "MM")
    monthly = (
        txn.where(F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
        .groupBy("customer_id", month.alias("activity_month"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.coalesce(F.sum("amount"), F.lit(Decimal(0))).cast("decimal(28,2)").alias("monthly_volume"),
        )
    )
    expected = kyc_expected_activity(customers).select("customer_id", "expected_volume_low", "expected_volume_high")
    default_monthly = (ANNUAL_INCOME_DEFAULT / Decimal(12)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    low_default = (default_monthly * VOLUME_LOW_FACTOR).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    high_default = (default_monthly * VOLUME_HIGH_FACTOR).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    joined = monthly.join(expected, "customer_id", "left").select(
        "customer_id", "activity_month", "transaction_count", "monthly_volume",
        F.coalesce(F.col("expected_volume_low"), F.lit(low_default).cast("decimal(18,2)")).alias("expected_volume_low"),
        F.coalesce(F.col("expected_volume_high"), F.lit(high_default).cast("decimal(18,2)")).alias(
            "expected_volume_high"
        ),
    )
    volume = F.col("monthly_volume")
    return joined.withColumn(
        "deviation",
        F.when(volume > F.col("expected_volume_high"), "Above Expected")
        .when(volume < F.col("expected_volume_low"), "Below Expected")
        .otherwise("Within Expected"),
    )
