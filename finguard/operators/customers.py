"""Customer behaviour features, risk scores and the risk-band distribution."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finguard.functions.exact import exact_mean, pct, safe_ratio

# Risk-score weights: suspicious rows, wires, cash deposits, devices, destination countries.
RISK_WEIGHTS = {
    "suspicious_transaction_count": Decimal("10"),
    "wire_transfer_count": Decimal("1.5"),
    "cash_deposit_count": Decimal("1.2"),
    "unique_devices": Decimal("2"),
    "countries_transacted": Decimal("5"),
}
# Risk bands by raw score, first match wins: (lower bound, band).
RISK_BANDS = [(80, "Critical"), (60, "High"), (35, "Medium")]
RISK_BAND_DEFAULT = "Low"
# How reviewers read the score's parts.
RISK_DRIVERS = {
    "suspicious_transaction_count": "Suspicious Transactions",
    "wire_transfer_count": "Wire Transfers",
    "cash_deposit_count": "Cash Deposits",
    "unique_devices": "Devices",
    "countries_transacted": "Countries",
}


def customer_features(txn: DataFrame) -> DataFrame:
    """One behavioural row per transacting customer, from the deduped transactions.

    ``suspicious_transaction_count`` counts the scenario flag (NULL as false), not
    alerts; ``countries_transacted`` counts distinct destinations only.
    """
    kind = F.col("transaction_type")
    return (
        txn.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("amount").cast("decimal(28,2)").alias("total_transaction_amount"),
            exact_mean("amount", 6, 2, "decimal(22,6)").alias("average_transaction_amount"),
            F.max("amount").alias("maximum_transaction"),
            F.count_if(kind == "CASH_DEPOSIT").alias("cash_deposit_count"),
            F.count_if(kind == "WIRE_TRANSFER").alias("wire_transfer_count"),
            F.count_if(F.coalesce(F.col("suspicious_flag"), F.lit(False))).alias(
                "suspicious_transaction_count"
            ),
            F.countDistinct("device_id").alias("unique_devices"),
            F.countDistinct("merchant_id").alias("unique_merchants"),
            F.countDistinct("destination_country").alias("countries_transacted"),
            F.min("transaction_timestamp").alias("first_transaction"),
            F.max("transaction_timestamp").alias("last_transaction"),
        )
    )


def raw_risk_score(features: DataFrame):
    """The unbounded weighted sum, as an exact decimal."""
    total = None
    for col, weight in RISK_WEIGHTS.items():
        term = F.col(col).cast("decimal(20,0)") * F.lit(weight)
        total = term if total is None else total + term
    return total


def risk_band(raw) -> F.Column:
    band = F.lit(RISK_BAND_DEFAULT)
    for bound, name in reversed(RISK_BANDS):
        band = F.when(raw >= bound, F.lit(name)).otherwise(band)
    return band


def customer_risk_scores(features: DataFrame) -> DataFrame:
    """Score each customer: min(100, raw) to 2 places, banded on the raw score."""
    raw = raw_risk_score(features)
    return features.select(
        "customer_id",
        "suspicious_transaction_count",
        "wire_transfer_count",
        "cash_deposit_count",
        "unique_devices",
        "countries_transacted",
        F.round(F.least(F.lit(Decimal(100)), raw), 2).cast("decimal(10,2)").alias("calculated_risk_score"),
        risk_band(raw).alias("risk_band"),
    )


def customer_risk_history(txn: DataFrame) -> DataFrame:
    """Each customer's risk score at the end of every month with activity, and its largest parts.

    A device or country counts from the month in which the customer first used it, so running
    totals over monthly counts give the distinct numbers without looking back at older rows.
    ``txn`` is read three times; store it first if it is costly.
    """
    month = F.last_day("transaction_timestamp").alias("score_date")
    rows = txn.where(F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull()).select(
        "customer_id", month, "transaction_type", "suspicious_flag", "device_id", "destination_country"
    )
    monthly = rows.groupBy("customer_id", "score_date").agg(
        F.count_if("suspicious_flag").alias("suspicious_transaction_count"),
        F.count_if(F.col("transaction_type") == "WIRE_TRANSFER").alias("wire_transfer_count"),
        F.count_if(F.col("transaction_type") == "CASH_DEPOSIT").alias("cash_deposit_count"),
    )
    for value, name in (("device_id", "unique_devices"), ("destination_country", "countries_transacted")):
        first_seen = rows.where(F.col(value).isNotNull()).groupBy("customer_id", value).agg(
            F.min("score_date").alias("score_date")
        )
        added = first_seen.groupBy("customer_id", "score_date").agg(F.count(F.lit(1)).alias(name))
        monthly = monthly.join(added, ["customer_id", "score_date"], "left")
    to_date = Window.partitionBy("customer_id").orderBy("score_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly.select(
        "customer_id", "score_date", *[F.coalesce(F.sum(c).over(to_date), F.lit(0)).alias(c) for c in RISK_WEIGHTS]
    )
    # Sorting by (-part, place in the list) puts the largest part first and keeps ties in order.
    parts = F.array(*[
        F.struct((-F.col(c) * F.lit(weight)).cast("decimal(38,2)").alias("part"), F.lit(i).alias("place"),
                 F.lit(RISK_DRIVERS[c]).alias("driver"))
        for i, (c, weight) in enumerate(RISK_WEIGHTS.items())
    ])
    raw = raw_risk_score(totals)
    return totals.withColumn("_parts", F.array_sort(F.filter(parts, lambda p: p["part"] < 0))).select(
        "customer_id", "score_date", F.least(F.lit(Decimal(100)), raw).cast("decimal(8,2)").alias("risk_score"),
        risk_band(raw).alias("risk_band"),
        *[F.get("_parts", F.lit(i))["driver"].alias(f"top_risk_driver_{i + 1}") for i in range(3)],
    )


def customer_outcomes(alerts: DataFrame, links: DataFrame, sars: DataFrame) -> DataFrame:
    """Per customer with alerts: distinct alerts, linked cases and their reports.

    Follows the bridge path alerts -> case_alerts -> sar_reports.
    """
    joined = (
        alerts.select("customer_id", "alert_id")
        .join(links.select("alert_id", "case_id"), "alert_id", "left")
        .join(sars.select("case_id", "sar_id"), "case_id", "left")
    )
    return joined.groupBy("customer_id").agg(
        F.countDistinct("alert_id").alias("alert_count"),
        F.countDistinct("case_id").alias("case_count"),
        F.countDistinct("sar_id").alias("sar_count"),
    )


def customer_risk_distribution(
    scores: DataFrame, alerts: DataFrame, links: DataFrame, sars: DataFrame
) -> DataFrame:
    """Customers per risk band with their alert, case and report outcomes.

    The final window runs over at most four band rows.
    """
    outcomes = customer_outcomes(alerts, links, sars)
    per_customer = scores.select("customer_id", "risk_band", "calculated_risk_score").join(
        outcomes, "customer_id", "left"
    )
    bands = per_customer.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("customer_count"),
        exact_mean("calculated_risk_score", 2, 2).alias("_avg_score"),
        F.coalesce(F.sum("alert_count"), F.lit(0)).cast("long").alias("total_alerts"),
        F.coalesce(F.sum("case_count"), F.lit(0)).cast("long").alias("total_cases"),
        F.coalesce(F.sum("sar_count"), F.lit(0)).cast("long").alias("total_sars"),
    )
    everyone = F.sum("customer_count").over(Window.partitionBy())
    return bands.select(
        "risk_band",
        "customer_count",
        pct(F.col("customer_count"), everyone).alias("customer_population_pct"),
        F.col("_avg_score").cast("double").alias("average_risk_score"),
        "total_alerts",
        "total_cases",
        "total_sars",
        safe_ratio("total_alerts", "customer_count").alias("alerts_per_customer"),
        pct("total_cases", "total_alerts").alias("alert_to_case_conversion_rate"),
        pct("total_sars", "total_alerts").alias("alert_to_sar_conversion_rate"),
    )
