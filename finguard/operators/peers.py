"""How unusual a customer's activity is among customers of the same segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finguard.functions.sequence import middle_values
from finguard.session import materialize


def peer_deviation(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's monthly total per transaction type against their peers' median.

    Peers share the month, type and customer segment; customers without a segment form one.
    The deviation is the distance from the median in units of the peers' median distance, NULL
    where that is 0. Amounts are compared as whole cents, so medians are exact.
    """
    monthly = (
        txn.dropna(subset=["customer_id", "transaction_timestamp", "transaction_type", "amount"])
        .groupBy("customer_id", F.trunc("transaction_timestamp", "MM").alias("txn_month"), "transaction_type")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("monthly_amount"))
    )
    segments = customers.select("customer_id", "customer_segment").dropDuplicates(["customer_id"])
    # A segment is marked by a leading "=", which keeps any name apart from having none.
    segment = F.coalesce(F.concat(F.lit("="), "customer_segment"), F.lit(""))
    rows = materialize(monthly.join(segments, "customer_id", "left").select(
        *monthly.columns, F.concat_ws(" ", "txn_month", F.to_json(F.array("transaction_type", segment))).alias("peers"),
        (F.col("monthly_amount") * 100).cast("decimal(30,0)").alias("cents"),
    ))
    medians = middle_values(rows, "peers", "cents", "customer_id").withColumnsRenamed(
        {"rows": "peer_count", "middle": "twice_median"})
    # Twice the cents less twice the median: whole numbers, like their middle values.
    compared = materialize(rows.join(medians, "peers").withColumn(
        "offset", (F.col("cents") * 2 - F.col("twice_median")).cast("decimal(32,0)")))
    spread = middle_values(
        compared.select("peers", "customer_id", F.abs("offset").alias("distance")), "peers", "distance", "customer_id"
    ).select("peers", F.col("middle").alias("twice_spread"))
    return compared.join(spread, "peers").select(
        *monthly.columns, "peer_count", (F.col("twice_median").cast("double") / 200).alias("peer_median"),
        F.when(F.col("twice_spread") != 0, (F.col("offset") * 2).cast("double") / F.col("twice_spread").cast("double"))
        .alias("deviation_score"),
    )
