"""Small helpers for building typed test rows and comparing results."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from finguard.schemas import TABLES


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with table ``name``'s schema; missing fields are NULL."""
    schema = TABLES[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def txn(tid: str, **kw) -> dict:
    """A transaction row with sensible defaults (made up for the tests)."""
    row = {
        "transaction_id": tid,
        "account_id": "A000000001",
        "customer_id": "C00000001",
        "transaction_timestamp": datetime.datetime(2024, 1, 1, 12, 0, 0),
        "transaction_type": "BILL_PAYMENT",
        "amount": Decimal("10.00"),
        "origin_country": "US",
        "destination_country": "US",
        "created_at": datetime.datetime(2024, 1, 2),
    }
    row.update(kw)
    return row


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
