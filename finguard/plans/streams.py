"""Streaming jobs: each runs its stream to completion over the feed as it stands, into
fresh folders under the shared checkpoint folder, and returns the alerts it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finguard.plans import detection
from finguard.plans.common import load
from finguard.session import scratch_path
from finguard.streaming import rules as streaming


def streaming_rule_alerts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the single-row rules over the feed as a stream into a verdict log, and
    return the current alerts it resolves to."""
    out = target or scratch_path(spark, "stream_rule_verdicts")
    streaming.run_rule_verdicts(
        streaming.read_feed_stream(spark, folder), load(spark, folder, "merchants"), out, f"{out}_checkpoint"
    )
    return streaming.current_rule_alerts(spark, out)


def streaming_dormancy_alerts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the dormant-account rule over the feed as a stream, keeping each account's
    latest activity per batch, and return the alerts it raised."""
    out = target or scratch_path(spark, "stream_dormancy_alerts")
    streaming.run_dormancy(
        streaming.read_feed_stream(spark, folder), f"{out}_activity", out, f"{out}_checkpoint",
    )
    return streaming.read_alerts(spark, out)


def streaming_shared_device_alerts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the shared-device rule over the feed as a stream and return the alerts it
    raised."""
    out = target or scratch_path(spark, "stream_shared_device_alerts")
    streaming.run_shared_devices(
        streaming.read_feed_stream(spark, folder), f"{out}_history", out, f"{out}_checkpoint",
    )
    return streaming.read_alerts(spark, out)


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs return once the stream has caught up.
# The dormancy stream is left out: with late postings its result depends on arrival.

STREAMING_RULE_ALERTS_SQL = "\nUNION ALL\n".join(
    f"({sql})"
    for sql in (
        detection.TM001_STRUCTURING_SQL,
        detection.TM002_GEOGRAPHY_SQL,
        detection.TM004_RAPID_MOVEMENT_SQL,
        detection.TM006_LARGE_WIRE_SQL,
        detection.TM007_ROUND_AMOUNT_SQL,
        detection.TM008_RISKY_MERCHANT_SQL,
    )
)

STREAMING_SHARED_DEVICE_ALERTS_SQL = detection.TM005_SHARED_DEVICE_SQL
