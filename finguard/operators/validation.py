"""Validation of alert scores for model governance."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRIFT_DATE = datetime.date(2025, 1, 1)
FLAGGED_SCORE = 80
BAND_WIDTH = 5
EMPTY_BAND_SHARE = 0.0001


def alert_score_validation(
    alerts: DataFrame, links: DataFrame, sars: DataFrame, drift_date: datetime.date = DRIFT_DATE
) -> DataFrame:
    """Per rule: how well scores separate reported alerts, and how far they have drifted.

    Alerts are first counted per (rule, score); the rest works on those counts. ``auc_score``
    is the chance that a reported alert scores above an unreported one (ties count half).
    ``psi_score`` is the population stability index between the alerts before ``drift_date``
    and those from then on. Ratios over nothing are NULL.
    """
    reported = links.join(sars.select("case_id"), "case_id", "left_semi").select("alert_id").distinct()
    scored = alerts.where("rule_id IS NOT NULL AND alert_score IS NOT NULL").join(
        reported.withColumn("_reported", F.lit(1)), "alert_id", "left"
    )
    counts = scored.groupBy("rule_id", "alert_score").agg(
        F.count(F.lit(1)).alias("n"), F.count("_reported").alias("r"),
        F.count_if(F.col("alert_date") < drift_date).alias("old"),
        F.count_if(F.col("alert_date") >= drift_date).alias("new"),
    ).withColumn("u", F.col("n") - F.col("r"))

    lower = Window.partitionBy("rule_id").orderBy("alert_score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("u").over(lower), F.lit(0))
    # Twice the pairs won, in whole numbers, so that ties stay exact.
    won = (F.col("r").cast("decimal(19,0)") * (2 * below + F.col("u")).cast("decimal(19,0)")).alias("won")
    flagged = F.col("alert_score") >= FLAGGED_SCORE
    totals = counts.select("*", won).groupBy("rule_id").agg(
        F.sum("n").alias("scored_alerts"), F.sum("r").alias("reported_alerts"), F.sum("u").alias("u"),
        F.sum("won").cast("double").alias("won"),
        F.sum(F.when(flagged, F.col("r")).otherwise(0)).alias("flagged_r"),
        F.sum(F.when(flagged, F.col("u")).otherwise(0)).alias("flagged_u"),
    )

    rule = Window.partitionBy("rule_id")
    bands = counts.groupBy("rule_id", F.floor(F.col("alert_score") / BAND_WIDTH).alias("band")).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    ).where("old + new > 0")

    def share(column: str):
        part = F.try_divide(F.col(column).cast("double"), F.sum(column).over(rule).cast("double"))
        return F.when(part == 0, EMPTY_BAND_SHARE).otherwise(part)

    drift = bands.select("rule_id", share("old").alias("p"), share("new").alias("q")).groupBy("rule_id").agg(
        F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p"))).alias("psi_score")
    )

    def ratio(top, bottom):
        return F.try_divide(top.cast("double"), bottom.cast("double"))

    r, u = F.col("reported_alerts"), F.col("u")
    return totals.join(drift, "rule_id", "left").select(
        "rule_id", "scored_alerts", "reported_alerts",
        ratio(F.col("won"), 2 * r.cast("double") * u.cast("double")).alias("auc_score"),
        ratio(F.col("flagged_r"), F.col("flagged_r") + F.col("flagged_u")).alias("precision_score"),
        ratio(F.col("flagged_r"), r).alias("recall_score"),
        ratio(F.col("flagged_u"), u).alias("false_positive_rate"),
        "psi_score",
    )
