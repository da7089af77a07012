"""Triage of alerts: the probability that an alert ends in a suspicious activity report."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finguard.operators.transactions import latest_per_transaction
from finguard.session import materialize

#: Alerts are dealt into this many parts; each part is scored by a model learned from the others.
PARTS = 5
#: A model needs this many reported and as many unreported alerts; with fewer, their rate serves.
MIN_OUTCOMES = 10

CODES = ["rule_id", "priority", "transaction_type", "channel", "kyc_risk_rating", "customer_segment", "income_band"]
NUMBERS = ["alert_score", "amount", "exposed"]


def alert_outcomes(investigations: DataFrame, cases: DataFrame, sars: DataFrame) -> DataFrame:
    """``alert_id`` and ``reported`` of the decided alerts: those with a finished investigation.

    An alert is reported if any of its investigations led to a case with a report.
    """
    led = cases.join(sars, "case_id", "left_semi").where("investigation_id IS NOT NULL")
    led = led.select("investigation_id").distinct().withColumn("led", F.lit(True))
    return (
        investigations.join(led, "investigation_id", "left").groupBy("alert_id")
        .agg(F.count("investigation_end").alias("ended"), (F.count("led") > 0).alias("reported"))
        .where("ended > 0").select("alert_id", "reported")
    )


def alert_traits(alerts: DataFrame, txn: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per alert with what is known when it is raised: of itself, its transaction and its customer.

    ``txn`` is the feed as loaded; only the alerts' transactions are reduced to their latest
    version. Missing codes are ``none``; missing numbers are 0, and marked by a column of their own.
    """
    posted = latest_per_transaction(txn.join(alerts.select("transaction_id"), "transaction_id", "left_semi"))
    joined = (
        alerts.select("alert_id", "transaction_id", "customer_id", "rule_id", F.upper("priority").alias("priority"), "alert_score")
        .join(posted.select("transaction_id", "transaction_type", "channel", "amount"), "transaction_id", "left")
        .join(customers.select("customer_id", "kyc_risk_rating", "customer_segment", "income_band",
                               F.col("politically_exposed_person_flag").cast("double").alias("exposed")), "customer_id", "left")
        .withColumn("amount", F.ln(1 + F.abs("amount").cast("double")))
    )
    return joined.select(
        "alert_id", *(F.coalesce(c, F.lit("none")).alias(c) for c in CODES),
        *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS),
        *(F.col(c).isNull().cast("double").alias(f"no_{c}") for c in NUMBERS))


def report_probability(traits: DataFrame, outcomes: DataFrame, models: str) -> DataFrame:
    """Every alert with ``reported`` (NULL if undecided) and its probability of ending in a report.

    Alerts are dealt into parts by their id. A part is scored by a logistic model learned from
    the decided alerts of all other parts, so no alert's own outcome touches its probability.
    The models are stored under ``models``, one folder per part, beside the encoder of the
    traits (``encoder``), and can score new alerts as they are raised. Where the other parts hold too few outcomes, the probability is the
    reported share of all other decided alerts, and NULL if there is none.
    """
    codes = Pipeline(stages=[
        StringIndexer(inputCols=CODES, outputCols=[f"{c}_index" for c in CODES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in CODES], outputCols=[f"{c}_code" for c in CODES]),
        VectorAssembler(inputCols=[f"{c}_code" for c in CODES] + NUMBERS + [f"no_{c}" for c in NUMBERS], outputCol="traits"),
    ])
    traits = materialize(traits)
    if traits.isEmpty():
        return traits.select("alert_id", F.lit(None).cast("boolean").alias("reported"), F.lit(None).cast("double").alias("report_probability"))
    encoder = codes.fit(traits)
    encoder.save(f"{models.rstrip('/')}/encoder")
    examples = materialize(
        encoder.transform(traits).join(outcomes, "alert_id", "left")
        .select("alert_id", "traits", "reported", F.col("reported").cast("double").alias("label"),
                F.pmod(F.xxhash64("alert_id"), F.lit(PARTS)).alias("part")))
    decided = examples.where("reported IS NOT NULL").select("traits", "label", "reported", "part").persist()
    counts = {r["part"]: (r["yes"], r["no"]) for r in decided.groupBy("part").agg(
        F.count_if("reported").alias("yes"), F.count_if(~F.col("reported")).alias("no")).collect()}
    yes, no = (sum(c[i] for c in counts.values()) for i in (0, 1))

    others_yes = yes - F.coalesce(F.col("label"), F.lit(0.0))
    others = yes + no - F.col("reported").isNotNull().cast("int")
    # Converged far enough that the order of the rows doesn't show in the result.
    learner = LogisticRegression(featuresCol="traits", regParam=1e-4, tol=1e-12, maxIter=500)
    scored = []
    for part in range(PARTS):
        rows = examples.where(F.col("part") == part)
        own_yes, own_no = counts.get(part, (0, 0))
        if min(yes - own_yes, no - own_no) >= MIN_OUTCOMES:
            model = learner.fit(decided.where(F.col("part") != part))
            model.save(f"{models.rstrip('/')}/part-{part}")
            rows = model.transform(rows).withColumn("report_probability", vector_to_array("probability")[1])
        else:
            rows = rows.withColumn("report_probability", F.try_divide(others_yes, others))
        scored.append(rows.select("alert_id", "reported", "report_probability"))
    decided.unpersist()
    result = scored[0]
    for rows in scored[1:]:
        result = result.unionByName(rows)
    return result
