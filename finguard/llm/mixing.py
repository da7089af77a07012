"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, and its service rate is its
target: the words it should give to the mix. A document's virtual finish time is the
source's cumulative words up to its end, divided by that target. Reading all sources by
virtual finish time interleaves them in proportion to their targets, and since the targets
add up to the budget, the budget is spent exactly when the virtual clock reads 1: words
with a later time are cut off. A source whose target exceeds its size is read a second time
from its start, never a third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finguard.llm.common import running_total
from finguard.session import materialize

#: Source weights by rank in source order, repeating.
WEIGHTS = (3, 1, 2)
#: The mix's words as a share of all words, and the most a source's words are read.
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """source, source_size, target: the budget shared out by weight (one row per source).

    ``sizes`` has source and size. A source's target stops at ``MAX_REPEATS`` times its
    size, and what it cannot use is shared by the others by weight until none is above its
    limit. With the sources in the order in which they reach their limits, that is one
    pass: the first at which the common rate of the rest does not exceed its own ratio of
    limit to weight fixes the rate for all.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    filling = Window.orderBy("_ratio", "_rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_rank", F.row_number().over(ranked))
        .withColumn("_weight", weight.cast("double"))
        .withColumn("_limit", F.col("source_size") * float(MAX_REPEATS))
        .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * budget_share
                    - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_rate", F.first(F.when(F.col("_left") <= F.col("_ratio") * F.col("_open"),
                                            F.col("_left") / F.col("_open")), ignorenulls=True)
                    .over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "source_size",
                F.least("_limit", F.coalesce(F.col("_rate") * F.col("_weight"), F.col("_limit"))).alias("target"))
    )


def mix(documents: DataFrame, n_rows: int, keep: list[str] | None = None) -> DataFrame:
    """Every document with what the mix takes of it, in the mix's reading order.

    Returns ``row`` (a struct of the columns ``keep``, doc_id if not given), size (words),
    source_size, target, taken (words, repeats counted), readings (the words taken by each
    reading) and finish (virtual finish time of the first reading).
    A null source is a source of its own; a null text has no words; repeated rows count
    each by itself. Documents without words are not taken. Reruns agree.
    """
    def queued_rows(columns: list[str]) -> DataFrame:
        return documents.select(
            F.struct(*columns).alias("row"), F.col("doc_id").alias("id"), "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("_queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))

    # The sizes are stored for the targets and the queues' totals. Texts that are kept as
    # well are not: they only pass through the two shuffles that put them in order.
    sized = materialize(queued_rows(["doc_id"]))
    targets = source_targets(sized.select("source", "size")).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_queue"), "source_size", "target"
    )
    queued = running_total(
        (queued_rows(keep) if keep else sized).drop("source"), "_queue", "size", ["id", "size"], "_start", n_rows, counted=sized
    ).join(targets, "_queue")

    def served(begin: F.Column) -> F.Column:
        """Words of a document starting at ``begin`` that are read before the clock reads 1."""
        return F.greatest(F.lit(0), F.least("size", F.round(F.col("target") - begin).cast("long")))

    readings = [served(F.col("_start") + F.col("source_size") * n) for n in range(MAX_REPEATS)]
    return (
        queued.withColumn("readings", F.array(*readings))
        .select(
            "row", "id", "size", "source_size", "target",
            F.aggregate("readings", F.lit(0).cast("long"), lambda a, x: a + x).alias("taken"), "readings",
            F.try_divide(F.col("_start") + F.col("size"), F.col("target")).alias("finish"),
        )
        .orderBy("finish", "id")
        .drop("id")
    )
