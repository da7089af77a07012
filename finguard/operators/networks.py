"""Patterns across transactions: customers linked by devices, hubs of the network, deposits split
over days, and funds that leave soon after they came in."""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finguard.functions.components import connected_components
from finguard.session import materialize

EPOCH = datetime.datetime(1970, 1, 1)
DAY_MICROS = 86_400_000_000


def customer_communities(txn: DataFrame, sars: DataFrame) -> DataFrame:
    """Customers joined by shared devices, directly or through others, with each group's size.

    Every customer of a device is linked to the device's smallest customer id, so a device
    with many customers gives one link per customer, not one per pair. A device belongs to
    one community only, which makes its device count a plain count.
    """
    seen = materialize(txn.where("customer_id IS NOT NULL").select("customer_id", "device_id").distinct())
    pairs = seen.where("device_id IS NOT NULL")
    devices = pairs.groupBy("device_id").agg(F.min("customer_id").alias("first_customer"))
    links = pairs.join(devices, "device_id").select(F.col("customer_id").alias("a"), F.col("first_customer").alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "customer_id")

    reported = sars.select("customer_id").where("customer_id IS NOT NULL").distinct().withColumn("reported", F.lit(1))
    members = (
        seen.select("customer_id").distinct().join(roots, "customer_id", "left").join(reported, "customer_id", "left")
        .select("customer_id", F.coalesce("root", "customer_id").alias("community_id"), "reported")
    )
    used = (
        devices.join(roots, F.col("first_customer") == F.col("customer_id"), "left")
        .groupBy(F.coalesce("root", "first_customer").alias("community_id"))
        .agg(F.count(F.lit(1)).alias("device_count"))
    )
    sizes = members.groupBy("community_id").agg(
        F.count(F.lit(1)).alias("customer_count"), F.count("reported").alias("reported_customers")
    )
    return members.join(sizes.join(used, "community_id", "left"), "community_id").select(
        "customer_id", "community_id", "customer_count",
        F.coalesce("device_count", F.lit(0).cast("long")).alias("device_count"), "reported_customers",
    )


def structuring_patterns(txn: DataFrame, limit: int = 10_000, days: int = 7) -> DataFrame:
    """Cash deposits of at most ``limit`` whose customer deposited more than it in ``days`` days.

    The window of a deposit reaches back exactly ``days`` x 24 hours, both ends included.
    A deposit enters its customer's running totals at its own time and leaves them just after
    the window's length, so busy customers cost one pass instead of one window per deposit.
    Customers are also split into periods of ``days`` days: each deposit counts in its own
    period and, as history only, in the next.
    """
    length = days * DAY_MICROS
    deposits = txn.where(
        (F.col("transaction_type") == "CASH_DEPOSIT") & (F.col("amount") > 0) & (F.col("amount") <= limit)
        & F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull()
    ).select(
        "transaction_id", "customer_id", "account_id", "transaction_timestamp", "amount",
        F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), "transaction_timestamp").alias("at"),
    )
    own = F.floor(F.col("at") / length)
    rows = deposits.withColumn("own", own).withColumn("period", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    rows = rows.repartition("customer_id", "period")  # serves the three windows below

    period = Window.partitionBy("customer_id", "period")
    account = Window.partitionBy("customer_id", "period", "account_id").orderBy("at", "transaction_id")
    held = F.col("account_id").isNotNull()
    arrives = held & F.coalesce(F.col("at") - F.lag("at").over(account) > length, F.lit(True))
    leaves = held & F.coalesce(F.lead("at").over(account) - F.col("at") > length, F.lit(True))
    rows = rows.select(
        "*", arrives.cast("int").alias("arrives"), leaves.cast("int").alias("leaves"),
        F.lead("transaction_timestamp").over(period.orderBy("at", "transaction_id")).alias("following"),
    )
    event = F.explode(F.array(
        F.struct(F.col("at").alias("moment"), F.lit(1).alias("sign"), F.col("arrives").alias("accounts")),
        F.struct((F.col("at") + length + 1).alias("moment"), F.lit(-1).alias("sign"), (-F.col("leaves")).alias("accounts")),
    ))
    until = period.orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    entering = F.col("sign") == 1
    totals = rows.select("*", event.alias("event")).select("*", "event.*").select(
        "transaction_id", "customer_id", "transaction_timestamp",
        (entering & (F.col("own") == F.col("period"))).alias("wanted"),
        # The oldest deposit still held follows the last one that has left.
        F.coalesce(
            F.max(F.when(~entering, F.col("following"))).over(until), F.min("transaction_timestamp").over(until)
        ).alias("window_start"),
        F.sum("sign").over(until).alias("deposit_count"),
        F.sum("accounts").over(until).alias("account_count"),
        F.sum(F.when(entering, F.col("amount")).otherwise(-F.col("amount")).cast("decimal(18,2)")).over(until)
        .alias("window_amount"),
    )
    return totals.where(F.col("wanted") & (F.col("window_amount") > limit)).drop("wanted")


def rapid_movement_patterns(txn: DataFrame, min_deposit: int = 5_000, days: int = 7) -> DataFrame:
    """Cash deposits whose customer transferred at least as much out again within ``days`` days.

    The window runs from the deposit to exactly ``days`` x 24 hours later, both ends included.
    Transfers are summed up once per customer and period of ``days`` days. A deposit's window
    total is the difference between two running totals, and the funds have left at the first
    transfer whose running total covers the deposit; no deposit is paired with its transfers.
    A period also holds the next one's transfers, which its deposits' windows reach into.
    """
    length = days * DAY_MICROS
    kind, amount = F.col("transaction_type"), F.col("amount")
    dated = txn.where("customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL").withColumn(
        "at", F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("transaction_timestamp"))
    ).withColumn("period", F.floor(F.col("at") / length))
    # At one instant a window opens (0) before transfers count (1), and closes (2) after them.
    transfers = dated.where(kind.isin("ACH_TRANSFER", "WIRE_TRANSFER", "ONLINE_TRANSFER") & (amount > 0)).select(
        "customer_id", F.explode(F.array(F.col("period") - 1, F.col("period"))).alias("period"), "at", F.lit(1).alias("step"),
        amount.alias("moved"), F.col("transaction_timestamp").alias("moved_at"), F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("timestamp_ntz").alias("transaction_timestamp"), F.lit(None).cast("decimal(18,2)").alias("amount"),
    )
    deposits = dated.where((kind == "CASH_DEPOSIT") & (amount >= min_deposit)).select(
        "customer_id", "period", F.explode(F.array(F.lit(0), F.lit(2))).alias("step"), "at", "transaction_id",
        "transaction_timestamp", "amount",
    ).withColumn("at", F.col("at") + F.when(F.col("step") == 2, length).otherwise(0))
    so_far = Window.partitionBy("customer_id", "period").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    events = materialize(transfers.unionByName(deposits, allowMissingColumns=True).withColumns({
        "total": F.coalesce(F.sum("moved").over(so_far), F.lit(0)).cast("decimal(28,2)"),
        "transfers": F.count("moved").over(so_far),
    }))
    covered = (
        events.where("step != 1").groupBy("customer_id", "period", "transaction_id", "transaction_timestamp", "amount")
        .agg(F.min("total").alias("before"), (F.max("total") - F.min("total")).cast("decimal(28,2)").alias("transferred_amount"),
             (F.max("transfers") - F.min("transfers")).alias("transfer_count"))
        .where(F.col("transferred_amount") >= F.col("amount"))
        .withColumn("total", (F.col("before") + F.col("amount")).cast("decimal(28,2)")).drop("before")
    )
    # From the largest running total down, the last transfer met before a deposit is the one that covers it.
    reached = events.where("step = 1").select("customer_id", "period", "total", "moved_at")
    downwards = Window.partitionBy("customer_id", "period").orderBy(
        F.col("total").desc(), F.col("moved_at").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        covered.unionByName(reached, allowMissingColumns=True)
        .withColumn("moved_out_at", F.min("moved_at").over(downwards))
        .where("moved_at IS NULL")
        .select("transaction_id", "customer_id", "transaction_timestamp", "amount", "transfer_count", "transferred_amount",
                "moved_out_at")
    )


def dealt_by(links: DataFrame, by: str) -> DataFrame:
    """``links`` kept on disk, dealt out and sorted by column ``by``, so that joins on it don't move them again."""
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = links.repartition(parts, by).sortWithinPartitions(by).persist(StorageLevel.DISK_ONLY)
    held.count()  # the order is known to later plans only once the rows are kept
    return held


def network_centrality(txn: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """Degree and PageRank of customers, devices and merchants, linked where a transaction names both.

    Links only run between customers and the other nodes, so the scores of the others follow
    from those of the customers, and only these are solved for. Chebyshev iteration takes
    about a third of the steps that plain PageRank rounds take, as the bounds of the problem
    are known from the damping. It stops once no score can be off by more than ``tolerance``
    of itself. Each step is stored, so a lost executor repeats one step only.

    The steps work on numbered nodes. The links are kept on disk in two copies, dealt out by
    either end, so that a step moves scores and sums between tasks, but never the links.
    """
    other = F.explode(F.array(
        F.struct(F.lit("Device").alias("node_type"), F.col("device_id").alias("node_id")),
        F.struct(F.lit("Merchant").alias("node_type"), F.col("merchant_id").alias("node_id")),
    ))
    named = materialize(
        txn.where("customer_id IS NOT NULL").select("customer_id", other.alias("node"))
        .where("node.node_id IS NOT NULL").distinct())
    number, degree = F.monotonically_increasing_id(), F.count(F.lit(1)).alias("degree")
    customers = materialize(named.groupBy("customer_id").agg(degree).withColumn("customer", number))
    others = materialize(named.groupBy("node").agg(degree).withColumn("other", number))
    n = customers.count() + others.count()
    base = (1 - damping) / max(n, 1)

    links = materialize(named.join(customers, "customer_id").join(others, "node").select("customer", "other"))
    dealt = {by: dealt_by(links, by) for by in links.columns}

    def received(shares: DataFrame, by: str, to: str) -> DataFrame:
        """What the nodes of column ``to`` receive when each of column ``by`` sends its share to every neighbour."""
        return dealt[by].join(shares, by).groupBy(to).agg(F.sum("share").alias("sum"), F.count(F.lit(1)).alias("links"))

    # The eigenvalues of the customers' equations lie between 1 - damping^2 and 1.
    middle, radius = 1 - damping**2 / 2, damping**2 / 2
    first = received(others.select("other", (base / F.col("degree")).alias("share")), "other", "customer")
    error = base + damping * F.col("sum")
    state = materialize(first.select(
        "customer", F.col("links").alias("degree"), F.lit(0.0).alias("score"), error.alias("error"), (error / middle).alias("step")))
    weight = radius / middle
    while (state.agg(F.sum(F.abs("error"))).first()[0] or 0) > tolerance * base * (1 - damping**2):
        sent = received(state.select("customer", (F.col("step") / F.col("degree")).alias("share")), "customer", "other")
        back = received(sent.select("other", (F.col("sum") / F.col("links")).alias("share")), "other", "customer")
        following = 1 / (2 * middle / radius - weight)
        error = F.col("error") - F.col("step") + damping**2 * F.col("sum")
        state = materialize(state.join(back, "customer").select(
            "customer", "degree", (F.col("score") + F.col("step")).alias("score"), error.alias("error"),
            (following * weight * F.col("step") + 2 * following / radius * error).alias("step")))
        weight = following

    shares = state.select("customer", (F.col("score") / F.col("degree")).alias("share"))
    sums = materialize(received(shares, "customer", "other"))
    for held in dealt.values():
        held.unpersist()
    scored = sums.join(others.drop("degree"), "other").select(
        "node.node_type", "node.node_id", F.col("links").alias("degree"), (base + damping * F.col("sum")).alias("pagerank_score"))
    return state.join(customers.drop("degree"), "customer").select(
        F.lit("Customer").alias("node_type"), F.col("customer_id").alias("node_id"), "degree", F.col("score").alias("pagerank_score"),
    ).unionByName(scored).select(
        "node_type", "node_id", "degree", (F.col("degree") / F.lit(max(n - 1, 1))).alias("degree_centrality"), "pagerank_score")
