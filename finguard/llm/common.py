"""What the corpus operators share: table reads, training folds and samples, batches."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents whose crc32 falls on this remainder (of 4) are never trained on.
HELD_OUT = 2
FOLDS = 4
#: The texts of one class that a model is fitted on hold at most this many characters.
SAMPLE_CHARS = 20_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def held_out(doc_id: str | Column) -> Column:
    """True for the quarter of the documents that only measure a model (null ids: true)."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % FOLDS == HELD_OUT, F.lit(True))


def bounded_sample(rows: DataFrame, per_class: int, label: str, key: str) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, the same on every run.

    Rows are picked by a hash of ``key``, so only class counts reach the driver and no
    sort is needed. A class with fewer rows is taken whole.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_class / n))).otherwise(share)
    return rows.where(draw < share)


def within_memory(sample: DataFrame, label: str, chars: int = SAMPLE_CHARS) -> DataFrame:
    """The texts of a bounded sample that fit in ``chars`` characters for each ``label``, shortest first.

    A sample's rows are few, but its texts may be of any length; the driver fits on what is left.
    """
    shortest = Window.partitionBy(label).orderBy(F.length("text"), F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, 0)
    return sample.withColumn("_chars", F.sum(F.length("text").cast("long")).over(shortest)).where(
        F.coalesce("_chars", F.lit(0)) <= chars).drop("_chars")


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def slices(n: int, size: int) -> Iterator[slice]:
    for begin in range(0, n, size):
        yield slice(begin, min(n, begin + size))


def running_total(rows: DataFrame, group: str, value: str, order: list[str], out: str, n_rows: int,
                  rows_per_slot: int = 10_000, counted: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows are ordered by a hash of the columns ``order``, then by those columns. The hash
    also deals each group into slots of about ``rows_per_slot`` rows (``n_rows``: rows in
    all), whose totals are added up first, so a group that holds most of the table is
    spread over many tasks. ``group`` must not be null. ``counted`` may give the same rows
    without their wide columns, to take the totals from.
    """
    slots = max(1, -(-n_rows // rows_per_slot))

    def dealt(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_hash", F.xxhash64(*order)).withColumn(
            "_slot", F.floor((F.col("_hash") / float(1 << 63) + 1) / 2 * slots).cast("int"))

    earlier = Window.partitionBy(group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt(rows if counted is None else counted).groupBy(group, "_slot").agg(F.sum(value).alias("_total"))
        .withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
        .drop("_total")
    )
    within = (
        Window.partitionBy(group, "_slot").orderBy("_hash", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        dealt(rows).join(before, [group, "_slot"])
        .withColumn(out, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_hash", "_slot", "_before")
    )


def range_borders(rows: DataFrame, key: Column, parts: int) -> tuple[int | None, list[int]]:
    """The lowest ``key`` and up to ``parts - 1`` further keys that cut the rows evenly by range.

    Only these keys reach the driver. Each border is a key that occurs.
    """
    share = [i / parts for i in range(1, parts)]
    lowest, found = rows.select(key.alias("k")).agg(
        F.min("k"), F.percentile_approx("k", share or [0.5], F.lit(100 * parts))
    ).first()
    return lowest, [b for b in sorted(set(found or [])) if b > lowest] if share else []


def range_part(key: Column, borders: list[int]) -> Column:
    """How many of ``borders`` are at or below ``key``: its range's number, from 0.

    Borders are looked up in blocks, so a row meets about twice the square root of their number.
    """
    if not borders:
        return F.lit(0)

    def numbers(values: list[int]) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values])

    size = math.isqrt(len(borders) - 1) + 1
    blocks = F.array(*[numbers(borders[i : i + size]) for i in range(0, len(borders), size)])
    block = F.size(F.filter(numbers(borders[::size]), lambda b: b <= key)) - 1
    return F.when(block < 0, 0).otherwise(block * size + F.size(F.filter(F.get(blocks, block), lambda b: b <= key)))
