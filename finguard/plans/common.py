"""Shared pieces of the jobs: table loading, the deduped feed and sink handling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from finguard.operators.transactions import latest_matching, latest_per_transaction
from finguard.session import scratch_path
from finguard.sources.tables import append_rows, read_table, replace_table


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The feed reduced to one current row per transaction id."""
    return latest_per_transaction(load(spark, folder, "bank_transactions"))


def current_matching(spark: SparkSession, folder: str, condition: Column) -> DataFrame:
    """The current rows that meet ``condition``; the scan skips what no version of them needs."""
    return latest_matching(load(spark, folder, "bank_transactions"), condition)


def write_and_read(df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` (to ``target`` or a fresh shared folder) and read it back."""
    spark = df.sparkSession
    path = target or scratch_path(spark, name)
    replace_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def maintained_table(spark: SparkSession, path: str, seed: DataFrame) -> DataFrame:
    """The table kept at ``path`` across runs, seeded with ``seed`` when nothing is there.

    Tables that a job appends to (alerts, investigations, cases, the audit log) live at
    their target location: the first run copies the given history there, later runs read
    it in place and append only new rows, so the history is never rewritten.

    A table counts as present once its first copy has finished (it holds ``_SUCCESS``). What
    an interrupted first copy leaves (no data files yet) is copied again; data files without
    the mark are someone's data, so the job stops and leaves them alone.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    if "_SUCCESS" not in names:
        if any(name[0] not in "_." for name in names):
            raise RuntimeError(f"{path} holds data files of an unfinished write; check them before running again")
        append_rows(seed, path)
    return spark.read.schema(seed.schema).parquet(path)


def extended_table(
    spark: SparkSession, name: str, schema: StructType, target: str | None, build: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Append what ``build`` makes of the recorded rows to the table at ``target``; returns all rows.

    ``build`` must store its result (numbering does), as the table it reads is appended to.
    """
    path = target or scratch_path(spark, name)
    recorded = maintained_table(spark, path, spark.createDataFrame([], schema))
    append_rows(build(recorded), path)
    return spark.read.schema(schema).parquet(path)


# SQL building blocks for the DuckDB statements that state what the jobs return.
# The views carry the table names; ``pct`` and means work in integer units so that
# they round half-up exactly, like the Spark side.

DEDUPED_FEED_SQL = (
    "SELECT * FROM bank_transactions "
    "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1"
)


def sql_pct(num: str, den: str) -> str:
    """100 * num / den half-up to 2 places as DOUBLE, NULL when den is 0."""
    return (
        f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST((20000 * CAST({num} AS HUGEINT) + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / 100 END)"
    )


def sql_ratio2(num: str, den: str) -> str:
    """num / den half-up to 2 places as DOUBLE, NULL when den is 0."""
    return (
        f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN NULL ELSE "
        f"CAST((200 * CAST({num} AS HUGEINT) + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / 100 END)"
    )


def sql_mean(expr: str, places: int, out: str) -> str:
    """Exact mean of non-NULL ``expr`` half-up to ``places``, cast to ``out``."""
    units = f"CAST(SUM({expr}) * {10 ** places} AS HUGEINT)"
    n = f"COUNT({expr})"
    rounded = f"(sign({units}) * ((2 * abs({units}) + {n}) // (2 * {n})))"
    step = "0." + "0" * (places - 1) + "1" if places > 0 else "1"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({rounded} AS DECIMAL(38,0)) * "
        f"CAST({step} AS DECIMAL({places + 1},{places})) AS {out}) END)"
    )


def sql_hash(tag_sql: str, key_sql: str) -> str:
    """First 8 hex digits of md5('tag:key') as an integer (matches ``keyed_hash``)."""
    return f"CAST('0x' || substr(md5({tag_sql} || ':' || {key_sql}), 1, 8) AS BIGINT)"


def sql_score(lo: int, hi: int, tag_sql: str, key_sql: str) -> str:
    span = (hi - lo) * 100 + 1
    return (
        f"CAST(CAST({lo * 100} + {sql_hash(tag_sql, key_sql)} % {span} AS DECIMAL(18,0)) * "
        f"CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(8,2))"
    )
