"""Table reads and writes.

A table is a folder (or single file) of Parquet under a location, named after the
table. Reads always pass the declared schema, so a scan never infers types and
prunes to the columns a plan uses. Writes never touch the table a DataFrame was read
from: updates produce a new snapshot at a new location, because a Parquet table cannot
be overwritten while it is being read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finguard.schemas import TABLES


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``: ``<location>/<name>.parquet`` if that
    exists locally or the location is remote, else ``<location>/<name>``."""
    file_form = f"{location.rstrip('/')}/{name}.parquet"
    if "://" in location and not location.startswith("file:"):
        return file_form
    local = file_form[len("file:"):] if file_form.startswith("file:") else file_form
    if os.path.exists(local):
        return file_form
    return f"{location.rstrip('/')}/{name}"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan table ``name`` with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


def table_files(spark: SparkSession, location: str, name: str) -> DataFrame:
    """``input`` (path) and ``version`` (size and time) of every file of a table; none is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
    return files.load(table_path(location, name)).select(
        F.col("path").alias("input"), F.concat_ws(" ", "length", F.unix_micros("modificationTime")).alias("version"))


def add_missing_columns(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Add the columns of ``schema`` that ``df`` lacks, as typed literals.

    ``suspicious_flag`` defaults to false, every other missing column to NULL. Existing
    columns are left as they are.
    """
    defaults = {"suspicious_flag": False, **(defaults or {})}
    present = set(df.columns)
    missing = {
        f.name: F.lit(defaults.get(f.name)).cast(f.dataType)
        for f in schema.fields
        if f.name not in present
    }
    return df.withColumns(missing) if missing else df


def append_rows(df: DataFrame, target: str) -> None:
    """Append ``df`` to the table at ``target``; an empty batch writes nothing new."""
    df.write.mode("append").parquet(target)


def replace_table(df: DataFrame, target: str) -> None:
    """Drop and rebuild the derived table at ``target``.

    ``df`` must not be read from ``target`` itself; build into a new location when it is.
    """
    df.write.mode("overwrite").parquet(target)


def insert_if_absent(existing: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``existing`` plus the rows of ``new`` whose key is not yet present.

    The existing row wins a conflict; repeated new keys keep one row. Only the anti-joined
    delta is new, so appending it (``delta_if_absent``) gives the same table.
    """
    return existing.unionByName(delta_if_absent(existing, new, keys))


def delta_if_absent(existing: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``new`` (one per key) whose key is absent from ``existing``."""
    fresh = new.dropDuplicates(keys)
    return fresh.join(existing.select(*keys), keys, "left_anti").select(*existing.columns)


def upsert(existing: DataFrame, new: DataFrame, keys: list[str], keep: tuple[str, ...] = ("created_at",)) -> DataFrame:
    """Insert new keys; for known keys overwrite the columns ``new`` supplies, even with
    NULL. Columns named in ``keep`` (such as ``created_at``) survive from the old row.

    A presence marker decides which side wins, so a NULL in ``new`` really overwrites.
    """
    supplied = [c for c in new.columns if c not in keys]
    marked = new.dropDuplicates(keys).withColumn("_from_new", F.lit(True))
    joined = existing.alias("o").join(marked.alias("n"), keys, "full_outer")
    out = []
    for c in existing.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in supplied and c not in keep:
            out.append(
                F.when(F.col("n._from_new"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
            )
        elif c in supplied:
            out.append(F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c))
        else:
            out.append(F.col(f"o.{c}").alias(c))
    return joined.select(*out)


def update_from(target: DataFrame, changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Set ``columns`` on the rows of ``target`` that match ``changes`` by key.

    Nothing is inserted; rows without a change keep their values.
    """
    marked = changes.select(*keys, *columns).dropDuplicates(keys).withColumn("_matched", F.lit(True))
    joined = target.alias("t").join(marked.alias("c"), keys, "left")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in columns:
            out.append(
                F.when(F.col("c._matched"), F.col(f"c.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            )
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)
