"""Keyed, portable hashes.

Placeholders for values the business decides elsewhere (alert scores, review draws)
must be repeatable: the same key always gives the same value, on any engine that has
MD5. ``keyed_hash(tag, key)`` is the first 8 hex digits of md5("tag:key") as an integer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def keyed_hash(tag, *keys) -> Column:
    """An integer in [0, 2^32) derived from md5 of ``tag:key1:key2...``."""
    parts = [_c(tag) if not isinstance(tag, str) else F.lit(tag)]
    parts += [F.coalesce(_c(k).cast("string"), F.lit("")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_uniform(tag, *keys) -> Column:
    """A decimal in [0, 1) with 4 places, from ``keyed_hash`` modulo 10,000."""
    return (keyed_hash(tag, *keys) % 10000).cast("decimal(10,0)") / F.lit(Decimal("10000"))


def keyed_score(lo: int, hi: int, tag, *keys) -> Column:
    """A 2-place decimal(8,2) in [lo, hi], drawn uniformly in hundredths by key."""
    span = (hi - lo) * 100 + 1
    hundredths = F.lit(lo * 100) + keyed_hash(tag, *keys) % F.lit(span)
    return (hundredths.cast("decimal(12,0)") / F.lit(Decimal(100))).cast("decimal(8,2)")
