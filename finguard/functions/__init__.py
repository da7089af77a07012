"""Column helpers shared by the operators: exact rates and means, keyed hashes, numbering."""

from finguard.functions.exact import (
    exact_mean,
    half_up,
    pct,
    ratio_at_least,
    safe_ratio,
)
from finguard.functions.hashing import keyed_hash, keyed_score, keyed_uniform

__all__ = [
    "exact_mean",
    "half_up",
    "keyed_hash",
    "keyed_score",
    "keyed_uniform",
    "pct",
    "ratio_at_least",
    "safe_ratio",
]
