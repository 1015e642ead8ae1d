"""Statistical column expressions shared by the models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log, log1p, signum, when


def deviance(counts: Iterable[tuple[Column, Column]]) -> Column:
    """Compute the likelihood-ratio (G-test) statistic from (observed, expected) count pairs."""
    terms = (when(obs > 0, obs * log(obs / exp)).otherwise(0.0) for obs, exp in counts)
    return greatest(2 * sum(terms), lit(0.0))


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving ``log1p`` transform that maps zero to zero."""
    return signum(value) * log1p(F.abs(value))
