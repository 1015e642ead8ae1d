"""Expressions for labelling integers by divisibility and counting rows per label."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, raise_error, when


class Rule(NamedTuple):
    """A rule that assigns ``label`` to multiples of ``divisor``."""

    divisor: int
    label: str


# Default rules in evaluation order, and their counter columns in output order.
DEFAULT_RULES = (Rule(15, "by15"), Rule(5, "by5"), Rule(3, "by3"))
LABELS = ("by3", "by5", "by15")

# Sentinel values for an integer that matches no rule and for a key without a client.
UNMATCHED = "None"
NO_CLIENT = "None"

INT32_MAX = 2**31 - 1


def first_matching_label(value: Column, rules: Sequence[Rule]) -> Column:
    """Return the label of the first rule whose divisor divides ``value``, or null if none does."""
    if not rules or any(rule.divisor == 0 for rule in rules):
        raise ValueError("at least one rule is needed, and no divisor may be 0")
    (divisor, label), *remaining_rules = rules
    label_expr = when(value % divisor == 0, label)
    for divisor, label in remaining_rules:
        label_expr = label_expr.when(value % divisor == 0, label)
    return label_expr


def classify(value: Column, rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Return an integer's label or ``UNMATCHED``. Zero matches the first rule; sign is ignored."""
    return first_matching_label(value, rules).otherwise(UNMATCHED)


def has_client(client_name: Column) -> Column:
    """Return whether the client name is neither null nor exactly the ``NO_CLIENT`` sentinel."""
    return client_name.isNotNull() & (client_name != NO_CLIENT)


def label_counts() -> list[Column]:
    """Return aggregate expressions that count rows by ``item_type``, one column per label."""
    return [count_if(col("item_type") == label).alias(label) for label in LABELS]


def label_sums() -> list[Column]:
    """Return aggregate expressions that sum existing counters, one column per label."""
    return [F.sum(label).alias(label) for label in LABELS]


def int32_counter(name: str) -> Column:
    """Cast a counter to its int32 output type. Raises on overflow even with ANSI mode off."""
    overflow = raise_error(lit(f"counter {name} does not fit into 32 bits"))
    return (
        when(col(name) > INT32_MAX, overflow)
        .otherwise(col(name).cast("int"))
        .alias(name)
    )


def int32_counters() -> list[Column]:
    """Cast all label counters to their int32 output type."""
    return [int32_counter(label) for label in LABELS]
