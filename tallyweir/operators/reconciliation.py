"""Reconcile an application's published output against results recomputed from its input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
    xxhash64,
)

from tallyweir.functions.labels import LABELS
from tallyweir.functions.times import add_millis
from tallyweir.operators.scan import RunningMin, RunningSum, running
from tallyweir.operators.tally import RESULT_KEY
from tallyweir.operators.updates import compact

# Each fact for a key is either an arrival (a counted record, with its arrival time in ``at`` and a
# null ``total``) or a publication (the first time counters with a given total were published).
FACT_SCHEMA = """
    client_name string, window_start string, window_stop string, total bigint, at timestamp"""


def reconcile(recount: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the keys whose recomputed results differ from the compacted ``updates``.

    ``status`` is ``missing`` or ``extra`` if the key exists on only one side. Otherwise it is
    ``short`` if no published counter is too high, ``over`` if none is too low, or else ``mixed``.
    """
    published_counts = {label: col(f"pub_{label}") for label in LABELS}
    deltas = [published_counts[label].cast("long") - col(label) for label in LABELS]
    status = (
        when(published_counts[LABELS[0]].isNull(), "missing")
        .when(isnull(LABELS[0]), "extra")
        .when((least(*deltas) < 0) & (greatest(*deltas) > 0), "mixed")
        .when(least(*deltas) < 0, "short")
        .when(greatest(*deltas) > 0, "over")
    )
    published = compact(updates).select(
        *RESULT_KEY, *(col(label).alias(f"pub_{label}") for label in LABELS)
    )
    return (
        recount.select(*RESULT_KEY, *LABELS)
        .join(published, list(RESULT_KEY), "full")
        .withColumn("status", status)
        .dropna(subset="status")
    )


def to_publication_facts(updates: DataFrame) -> DataFrame:
    """Convert published updates to facts, dropping tombstones and updates with incomplete keys."""
    total = sum(col(label).cast("long") for label in LABELS)
    facts = updates.select(
        *RESULT_KEY, total.alias("total"), col("appended_at").alias("at")
    )
    return facts.filter(col("total") > 0).dropna()


def keep_first_publications(facts: DataFrame) -> DataFrame:
    """Deduplicate publications to the earliest per key and total, keeping all arrivals."""
    is_arrival = isnull("total")
    first_publications = (
        facts.filter(~is_arrival)
        .groupBy(*RESULT_KEY, "total")
        .agg(F.min("at").alias("at"))
    )
    return facts.filter(is_arrival).unionByName(first_publications)


def missed_deadlines(
    facts: DataFrame,
    deadline_ms: int,
    max_rows_per_key: int | None = None,
    prior_misses: DataFrame | None = None,
) -> DataFrame:
    """Return the counted records whose result was published late or never.

    A key's n-th record is covered by the first update whose counters sum to at least n. A scan in
    descending order of total finds that update for every record without joining records to
    updates. ``max_rows_per_key`` is an upper bound on the number of facts per key, if known.

    An update can clear a miss but never cause one. If a key has only received new updates, its
    ``prior_misses`` can therefore replace its earlier facts, with two facts per miss.
    """
    if prior_misses is not None:
        facts = facts.unionByName(_misses_to_facts(prior_misses))
    # Keys often share a prefix, so sorting by their hash first is much faster.
    hashed = facts.withColumn("key_hash", xxhash64(*RESULT_KEY))
    keys = ["key_hash", *RESULT_KEY]
    # Keep updates in the numbering scan without counting them, so both scans share one shuffle.
    is_arrival = isnull("total")
    numbering = {"update_no": RunningSum(is_arrival.cast("long"))}
    numbered = running(hashed, keys, ["at"], numbering, group_rows=max_rows_per_key)
    total = col("total")
    update_no = when(is_arrival, col("update_no")).when(total < 0, -total)
    records_and_updates = numbered.withColumn("update_no", update_no)
    # Updates have a null update_no, so an update with total n sorts before the n-th record.
    with_publish_time = running(
        records_and_updates.withColumn("depth", -coalesce("update_no", "total")),
        keys,
        ["depth", "update_no"],
        {"published_at": RunningMin(when(total > 0, col("at")))},
        group_rows=max_rows_per_key,
    )
    is_on_time = col("published_at") <= add_millis("at", deadline_ms)
    return with_publish_time.filter(
        isnotnull("update_no") & ~is_on_time.eqNullSafe(True)
    ).select(*RESULT_KEY, "update_no", col("at").alias("arrived_at"), "published_at")


def _misses_to_facts(misses: DataFrame) -> DataFrame:
    """Convert each miss to two facts: its record and the first update that covered it.

    The record's sequence number is encoded as a negative total, which no update can have. A
    separate column would widen every row in the sort.
    """
    record_fields = "-update_no, arrived_at"
    update_fields = "update_no, published_at"
    return misses.selectExpr(
        *RESULT_KEY, f"stack(2, {record_fields}, {update_fields}) AS (total, at)"
    )
