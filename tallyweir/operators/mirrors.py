"""Find groups of client names under which the same events were relayed.

Two clients are linked if they share enough events. A self-join on the event key would be quadratic
in the number of clients per event, so events are split by client count:

* A *rare* event has at most ``max_rare`` clients, which are paired directly.
* A client's set of *popular* events is its *profile*. Clients with identical profiles are
  deduplicated, so a relay to any number of names collapses to one row.
* A profile *dominates* a run of events if it contains enough of them (well over half) that any two
  such profiles must be linked. Profiles that dominate the same runs form a *class*. Classes that
  share a run are linked at the class level, so a lossy relay also collapses to one row.
* The remaining profile pairs are pruned with a prefix filter. Each candidate pair is then compared
  once using bitmaps, 64 events at a time.

Every step is exact. A pair's total overlap is the sum of its rare and popular overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_overlap,
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from tallyweir.functions.bitmaps import bitmap_agg, word_index
from tallyweir.operators.components import connected_components
from tallyweir.operators.logs import with_offsets
from tallyweir.operators.skew import broadcast_if_small, with_group_minimum
from tallyweir.session import materialize, get_shuffle_partitions

_EVENT_KEY = ["num_value", "event_time"]
_CLIENT_PAIR_KEY = ["client_name", "partner"]
_PROFILE_PAIR_KEY = ["profile", "partner_profile"]
_WORD_KEY = ["anchor", "word"]
_CLASS_PAIR_KEY = ["class", "partner_class"]
_TILE_ROWS = 256


def find_mirrored_groups(
    records: DataFrame, min_shared: int = 10, max_rare: int = 16
) -> DataFrame:
    """Return each linked client's group name (its minimum client name), group size and link count."""
    shared_events = _find_shared_events(records)
    rare_overlaps = _count_rare_overlaps(
        shared_events.filter(col("clients") <= max_rare)
    )
    popular_events = shared_events.filter(col("clients") > max_rare)
    if popular_events.isEmpty():
        edges = rare_overlaps.filter(col("overlap") >= min_shared).select(
            *_CLIENT_PAIR_KEY, lit(1).alias("links")
        )
    else:
        edges = _build_edges_via_profiles(
            materialize(rare_overlaps), popular_events, min_shared
        )
    edges = materialize(edges)

    members = connected_components(edges.select(*_CLIENT_PAIR_KEY)).toDF(
        "client_name", "group_name"
    )
    group_sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    link_counts = edges.groupBy("client_name").agg(F.sum("links").alias("links"))
    return (
        members.join(broadcast_if_small(group_sizes), "group_name")
        .join(link_counts, "client_name")
        .select("client_name", "group_name", "group_size", "links")
    )


def _find_shared_events(records: DataFrame) -> DataFrame:
    """Return each client's distinct shared events, with the event's client count in ``clients``."""
    client_events = records.select("client_name", *_EVENT_KEY).filter(
        col("num_value").isNotNull()
    )
    duplicate_keys = (
        client_events.groupBy(*_EVENT_KEY)
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    candidates = materialize(
        client_events.join(
            broadcast_if_small(duplicate_keys), _EVENT_KEY, "semi"
        ).distinct()
    )
    client_counts = candidates.groupBy(*_EVENT_KEY).agg(count("*").alias("clients"))
    return candidates.join(
        broadcast_if_small(client_counts.filter(col("clients") > 1)), _EVENT_KEY
    )


def _count_rare_overlaps(rare_events: DataFrame) -> DataFrame:
    """Count the rare events shared by each pair of clients, emitting both directions.

    All events of a relayed run have the same client set, so events are counted per set first and
    each set is exploded into pairs only once.
    """
    return (
        rare_events.groupBy(*_EVENT_KEY)
        .agg(sort_array(collect_list("client_name")).alias("names"))
        .groupBy("names")
        .count()
        .withColumn("client_name", explode("names"))
        .withColumn("partner", explode(array_remove("names", col("client_name"))))
        .groupBy(*_CLIENT_PAIR_KEY)
        .agg(F.sum("count").alias("overlap"))
    )


def _build_edges_via_profiles(
    rare_overlaps: DataFrame, popular_events: DataFrame, min_shared: int
) -> DataFrame:
    """Build a reduced edge list with the same connected components as the full link graph.

    ``links`` is the number of client links that each edge represents.
    """
    client_profiles = _assign_client_profiles(popular_events)
    representatives = client_profiles.filter(col("client_name") == col("profile"))
    profile_events = materialize(
        popular_events.join(representatives, "client_name").select(
            "profile", *_EVENT_KEY, "clients"
        )
    )
    bitmaps = materialize(_build_profile_bitmaps(profile_events, min_shared))
    profile_lookup = client_profiles.select("client_name", "profile")
    rare_overlaps = rare_overlaps.join(profile_lookup, "client_name", "left").join(
        profile_lookup.toDF("partner", "partner_profile"), "partner", "left"
    )
    popular_overlaps = _count_popular_overlaps(
        rare_overlaps.select(*_PROFILE_PAIR_KEY).dropna().distinct(), bitmaps
    )
    popular_count = coalesce("popular_overlap", lit(0))
    direct_edges = (
        rare_overlaps.join(popular_overlaps, _PROFILE_PAIR_KEY, "left")
        .filter(
            (popular_count < min_shared)
            & (col("overlap") + popular_count >= min_shared)
        )
        .select(*_CLIENT_PAIR_KEY, lit(1).alias("links"))
    )
    profile_edges = materialize(
        _build_profile_edges(
            bitmaps, representatives.select("profile", "size"), min_shared
        )
    )
    # A profile with any edge has enough events to link to itself, so the sum includes its own clients.
    link_counts = (
        profile_edges.groupBy("profile")
        .agg((F.sum("clients") - 1).alias("links"))
        .filter("links > 0")
    )
    member_edges = profile_lookup.join(materialize(link_counts), "profile").select(
        "client_name", "profile", "links"
    )
    return direct_edges.union(member_edges).union(
        profile_edges.select(*_PROFILE_PAIR_KEY, lit(0))
    )


def _build_profile_edges(
    bitmaps: DataFrame, profile_sizes: DataFrame, min_shared: int
) -> DataFrame:
    """Build edges from each profile to its linked profiles and classes, with their client counts."""
    classes = materialize(
        _assign_profile_classes(bitmaps, min_shared).join(profile_sizes, "profile")
    )
    prefix_bitmaps = materialize(
        bitmaps.filter(col("telling") != 0)
        .join(classes, "profile")
        .select(*_WORD_KEY, "class", "runs", "profile", "telling")
    )
    class_pairs = _find_candidate_class_pairs(prefix_bitmaps)
    is_known_link = (col("class") == col("partner_class")) | arrays_overlap(
        "runs", "partner_runs"
    )

    class_members = prefix_bitmaps.drop("runs")
    candidate_pairs = (
        class_pairs.filter(~is_known_link & (col("class") < col("partner_class")))
        .select(*_WORD_KEY, *_CLASS_PAIR_KEY)
        .join(class_members, [*_WORD_KEY, "class"])
        .join(_add_partner_prefix(class_members), [*_WORD_KEY, "partner_class"])
        .filter(_shares_prefix_event())
        .select(*_PROFILE_PAIR_KEY)
        .distinct()
    )
    both_directions = stack(
        lit(2), *_PROFILE_PAIR_KEY, *reversed(_PROFILE_PAIR_KEY)
    ).alias(*_PROFILE_PAIR_KEY)
    verified_edges = (
        _count_popular_overlaps(candidate_pairs, bitmaps)
        .filter(col("popular_overlap") >= min_shared)
        .select(both_directions)
        .join(profile_sizes.toDF("partner_profile", "clients"), "partner_profile")
    )
    class_sizes = (
        classes.groupBy("class").agg(F.sum("size")).toDF("partner_class", "clients")
    )
    class_edges = materialize(
        class_pairs.filter(is_known_link)
        .select(*_CLASS_PAIR_KEY)
        .distinct()
        .join(class_sizes, "partner_class")
    )
    linked_client_counts = class_edges.groupBy("class").agg(
        F.sum("clients").alias("clients")
    )
    return (
        verified_edges.select(*_PROFILE_PAIR_KEY, "clients")
        .union(
            classes.join(linked_client_counts, "class").select(
                "profile", "class", "clients"
            )
        )
        .union(class_edges.select(*_CLASS_PAIR_KEY, lit(0)))
    )


def _assign_profile_classes(bitmaps: DataFrame, min_shared: int) -> DataFrame:
    """Return the ``runs`` each profile dominates and its ``class``, named after its minimum profile.

    A run is the set of events with the same anchor. Two profiles that each contain at least
    (n + ``min_shared``) / 2 of a run's n events share at least ``min_shared`` of them. A profile
    that dominates no run forms a singleton class.
    """
    run_sizes = (
        bitmaps.groupBy(*_WORD_KEY)
        .agg(bit_count(bit_or("events")).alias("events"))
        .groupBy("anchor")
        .agg(F.sum("events").alias("run_events"))
    )
    dominates_run = 2 * col("held") >= col("run_events") + min_shared
    profile_runs = (
        bitmaps.groupBy("profile", "anchor")
        .agg(F.sum(bit_count("events")).alias("held"))
        .join(broadcast_if_small(run_sizes), "anchor")
        .groupBy("profile")
        .agg(sort_array(collect_list(when(dominates_run, col("anchor")))).alias("runs"))
    )
    singleton_key = when(size("runs") == 0, col("profile"))
    profile_runs = profile_runs.withColumn(
        "kind", struct("runs", singleton_key.alias("alone"))
    )
    return with_group_minimum(profile_runs, "kind", "profile", "class").drop("kind")


def _assign_client_profiles(popular_events: DataFrame) -> DataFrame:
    """Return each client's ``profile``, named after its minimum client, and the profile's ``size``.

    Event sets are identified by their size and a 128-bit fingerprint.
    """
    hash_halves = (
        bit_xor(xxhash64(lit(half), *_EVENT_KEY)).alias(half)
        for half in ("high", "low")
    )
    fingerprints = materialize(
        popular_events.groupBy("client_name").agg(
            struct(count("*"), *hash_halves).alias("fingerprint")
        )
    )
    profiles = fingerprints.groupBy("fingerprint").agg(
        F.min("client_name").alias("profile"), count("*").alias("size")
    )
    return materialize(
        fingerprints.join(materialize(profiles), "fingerprint").drop("fingerprint")
    )


def _build_profile_bitmaps(profile_events: DataFrame, min_shared: int) -> DataFrame:
    """Build bitmaps of each profile's ``events`` and of its prefix-filter subset, ``telling``.

    The prefix excludes a profile's ``min_shared - 1`` most popular events. The least popular of
    ``min_shared`` shared events cannot be among those for either profile, so linked profiles always
    share a prefix event.
    """
    popularity_window = Window.partitionBy("profile").orderBy(
        desc("clients"), *_EVENT_KEY
    )
    most_popular = profile_events.select(
        "profile", *_EVENT_KEY, row_number().over(popularity_window).alias("place")
    ).filter(col("place") < min_shared)
    # Number events within their anchor (minimum profile) to pack a relayed run into few bitmap words.
    event_anchors = profile_events.groupBy(*_EVENT_KEY).agg(
        F.min("profile").alias("anchor")
    )
    return (
        profile_events.join(
            with_offsets(event_anchors, "anchor", "number", _EVENT_KEY), _EVENT_KEY
        )
        .join(most_popular, ["profile", *_EVENT_KEY], "left")
        .groupBy("profile", "anchor", word_index("number"))
        .agg(
            bitmap_agg("number").alias("events"),
            bitmap_agg("number", col("place").isNull()).alias("telling"),
        )
    )


def _find_candidate_class_pairs(prefix_bitmaps: DataFrame) -> DataFrame:
    """Find the class pairs that share a prefix event in each bitmap word, including self-pairs.

    The join is salted in proportion to each word's class count, to spread skewed words across tasks.
    """
    class_bitmaps = prefix_bitmaps.groupBy(*_WORD_KEY, "class", "runs").agg(
        bit_or("telling").alias("telling")
    )
    tile_counts = class_bitmaps.groupBy(*_WORD_KEY).agg(
        ceil(count("*") / _TILE_ROWS).alias("tiles")
    )
    class_bitmaps = materialize(class_bitmaps.join(tile_counts, _WORD_KEY))
    left = class_bitmaps.withColumn("tile", pmod(F.hash("class"), col("tiles")))
    all_tiles = explode(sequence(lit(0), col("partner_tiles") - 1))
    right = _add_partner_prefix(class_bitmaps).withColumn("tile", all_tiles)
    join_keys = [*_WORD_KEY, "tile"]
    return (
        _repartition_for_join(left, join_keys)
        .join(right.hint("merge"), join_keys)
        .filter(_shares_prefix_event())
    )


def _shares_prefix_event() -> Column:
    return col("telling").bitwiseAND(col("partner_telling")) != 0


def _count_popular_overlaps(profile_pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    shared_count = bit_count(col("events").bitwiseAND(col("partner_events")))
    return (
        _repartition_for_join(profile_pairs, ["profile"])
        .join(bitmaps, "profile")
        .join(_add_partner_prefix(bitmaps), ["partner_profile", *_WORD_KEY])
        .groupBy(*_PROFILE_PAIR_KEY)
        .agg(F.sum(shared_count).alias("popular_overlap"))
    )


def _add_partner_prefix(bitmaps: DataFrame) -> DataFrame:
    non_key_columns = (name for name in bitmaps.columns if name not in _WORD_KEY)
    return bitmaps.withColumnsRenamed(
        {name: f"partner_{name}" for name in non_key_columns}
    )


def _repartition_for_join(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Repartition explicitly so that a fan-out join keeps full parallelism even on a small input."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
