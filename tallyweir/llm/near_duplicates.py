"""Near-duplicate document clustering using SimHash over word shingles and a trie self-join.

Rows are first deduplicated by fingerprint. Two fingerprints within Hamming distance ``r`` match on
at least one of ``r + 1`` blocks, so Spark can partition them into tries that are searched
independently. Each task traverses node pairs, prunes a pair once its distance exceeds ``r``, and
emits only a spanning forest of the edges. Spark then merges the forests into connected components.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyweir.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from tallyweir.llm.batches import iter_chunks, map_batches
from tallyweir.llm.hamming import (
    BUCKET_KEY,
    build_block_masks,
    explode_tiles,
    aggregate_fingerprints,
    assign_tiled_buckets,
)
from tallyweir.llm.identity import (
    DOCUMENT_KEY,
    deduplicate_documents,
    select_key_and_text,
    exclude_documents,
)
from tallyweir.llm.linkage import propagate_min_labels, find_component_roots
from tallyweir.llm.storage import materialize_narrow
from tallyweir.llm.trie import TrieForest

TILE_ROWS = 100_000

_EDGE_SCHEMA = (
    "one struct<key: long, label: long>, other struct<key: long, label: long>"
)
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the component's smallest id.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every shingle in the text
    contributes to the SimHash, including repeats, and tied bits are zero. A text with too few words
    forms a single shingle. A null or blank text has fingerprint zero and is clustered normally.

    Rows with the same id and text are deduplicated. Different texts with the same id are separate
    documents. A row with a null id creates no edges and has a null component. Other columns are
    ignored, and empty input produces empty output.
    """
    return _cluster_documents(docs, shingle_words, max_distance).drop("version")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns.

    Rows with the same id and text are deduplicated. Distinct texts that share the smallest id are
    all kept, as is every distinct text with a null id.
    """
    groups = _cluster_documents(docs, shingle_words, max_distance)
    duplicates = groups.filter(col("doc_id") != col("component_id"))
    return exclude_documents(deduplicate_documents(docs), duplicates)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Each trie holds at most about twice ``tile_rows`` fingerprints. Larger buckets are split into
    tiles, and every pair of tiles is searched together.
    """
    distinct = materialize_narrow(
        fingerprints.dropna(subset=["doc_id", "fingerprint"])
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("label"))
    )
    node = struct(col("fingerprint").alias("key"), "label")
    tries = (
        assign_tiled_buckets(
            distinct, build_block_masks(max_distance + 1, max_distance), tile_rows
        )
        .withColumn("partner", explode_tiles())
        .filter((col("tile") != col("partner")) | (col("tiles") == 1))
        .groupBy(*BUCKET_KEY, least("tile", "partner"), greatest("tile", "partner"))
        .agg(collect_list(node).alias("members"))
        .select("members")
    )
    edges = map_batches(
        tries, partial(_find_spanning_edges, max_distance), _EDGE_SCHEMA
    )
    components = propagate_min_labels(distinct.toDF("key", "label"), edges)
    components = components.toDF("fingerprint", "component_id")
    component = when(col("doc_id").isNotNull(), col("component_id"))
    return fingerprints.join(components, "fingerprint", "left").select(
        *fingerprints.columns, component.alias("component_id")
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    return cluster_fingerprints(
        materialize_narrow(_compute_fingerprints(docs, shingle_words)), max_distance
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_shingle(start: Column) -> Column:
        words = (get("words", start + offset) for offset in range(shingle_words))
        return xxhash64(concat_ws(" ", *words))

    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    last_start = greatest(size("words") - shingle_words, lit(0))
    starts = when(size("words") > 0, sequence(lit(0), last_start))
    shingle_hashes = (
        select_key_and_text(docs)
        .select(
            *DOCUMENT_KEY,
            regexp_extract_all(lowered, lit(_WORD_PATTERN), 0).alias("words"),
        )
        .select(*DOCUMENT_KEY, transform(starts, hash_shingle).alias("hashes"))
        .select(
            *DOCUMENT_KEY, explode_outer("hashes").alias("hash"), lit(1).alias("weight")
        )
    )
    return aggregate_fingerprints(shingle_hashes, DOCUMENT_KEY)


def _find_spanning_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each member list as a trie and link members to the smallest in their component."""
    for chunk in iter_chunks(batches, "members"):
        members = chunk["members"].flatten()
        offsets = lengths_to_offsets(chunk["members"].value_lengths().to_numpy())
        keys, labels = (field.to_numpy() for field in members.flatten())
        key_order = np.lexsort((keys.view(np.uint64), offsets_to_row_indices(offsets)))
        label_order = np.lexsort((keys, labels))
        ranks = np.argsort(label_order)[key_order]
        pairs = TrieForest(keys[key_order].view(np.uint64), offsets).close_pairs(radius)
        roots = label_order[
            find_component_roots(len(keys), ((ranks[a], ranks[b]) for a, b in pairs))
        ]
        non_root = roots != label_order
        endpoints = members.take(label_order[non_root]), members.take(roots[non_root])
        yield pa.record_batch(list(endpoints), ["one", "other"])
