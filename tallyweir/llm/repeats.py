"""Exact substring deduplication across documents using a sharded suffix array.

Each suffix is truncated to the bytes needed to decide a match, and suffixes with the same prefix
are routed to the same shard (``fragments``). Shards sort them by bucket-pointer refinement
(``suffix_buckets``), and the smallest document id in each final bucket keeps the substring.

The shard count scales with the corpus, so task memory stays bounded. Passages shared by very many
documents would still cause skew. Their substrings are deduplicated map-side first, and the rest are
partitioned by the hash of the whole substring and deduplicated incrementally on each shard.

The fragments are larger than the corpus, so the shards are searched in multiple passes. Each pass
rereads the corpus and releases its shuffle files before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    flatten,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweir.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from tallyweir.llm.batches import (
    CHUNK_SIZE,
    binary_array,
    iter_chunks,
    flatten_bytes,
    list_array,
    map_batches,
    with_computed_columns,
)
from tallyweir.llm.fragments import (
    NO_ANCHOR,
    ROUTING_BYTES,
    SPAN_SCHEMA,
    Fragments,
    FragmentBuffer,
)
from tallyweir.llm.identity import DOCUMENT_KEY, quoted, content_hash
from tallyweir.session import materialize, session_defaults, get_shuffle_partitions

SHARD_BYTES = 16 << 20
PASSES = 2

_MESSAGES = pa.schema(
    {
        "shard": "int32",
        "header": "binary",
        "body": "binary",
        "decided": pa.list_(pa.struct(SPAN_SCHEMA)),
    }
)

_SORT_BYTES = 1 << 17
_BUFFER_BYTES = 16 << 20

# A routing key is hot once it fills 1/16 of a shard, which gives about _SAMPLE_HITS sample hits.
_CROWDED_SHARE = 16
_LEAST_CROWDED = 1000
_SAMPLE_HITS = 25
_ROUTE_SLOTS = 1 << 24

# Delete each pass's shuffle files as soon as its spans are materialized.
_RELEASE_SHUFFLE = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def remove_duplicate_spans(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = SHARD_BYTES,
    passes: int = PASSES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs under a smaller ``doc_id``.

    Adds ``kept``, the remaining UTF-8 bytes, and ``removed``, the maximal removed spans as byte
    ranges ``(start, end)``. Existing columns with those names are replaced; others pass through.

    Matching uses the full input texts, regardless of size. Substrings never cross document
    boundaries, and repeats within a document are ignored. Null text is treated as empty. Rows with
    the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Every input row produces one output row.

    ``shard_bytes`` bounds task memory, and more ``passes`` trade extra reads for less shuffle
    space. Neither changes the result.
    """
    fields = "kept binary, removed array<struct<start: int, end: int>>"
    return with_computed_columns(
        _mark_duplicate_spans(docs, length, shard_bytes, passes),
        "kept",
        fields,
        _remove_spans,
    )


def deduplicate_substrings(
    docs: DataFrame, length: int = 50, passes: int = PASSES
) -> DataFrame:
    """Remove duplicate substrings from ``text``, preserving the input columns.

    Partial characters at span boundaries are dropped, as are documents left blank by a removal.
    Texts without duplicates are unchanged, including null and empty ones.
    """

    def decode_remaining_text(marked: pa.Array) -> list[pa.Array]:
        texts, spans = marked.flatten()
        pairs = zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist())
        return [
            pa.array(
                [
                    raw and _decode_outside_spans(raw, doc_spans)
                    for raw, doc_spans in pairs
                ],
                pa.string(),
            )
        ]

    passthrough_cols = [quoted(name) for name in docs.columns if name.lower() != "text"]
    packed = docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))
    marked = _mark_duplicate_spans(packed, length, SHARD_BYTES, passes)
    marked = marked.select("others", "kept", isnull("kept.spans").alias("untouched"))
    return (
        with_computed_columns(marked, "kept", "kept string", decode_remaining_text)
        .where(col("untouched") | col("kept").rlike(r"\S"))
        .select("others.*", col("kept").alias("text"))
        .select(*map(quoted, docs.columns))
    )


def _mark_duplicate_spans(
    docs: DataFrame, length: int, shard_bytes: int, passes: int
) -> DataFrame:
    """Add ``kept``, a struct of the text and its duplicate spans (may overlap; null if none)."""
    if not ROUTING_BYTES <= length <= NO_ANCHOR:
        raise ValueError(
            f"the length must be from {ROUTING_BYTES} to {NO_ANCHOR} bytes"
        )
    if passes < 1:
        raise ValueError("the search needs at least one pass")
    text_bytes, n_ids, n_distinct_ids = docs.agg(
        F.sum(octet_length("text")), count("doc_id"), count_distinct("doc_id")
    ).first()
    # Unique ids already identify the texts, and a constant version adds no shuffle cost.
    version = (
        content_hash(col("docs.text"))
        if n_ids > n_distinct_ids
        else lit(0).cast("long")
    )
    docs = docs.alias("docs")
    corpus = docs.select(
        col("doc_id").cast("long"), version.alias("version"), "text"
    ).dropna()

    partitioners = _build_partitioners(
        corpus, length, text_bytes or 0, shard_bytes, passes
    )
    with session_defaults(docs.sparkSession, _RELEASE_SHUFFLE):
        spans_by_pass = [
            materialize(_find_duplicate_spans(corpus, partitioner))
            for partitioner in partitioners
        ]
    spans = flatten(collect_list("spans")).alias("spans")
    duplicate_spans = (
        reduce(DataFrame.union, spans_by_pass).groupBy(*DOCUMENT_KEY).agg(spans)
    )
    join_condition = (col("docs.doc_id") == col("found.doc_id")) & (
        version == col("found.version")
    )
    passthrough_cols = [
        f"docs.{quoted(name)}" for name in docs.columns if name.lower() != "kept"
    ]
    return docs.join(duplicate_spans.alias("found"), join_condition, "left").select(
        *passthrough_cols, struct("docs.text", "found.spans").alias("kept")
    )


@dataclass(frozen=True)
class _FragmentPartitioner:
    """Partitions documents into compressed fragment blocks, one per shard on each flush."""

    length: int
    shards: int
    crowded_slots: np.ndarray
    part: int = 0
    parts: int = 1

    def messages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_buffer = FragmentBuffer()
        string_buffer = FragmentBuffer()
        for texts in _iter_text_chunks(batches, self.length):
            fragments = texts.by_least_gram(self.length, self.part, self.parts)
            slots = fragments.routes(self.length) % _ROUTE_SLOTS
            is_hot = (self.crowded_slots[slots >> 3] >> (slots & 7) & 1).astype(bool)
            if is_hot.any():
                hot_fragments = fragments.take(np.flatnonzero(is_hot))
                is_duplicate = hot_fragments.repeated(self.length)
                yield from self._decided(
                    hot_fragments.flagged_spans(is_duplicate, self.length)
                )
                string_buffer.add(
                    hot_fragments.by_whole_string(self.length, skipped=is_duplicate)
                )
                fragments = fragments.take(np.flatnonzero(~is_hot))
            run_buffer.add(fragments)
            yield from self._emptied(run_buffer, string_buffer, from_size=_BUFFER_BYTES)
        yield from self._emptied(run_buffer, string_buffer, from_size=1)

    def _emptied(
        self, run_buffer: FragmentBuffer, string_buffer: FragmentBuffer, from_size: int
    ) -> Iterator[pa.RecordBatch]:
        if run_buffer.size >= from_size:
            yield self._blocks(run_buffer.take_all())
        if string_buffer.size >= from_size:
            yield from self._decided(string_buffer.settle_strings().spans())
            if string_buffer.size >= from_size / 2:
                yield self._blocks(string_buffer.take_all())

    def _decided(self, spans: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if len(spans):
            span_list = list_array(spans.to_struct_array(), np.array([0, len(spans)]))
            yield _build_shuffle_batch(
                shard=[spans["doc_id"][0].as_py() % self.shards], decided=span_list
            )

    def _blocks(self, fragments: Fragments) -> pa.RecordBatch:
        routing_keys = fragments.routes(self.length)
        shard_ids = (routing_keys % self.shards).astype(np.min_scalar_type(self.shards))
        order = np.argsort(shard_ids, kind="stable")
        bounds = run_offsets(shard_ids[order])
        packed = [
            fragments.take(order[start:end]).pack()
            for start, end in zip(bounds, bounds[1:])
        ]
        return _build_shuffle_batch(
            shard=shard_ids[order[bounds[:-1]]],
            header=[header for header, _ in packed],
            body=[body for _, body in packed],
        )


def _build_partitioners(
    corpus: DataFrame, length: int, text_bytes: int, shard_bytes: int, passes: int
) -> list[_FragmentPartitioner]:
    """Build one partitioner per pass, with enough shards for that pass's share of the fragments."""
    strings_per_fragment = (length - ROUTING_BYTES + 2) / 2
    n_fragments = text_bytes / strings_per_fragment / passes
    fragment_bytes = n_fragments * (strings_per_fragment + length - 1)
    n_shards = max(
        get_shuffle_partitions(corpus.sparkSession),
        int(fragment_bytes // shard_bytes) + 1,
    )
    crowded_from = max(_LEAST_CROWDED, n_fragments / n_shards / _CROWDED_SHARE)
    hot_slots = _estimate_hot_slots(corpus, length, crowded_from)
    return [
        _FragmentPartitioner(length, n_shards, hot_slots, pass_idx, passes)
        for pass_idx in range(passes)
    ]


def _find_duplicate_spans(
    corpus: DataFrame, partitioner: _FragmentPartitioner
) -> DataFrame:
    """Run one pass and return the duplicate ``spans`` for each document that has any."""
    # Map-side deduplication depends on row order, so sort to make task retries deterministic.
    return (
        corpus.sortWithinPartitions(*DOCUMENT_KEY)
        .transform(map_batches, partitioner.messages, from_arrow_schema(_MESSAGES))
        .repartitionById(partitioner.shards, "shard")
        .transform(
            map_batches,
            partial(_search_shard, partitioner.length),
            from_arrow_schema(SPAN_SCHEMA),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )


def _estimate_hot_slots(
    corpus: DataFrame, length: int, crowded_from: float
) -> np.ndarray:
    """Return a fixed-size bitmap that marks the slots of hot routing keys.

    The bitmap is estimated from a sample. It affects only routing, never the duplicates found.
    """

    def extract_routing_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in _iter_text_chunks(batches, length):
            routing_keys = texts.by_least_gram(length).routes(length)
            yield pa.record_batch({"route": routing_keys.view(np.int64)})

    slots = (
        corpus.sample(min(1.0, _SAMPLE_HITS / crowded_from), seed=0)
        .transform(map_batches, extract_routing_keys, "route long")
        .groupBy("route")
        .count()
        .where(col("count") >= _SAMPLE_HITS)
        .select(pmod("route", lit(_ROUTE_SLOTS)).cast("int"))
        .distinct()
    )
    is_hot = np.zeros(_ROUTE_SLOTS, bool)
    is_hot[slots.toArrow().column(0).to_numpy()] = True
    return np.packbits(is_hot, bitorder="little")


def _iter_text_chunks(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[Fragments]:
    """Yield documents in chunks of bounded size, splitting long ones into overlapping pieces."""
    for chunk in iter_chunks(batches, "text"):
        pieces = Fragments.of_documents(chunk).split_long(CHUNK_SIZE, length)
        for rows in bounded_slices(pieces.sizes, CHUNK_SIZE):
            yield Fragments(pieces.origins[rows], pieces.texts[rows])


def _build_shuffle_batch(**columns) -> pa.RecordBatch:
    """Build a batch of shuffle rows holding either blocks to search or already resolved spans."""
    nulls = pa.nulls(len(columns["shard"]))
    arrays = [
        pa.array(columns.get(field.name, nulls)).cast(field.type) for field in _MESSAGES
    ]
    return pa.record_batch(arrays, _MESSAGES)


def _search_shard(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    run_buffer = FragmentBuffer()
    string_buffer = FragmentBuffer()
    compaction_threshold = _BUFFER_BYTES
    for batch in batches:
        yield pa.RecordBatch.from_struct_array(batch["decided"].flatten())
        blocks = batch.select(["header", "body"]).drop_null().to_pydict()
        for block in map(Fragments.unpack, blocks["header"], blocks["body"]):
            (
                string_buffer if block.origins["anchor"][0] == NO_ANCHOR else run_buffer
            ).add(block)
            if string_buffer.size >= compaction_threshold:
                yield string_buffer.settle_strings().spans()
                compaction_threshold = string_buffer.size + _BUFFER_BYTES
    if string_buffer.size:
        yield string_buffer.settle_strings().spans()
    if run_buffer.size:
        yield from _search_runs(run_buffer.take_all(), length)


def _search_runs(shard: Fragments, length: int) -> Iterator[pa.RecordBatch]:
    """Sort suffixes a few routing keys at a time. Identical fragments are sorted only once."""
    distinct, duplicates = _select_candidate_fragments(shard, length)[0].split_copies()
    yield duplicates.spans()
    shard, key_offsets = _select_candidate_fragments(distinct, length)
    for group in bounded_slices(row_sums(shard.sizes, key_offsets), _SORT_BYTES):
        fragments = shard.take(
            np.arange(key_offsets[group.start], key_offsets[group.stop])
        )
        yield fragments.flagged_spans(fragments.repeated(length), length)


def _select_candidate_fragments(
    fragments: Fragments, length: int
) -> tuple[Fragments, np.ndarray]:
    """Return fragments grouped by routing key, with offsets, skipping single-document keys."""
    routing_keys = fragments.routes(length)
    order = np.argsort(routing_keys)
    bounds = run_offsets(routing_keys[order])
    doc_ids = fragments.origins["doc_id"][order]
    min_ids, max_ids = (
        ufunc.reduceat(doc_ids, bounds[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    sizes = np.diff(bounds)
    return fragments.take(
        order[np.repeat(min_ids < max_ids, sizes)]
    ), lengths_to_offsets(sizes[min_ids < max_ids])


def _remove_spans(marked: pa.Array) -> list[pa.Array]:
    """Return each text's remaining bytes and its spans, merging overlapping or adjacent spans."""
    texts, spans = marked.flatten()
    data, offsets = flatten_bytes(texts)
    rows = offsets_to_row_indices(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    # Leave a one-position gap after each text so spans from adjacent texts never merge.
    bases = offsets + np.arange(len(offsets))
    starts, ends = (
        np.sort(field.to_numpy() + bases[rows]) for field in spans.flatten().flatten()
    )
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    rows, starts, ends = (
        rows[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )

    split_points = np.column_stack([starts - rows, ends - rows]).ravel()
    segment_lengths = np.diff(split_points, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    bounds = [
        (positions - bases[rows]).astype(np.int32) for positions in (starts, ends)
    ]
    return [
        binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
        list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets),
    ]


def _decode_outside_spans(raw: bytes, spans: list[dict] | None) -> str:
    """Decode each remaining segment separately so two partial characters cannot form a new one."""
    segments, cursor = [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        segments.append(raw[cursor:start])
        cursor = max(cursor, end)
    return "".join(
        segment.decode(errors="ignore") for segment in (*segments, raw[cursor:])
    )
