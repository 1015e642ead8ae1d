"""Reports that run the operators with production settings on a directory of ``<table>.parquet``.

Reports contain digests instead of texts and token ids, so two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweir.llm.batches import flatten_lists, map_batches, with_computed_columns
from tallyweir.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from tallyweir.llm.chat import format_chats, extract_loss_text, parse_new_turns
from tallyweir.llm.decontamination import build_contamination_report
from tallyweir.llm.fingerprints import simhash_similarity, find_neighbours, simhash
from tallyweir.llm.hamming import to_hex
from tallyweir.llm.language import fit_profiles, identify_languages
from tallyweir.llm.near_duplicates import find_near_duplicate_groups
from tallyweir.llm.repeats import remove_duplicate_spans
from tallyweir.llm.storage import materialize_narrow
from tallyweir.llm.token_counts import count_tokens, read_piece_model
from tallyweir.llm.toxicity import fit_toxicity, score_toxicity
from tallyweir.llm.url_filter import ALLOW, BLOCK, apply_url_rules

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Production URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

_SMALL_FILE_BYTES = 128 << 20

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": "int64",
        "n_turns": "int64",
        "turns_sha256": "string",
        "loss_chars": "int64",
        "loss_sha256": "string",
        "formatted_chars": "int64",
        "n_windows": "int64",
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file to avoid running in one task."""
    docs = read_table(spark, data_dir, "documents")
    is_large = col("_metadata.file_size") > _SMALL_FILE_BYTES
    if len(docs.inputFiles()) == 1 and docs.where(is_large).isEmpty():
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""

    def hash_token_ids(token_ids: pa.Array) -> list[pa.Array]:
        ids, offsets = flatten_lists(token_ids)
        ids = ids.astype("<u4")
        return [
            pa.array(
                [hashlib.sha256(ids[a:b]).hexdigest() for a, b in pairwise(offsets)]
            )
        ]

    vocabulary = ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, vocabulary).drop("text"), vocabulary)
    decoded = decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")
    return with_computed_columns(
        decoded, "token_ids", "ids_sha256 string", hash_token_ids
    ).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of two thirds of the documents, then score them all."""
    held_out = _fold_index(3) == 1
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of three-word shingles, linking pairs within three bits."""
    docs = read_documents(spark, data_dir)
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to every page. Pages that match no rule are allowed."""
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, r)) for r in URL_RULES)))
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules.toDF("host", "path", "verdict")).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    items = read_table(spark, data_dir, "benchmark")
    return build_contamination_report(read_documents(spark, data_dir), items)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on three quarters of the documents, then classify them all."""
    held_out = _fold_index(4) == 2
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's 50-byte substrings that also occur in an earlier document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    n_bytes = _byte_length("text")
    return remove_duplicate_spans(docs, length=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - _byte_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 4,096-token context window."""
    counter = read_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, counter, limit=4096).select(
        "doc_id", _byte_length("text").alias("n_bytes"), "n_tokens", "over_limit"
    )


def compare_revisions(docs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute each document's SimHash similarity to its revision and to another document.

    ``docs`` must have unique ids. For each, ``revisions`` provides an edited ``text`` and the
    ``next_id`` to compare with. ``n_near`` counts the other corpus fingerprints within three bits.
    """
    originals = docs.select(
        "doc_id", "text", zeroifnull(length("text")).alias("n_chars")
    )
    originals = materialize_narrow(simhash(originals, ["doc_id", "n_chars"]))
    edited = simhash(
        revisions.withColumn("edited_sha256", sha2("text", 256)),
        ["doc_id", "next_id", "edited_sha256"],
    )
    neighbour_counts = find_neighbours(originals).select(
        "fingerprint", size("neighbours").alias("n_near")
    )
    return (
        edited.withColumnRenamed("fingerprint", "edited")
        .join(originals.drop("n_chars").toDF("next_id", "next"), "next_id")
        .join(
            originals.join(materialize_narrow(neighbour_counts), "fingerprint", "left"),
            "doc_id",
        )
        .select(
            "doc_id",
            col("n_chars").cast("long"),
            "edited_sha256",
            to_hex("fingerprint").alias("fingerprint"),
            to_hex("edited").alias("edited_fingerprint"),
            simhash_similarity("fingerprint", "edited").alias("near_edited"),
            simhash_similarity("fingerprint", "next").alias("near_next"),
            zeroifnull("n_near").cast("long").alias("n_near"),
        )
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations into windows, then parse each one back and compute its digests."""
    windows = format_chats(
        conversations, ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return (
        windows.withColumn("turns", parse_new_turns())
        .select(
            col("conv_id").cast("long"),
            "first_turn",
            size("turns").alias("n_turns"),
            array_join(lines, "").alias("lines"),
            extract_loss_text().alias("loss"),
            length("text").alias("n_chars"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .transform(
            map_batches, _digest_conversations, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
        )
    )


def _digest_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation. SHA-256 is sequential, so windows are streamed, not buffered."""
    windows = (window for batch in batches for window in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(windows, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], _CHAT_DIGEST_SCHEMA
        )


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_windows = 0
    for window in windows:
        turns_hash.update(window["lines"].encode())
        loss_hash.update(window["loss"].encode())
        n_turns += window["n_turns"]
        loss_chars += len(window["loss"])
        n_chars += window["n_chars"]
        n_windows += 1
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_windows,
    )


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _byte_length(column: str) -> Column:
    return zeroifnull(octet_length(column)).cast("long")
