"""Document keys for joining per-text results back to their source rows.

Ids may be duplicated or null, so a document is keyed by its id and a hash of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, to_json, xxhash64

from tallyweir.llm.storage import materialize_narrow
from tallyweir.operators.skew import broadcast_if_small

DOCUMENT_KEY = ("doc_id", "version")


def content_hash(text: Column) -> Column:
    """Return a 64-bit hash of the text. The result is never null."""
    return xxhash64(text)


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the ``DOCUMENT_KEY`` columns and ``text``, to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("long"), content_hash(col("text")).alias("version"), "text"
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOCUMENT_KEY`` is not in ``excluded``."""
    excluded_keys = materialize_narrow(excluded.select(*DOCUMENT_KEY))
    excluded_keys = broadcast_if_small(excluded_keys, stored=True).alias("listed")
    same_id = col("docs.doc_id").eqNullSafe(col("listed.doc_id"))
    same_text = content_hash(col("docs.text")) == col("listed.version")
    return docs.alias("docs").join(excluded_keys, same_id & same_text, "left_anti")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per ``DOCUMENT_KEY``, breaking ties by a hash of all columns.

    Only rows with duplicate ids are shuffled, after a map-side partial aggregation.
    """
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    duplicate_ids = materialize_narrow(duplicate_ids)
    if duplicate_ids.isEmpty():
        return docs
    docs = docs.alias("docs")
    duplicate_ids = broadcast_if_small(duplicate_ids, stored=True).alias("repeated")
    same_id = col("docs.doc_id").eqNullSafe(col("repeated.doc_id"))
    deduplicated = (
        docs.join(duplicate_ids, same_id, "left_semi")
        .select(struct("*").alias("row"))
        .groupBy("row.doc_id", content_hash(col("row.text")))
        .agg(min_by("row", xxhash64(to_json("row"))).alias("chosen"))
        .select("chosen.*")
    )
    return docs.join(duplicate_ids, same_id, "left_anti").union(deduplicated)


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
