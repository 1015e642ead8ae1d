"""Convert raw documents to token ids in five stages, writing each stage's output to Parquet.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the session, the previous stage's output and the dataset directory. All but the
last preserve their input columns, including extra ones. Every stage accepts nulls in any column,
duplicate rows and texts of any length. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, zeroifnull

from tallyweir.llm.byte_bpe import ByteBpe, encode_and_verify
from tallyweir.llm.decontamination import drop_contaminated
from tallyweir.llm.language import fit_profiles, filter_by_language
from tallyweir.llm.near_duplicates import drop_near_duplicates
from tallyweir.llm.queries import (
    BYTE_BPE_FILE,
    read_documents,
    read_table,
    resolve_tokenizer_path,
)
from tallyweir.llm.repeats import deduplicate_substrings
from tallyweir.session import build_session, new_workspace


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles from the ``lang`` labels and drop documents that match no profile.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are scored as usual.
    """
    return filter_by_language(docs, fit_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, and one copy of each text with a null id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur in a lower-id document, and update ``n_chars``.

    A document is dropped only if this leaves it blank. Null text stays null, with ``n_chars`` 0.
    """
    deduped_df = deduplicate_substrings(docs, length=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    n_chars = zeroifnull(length("text")).cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", n_chars)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``.

    Existing columns with those names are overwritten. ``round_trip`` indicates whether the ids
    decode to the original bytes. Null text is treated as empty.
    """
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    return encode_and_verify(docs, tokenizer).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping outputs in a new workspace in the shared folder."""
    workspace = new_workspace(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
