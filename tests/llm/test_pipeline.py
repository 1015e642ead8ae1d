"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 20)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, data_dir, vocabulary):
    clean_texts = {n: generate_text(n, 400) for n in range(20)} | {20: f"x{PASSAGE}x"}
    dirty_texts = {
        21: "12345 !!!",
        22: None,
        23: clean_texts[0],
        24: clean_texts[1].upper(),
        25: f"{generate_text(25, 40)}({PASSAGE})",
        26: f"{generate_text(26, 40)} {ITEM}",
    }
    labelled_rows = [
        (n, text, "xx", "web", None) for n, text in (clean_texts | dirty_texts).items()
    ]
    unknown_language_row = (27, generate_text(27, 50, "жзийкл"), None, None, None)
    table(spark, [*labelled_rows, unknown_language_row], SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    tokenized_df = corpus_pipeline.run(spark, data_dir)
    actual = rows(tokenized_df, "doc_id", "n_chars", "round_trip", "token_ids")
    decoded = vocabulary.decode(pa.array([ids for *_, ids in actual])).to_pylist()
    expected = clean_texts | {25: f"{generate_text(25, 40)}()"}
    assert [row[:3] for row in actual] == [
        (n, len(text), True) for n, text in expected.items()
    ]
    assert decoded == [text.encode() for text in expected.values()]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    long_text_row = (50, generate_text("long", 100_000), "xx", "web", 1)
    edge_case_rows = [
        (n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_df = table(
        spark,
        [
            *edge_case_rows,
            long_text_row,
            long_text_row,
            (None, generate_text("no id", 80), "xx", None, 1),
        ],
        SCHEMA,
    )
    docs_df = with_conflicting_columns(
        input_df, "score", "fingerprint", "version", "kept", "words", "token_ids"
    )

    result_df = stage(spark, docs_df, data_dir)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs_df.dtypes
    clean_df = result_df.filter(col("lang") == "xx")
    expected_copies = 1 if stage is corpus_pipeline.remove_near_duplicates else 2
    assert rows(clean_df, "doc_id", "kept") == [(50, "extra")] * expected_copies + [
        (None, "extra")
    ]
    assert rows(stage(spark, docs_df.limit(0), data_dir)) == []
