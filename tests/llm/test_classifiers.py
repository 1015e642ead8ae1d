"""Test the language and toxicity classifiers against Python references and held-out documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import desc

from tallyweir.llm import queries
from tallyweir.llm.factorization import FactorizationMachine, SparseRows
from tallyweir.llm.language import (
    NGRAM_HASH_MULTIPLIER,
    fit_profiles,
    identify_languages,
    filter_by_language,
)
from tallyweir.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

# Synthetic languages with different alphabets.
ALPHABETS = {"aa": "aabcdeef", "bb": "defgghié", "cc": "αβγδεa"}


def get_top_ngrams(texts, top_k):
    counts = Counter()
    for text in filter(lambda text: any(map(str.isalpha, text or "")), texts):
        lowered = "".join(character.lower()[0] for character in text)
        for word, frequency in Counter(
            regex.findall(r"[\p{L}\p{M}]+", lowered)
        ).items():
            for n in (1, 2, 3):
                for start in range(len(word) + 3 - n):
                    counts[f" {word} "[start : start + n]] += frequency
    hash_counts = Counter()
    for ngram, count in counts.items():
        ngram_hash = 0
        for character in ngram:
            ngram_hash = (
                (ngram_hash + ord(character)) * NGRAM_HASH_MULTIPLIER % (1 << 32)
            )
        hash_counts[ngram_hash] += count if ngram != " " else 0
    return sorted(+hash_counts, key=lambda h: (-hash_counts[h], h))[:top_k]


def predict_language(text, profiles):
    doc_ngrams = get_top_ngrams([text], 300)
    if not doc_ngrams:
        return "und", 0.0

    def distance(language):
        ranks = {ngram: rank for rank, ngram in enumerate(profiles[language])}
        return sum(
            abs(ranks[g] - rank) if g in ranks else 1000
            for rank, g in enumerate(doc_ngrams)
        )

    best_language = min(sorted(profiles), key=distance)
    return best_language, pytest.approx(
        1 - distance(best_language) / (1000 * len(doc_ngrams))
    )


@pytest.fixture(scope="module")
def lessons():
    texts = [
        (name, generate_text(n, 200, alphabet))
        for name, alphabet in ALPHABETS.items()
        for n in range(8)
    ]
    return [*texts, texts[0], (None, "unlabelled"), ("aa", None), ("dd", "12345")]


@pytest.fixture(scope="module")
def profiles(spark, lessons):
    return fit_profiles(
        with_conflicting_columns(
            table(spark, lessons, "lang string, text string"), "gram"
        )
    )


def test_profiles_rank_ngrams_by_frequency(lessons, profiles):
    assert profiles.profiles == {
        name: get_top_ngrams([text for lang, text in lessons if lang == name], 1000)
        for name in ALPHABETS
    }


def test_predicts_language_with_nearest_profile(spark, profiles):
    mixed_language_text = (
        generate_text(1, 20_000, ALPHABETS["aa"])
        + " "
        + generate_text(2, 90_000, ALPHABETS["cc"])
    )
    texts = [
        mixed_language_text,
        *(generate_text(9, 5, alphabet) for alphabet in ALPHABETS.values()),
        *EDGE_CASE_TEXTS,
        "\u0301",
    ]
    input_rows = [*enumerate(texts), (None, "fed"), (None, "fed")]
    predictions_df = identify_languages(
        with_conflicting_columns(
            create_documents_df(spark, input_rows), "score", "lang"
        ),
        profiles,
    )
    actual = rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [language for _, language, _ in actual[:6]] == [
        "cc",
        "aa",
        "bb",
        "cc",
        "und",
        "und",
    ]
    assert actual == [
        (doc_id, *predict_language(text, profiles.profiles))
        for doc_id, text in input_rows
    ]


def test_filters_out_unknown_and_unselected_languages(spark, profiles):
    texts = [
        *(
            generate_text(9, 40, alphabet)
            for alphabet in (*ALPHABETS.values(), "qrstuvwxyza")
        ),
        None,
        "42",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "score", "lang_pred", "row"
    )
    filtered_df = filter_by_language(docs_df, profiles)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df, "doc_id", "score") == [
        (0, "extra"),
        (1, "extra"),
        (2, "extra"),
    ]
    assert rows(filter_by_language(docs_df, profiles, languages=["bb"]), "doc_id") == [
        (1,)
    ]


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_parquet_rows(medium_data, "documents")
    }
    report = rows(queries.document_languages(spark, medium_data))
    assert [(n, held_out) for n, held_out, *_ in report] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                true_labels[n] == language
                for n, held_out, language, _ in report
                if held_out
            ]
        )
        > 0.98
    )


def test_factorization_machine_sums_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    sparse = SparseRows(np.array([0, 2, 5, 1]), rng.random(4), np.array([0, 3, 3, 4]))
    x = sparse.dense(np.arange(3), 6)
    interactions = np.triu(model.factors @ model.factors.T, 1)
    log_odds = 0.3 + x @ model.weights + np.einsum("ri,ij,rj->r", x, interactions, x)
    assert model.probabilities(sparse) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_term_interactions_when_no_single_term_is_predictive(spark):
    # Synthetic XOR labels: each word is toxic with one fictional group and benign with the other.
    cases = [("vermin", "zorbs", 1), ("vermin", "quilps", 0), ("slime", "zorbs", 0)]
    cases.append(("slime", "quilps", 1))
    rng = random.Random(0)
    filler = generate_text(0, 60).split()
    examples = [(n, *cases[n % 4]) for n in range(800)]
    texts = [(n, " ".join([a, *rng.sample(filler, 8), b])) for n, a, b, _ in examples]
    labels_df = table(
        spark, [(n, toxic) for n, _, _, toxic in examples], "doc_id long, toxic int"
    )
    docs_df = create_documents_df(spark, texts)
    model = fit_toxicity(docs_df, labels_df.filter("doc_id < 600"), max_examples=500)
    predictions = rows(
        score_toxicity(docs_df.filter("doc_id >= 600"), model), "doc_id", "predicted"
    )
    assert (
        np.mean([predicted == cases[n % 4][2] for n, predicted in predictions]) > 0.97
    )


def test_toxicity_training_and_scoring_handle_edge_case_rows(spark):
    # "dolt" is a placeholder for a toxic term.
    regular_rows = [(n, generate_text(n, 30) + " dolt" * (n % 2)) for n in range(80)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "dolt"),
        regular_rows[1],
        (200, f"{regular_rows[1][1]} " * 6000),
    ]
    label_rows = [(n, n % 2) for n in range(80)]
    label_rows += [(1, 0), (100, 0), (101, None), (None, 1), (102, 7)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, regular_rows + edge_case_rows),
        "score",
        "toxic",
        "values",
    )
    labels_df = with_conflicting_columns(
        table(spark, label_rows, "doc_id long, toxic int"), "text"
    )
    model = fit_toxicity(docs_df, labels_df)
    scored_rows = rows(score_toxicity(docs_df, model), "doc_id", "predicted", "score")
    assert [row[:2] for row in scored_rows] == sort_rows(
        (doc_id, int("dolt" in (text or "")))
        for doc_id, text in regular_rows + edge_case_rows
    )
    assert all(0 <= score <= 1 for *_, score in scored_rows)
    retrained_model = fit_toxicity(
        docs_df.repartition(5), labels_df.orderBy(desc("doc_id"))
    )
    assert np.array_equal(retrained_model.machine.factors, model.machine.factors)


def test_handles_empty_and_single_class_training_data(spark):
    docs_df = create_documents_df(spark, [(1, "some text")])
    empty_labels_df, single_class_df = (
        table(spark, label_rows, "doc_id long, toxic int")
        for label_rows in ([], [(1, 0)])
    )
    for model in (
        fit_toxicity(docs_df.limit(0), empty_labels_df),
        fit_toxicity(docs_df, single_class_df),
    ):
        assert model.scores(pa.array(["some text", None])).tolist() == [0.5, 0.5]
    assert rows(score_toxicity(docs_df.limit(0), model)) == []

    empty_profiles = fit_profiles(table(spark, [], "lang string, text string"))
    assert rows(identify_languages(docs_df, empty_profiles), "lang_pred", "score") == [
        ("und", 0.0)
    ]
    assert rows(identify_languages(docs_df.limit(0), empty_profiles)) == []


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_data):
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_parquet_rows(large_data, "labels")
    }
    report = rows(queries.toxicity_scores(spark, large_data).filter("held_out"))
    confusion_matrix = Counter(
        (true_labels.get(doc_id), predicted) for doc_id, _, _, predicted in report
    )
    assert confusion_matrix[1, 1] > 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
