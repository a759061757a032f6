"""Test language identification and quality grading accuracy on held-out texts. All texts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labelled_documents,
    with_conflicting_columns,
)
from tests.llm.plainly import SYLLABLES, prose
from tickloom.llm.grading import fit_ordinal_model, predict_grades
from tickloom.llm.languages import fit_language_filters, predict_languages

LANGUAGES = list(SYLLABLES)
RATINGS_SCHEMA = "doc_id long, grade int"


@pytest.fixture(scope="module")
def training_texts(spark):
    """Create training documents with 5% label noise and some null labels and texts."""
    rows = [
        (n, prose(n, 150, LANGUAGES[n % 3]), LANGUAGES[(n + (n % 20 == 0)) % 3], None)
        for n in range(240)
    ]
    return with_conflicting_columns(
        make_labelled_documents(
            spark, [*rows, (None, None, "aa", None), (None, "unlabelled", None, None)]
        )
    )


@pytest.fixture(scope="module")
def filters(training_texts):
    return fit_language_filters(training_texts)


def collect_predictions(docs, filters):
    return [
        (row.lang_pred, row.score)
        for row in predict_languages(docs, filters).orderBy("doc_id").collect()
    ]


def test_predicts_language_of_held_out_documents_from_text_only(spark, filters):
    predictions = collect_predictions(
        make_documents(
            spark, [prose(("new", n), 4, LANGUAGES[n % 3]) for n in range(150)], "xx"
        ),
        filters,
    )
    assert (
        np.mean([lang == LANGUAGES[n % 3] for n, (lang, _) in enumerate(predictions)])
        >= 0.99
    )
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_language_prediction_uses_full_text(spark, filters):
    ((lang, score),) = collect_predictions(
        make_documents(spark, [f"{prose(0, 20_000, 'aa')} {prose(0, 30_000, 'bb')}"]),
        filters,
    )
    assert lang == "bb" and 0.5 < score < 0.8


def test_scores_correct_for_false_positives_in_undersized_filters(
    spark, training_texts
):
    undersized_filters = fit_language_filters(training_texts, slot_bits=12)
    rng = random.Random(0)
    unknown_lang_text = " ".join(
        "".join(rng.choices("αβγδεζηθικλμνξ", k=7)) for _ in range(2_000)
    )
    (_, unknown_lang_score), (lang, score) = collect_predictions(
        make_documents(spark, [unknown_lang_text, prose("new", 200, "cc")]),
        undersized_filters,
    )
    assert undersized_filters.false_positive_rates.min() > 0.1
    assert unknown_lang_score < 0.05 and lang == "cc" and score > 0.9


@pytest.mark.parametrize("sample_bytes", [2**24, 8_000])
def test_duplicate_texts_do_not_change_filters(spark, sample_bytes):
    rows = [
        (n, prose(n, 150, LANGUAGES[n % 3]), LANGUAGES[n % 3], None) for n in range(60)
    ]
    duplicates = [(100 + n, *rows[0][1:]) for n in range(600)]
    baseline, with_duplicates = (
        fit_language_filters(
            make_labelled_documents(spark, rows + extra_rows), sample_bytes=sample_bytes
        )
        for extra_rows in ([], duplicates)
    )
    assert baseline.planes.any() and np.array_equal(
        with_duplicates.planes, baseline.planes
    )
    assert with_duplicates.languages == baseline.languages


def test_supports_languages_across_multiple_filter_planes(spark):
    alphabets = {
        f"l{n}": [chr(0x4E00 + 3 * n + k) for k in range(3)] for n in range(11)
    }
    rows = [
        (n, "".join(random.Random(n).choices(letters, k=3_000)), lang, None)
        for n, (lang, letters) in enumerate(alphabets.items())
    ]
    corpus = make_labelled_documents(spark, rows)
    assert [
        lang for lang, _ in collect_predictions(corpus, fit_language_filters(corpus))
    ] == list(alphabets)


def test_language_prediction_handles_edge_case_texts_duplicates_and_empty_input(
    spark, filters
):
    corpus = make_documents(spark, [*EDGE_CASE_TEXTS, "12 + 3"])
    predictions = collect_predictions(
        with_conflicting_columns(corpus.union(corpus)), filters
    )
    assert predictions[::2] == predictions[1::2]
    assert [n for n, result in enumerate(predictions[::2]) if result == ("und", 0)] == [
        0,
        1,
        2,
        8,
        9,
    ]
    assert predictions[2 * 3] == (filters.languages[0], 0)
    assert collect_predictions(make_documents(spark, []), filters) == []
    assert collect_predictions(
        make_documents(spark, {None: "text"}),
        fit_language_filters(make_documents(spark, [])),
    ) == [("und", 0)]


def graded_text(n):
    """Generate text by `n % 4`: 0 has synthetic insults, 1 is all caps or one repeated word, 2 and 3 are clean (grade 4)."""
    words = prose(n, 30 + n % 170).split()
    if n % 4 == 0:
        words[::40] = [
            f"grumblex{'aeiou'[(n + k) % 5]}" for k in range(len(words[::40]))
        ]
    if n % 4 == 1:
        words = (
            [f"{word.upper()}!!" for word in words]
            if n % 8 == 1
            else words[1:2] * len(words)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    ratings = [(n, (0, 1, 4, 4)[n % 4]) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9_999, 0),
    ]
    return fit_ordinal_model(
        with_conflicting_columns(
            make_documents(spark, list(map(graded_text, range(600))))
        ),
        spark.createDataFrame(ratings, RATINGS_SCHEMA),
    )


def test_predicts_grades_of_held_out_documents(spark, model):
    assert model.grades == (0, 1, 4) and model.thresholds[0] < model.thresholds[1]
    corpus = make_documents(spark, {n: graded_text(n) for n in range(1_000, 1_400)})
    for min_grade in (1, 4):
        rows = predict_grades(corpus, model, min_grade).collect()
        assert (
            np.mean(
                [
                    row.kept == ((0, 1, 4, 4)[row.doc_id % 4] >= min_grade)
                    for row in rows
                ]
            )
            >= 0.97
        )
    assert (
        np.mean(
            [abs(row.expected_grade - (0, 1, 4, 4)[row.doc_id % 4]) for row in rows]
        )
        < 0.2
    )


def test_tail_probabilities_are_monotonic_and_sum_to_expected_grade(spark, model):
    corpus = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS).union(
            make_documents(spark, {None: "x", 3: "x"})
        )
    )
    results = [
        predict_grades(corpus, model, min_grade).orderBy("doc_id").collect()
        for min_grade in (0, 1, 4, 5)
    ]
    tail_probs = np.array([[row.tail_probability for row in rows] for rows in results])
    assert (
        tail_probs.shape == (4, len(EDGE_CASE_TEXTS) + 2)
        and (np.diff(tail_probs, axis=0) <= 0).all()
    )
    assert (tail_probs[0] == 1).all() and (tail_probs[3] == 0).all()
    assert [row.expected_grade for row in results[0]] == pytest.approx(
        tail_probs[1] + 3 * tail_probs[2]
    )


def test_grading_handles_single_grade_no_ratings_and_empty_input(spark, model):
    corpus = make_documents(spark, ["text"])
    single_grade_model, empty_model = (
        fit_ordinal_model(corpus, spark.createDataFrame(ratings, RATINGS_SCHEMA))
        for ratings in ([(0, 3)], [])
    )
    assert tuple(predict_grades(corpus, single_grade_model, 4).first()) == (
        0,
        3,
        0,
        False,
    )
    assert tuple(predict_grades(corpus, empty_model, 4).first()) == (
        0,
        None,
        None,
        True,
    )
    assert predict_grades(make_documents(spark, []), model, 4).collect() == []
