"""Tests for language identification, evaluated by accuracy on unseen texts."""

import numpy as np
import pytest

from larkhouse.llm.language import (
    OneVsOneClassifier,
    fit_language_model,
    identify_languages,
)
from larkhouse.llm.queries import (
    HOLDOUT_CONDITION,
    language_predictions,
    with_languages,
)
from larkhouse.llm.svm import fit_svm
from larkhouse.operators.frames import with_columns
from tests.llm.corpus import (
    make_document,
    make_docs_df,
    texts_to_df,
    generate_prose,
    stored_rows,
)
from tests.support import collect_sorted_rows

LANGUAGE_FAMILIES = {
    "en": "germanic",
    "de": "germanic",
    "fr": "romance",
    "es": "romance",
}
LABELLED_DOCS = [
    make_document(i, generate_prose(i // 4, 60, lang), lang)
    for i, lang in enumerate([*LANGUAGE_FAMILIES] * 60)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_docs_df(spark, LABELLED_DOCS), examples_per_class=15)


def test_svm_finds_maximum_margin():
    points = [
        (np.arange(2), np.array(point))
        for point in ([1.0, 1.0], [5.0, 0.0], [-1.0, -1.0], [0.0, -5.0])
    ]
    weights, converged = fit_svm(points, [1, 1, -1, -1], 2, cost=1e6, tolerance=1e-4)
    assert converged and weights == pytest.approx([0.5, 0.5], abs=1e-3)
    assert not fit_svm(points, [1, 1, -1, -1], 2, max_passes=1)[1]


def test_one_vs_one_breaks_cyclic_tie_by_smallest_losing_margin():
    classifier = OneVsOneClassifier(["a", "b", "c"], np.array([[0.5], [-0.9], [0.1]]))
    predicted_class, confidence = classifier.winner(np.array([0]), np.array([1.0]))
    assert predicted_class == "c" and confidence < 0.5


def test_predicts_family_and_language_of_unseen_texts(spark, model):
    assert model.families.classes == ["germanic", "romance"] and model.languages[
        "romance"
    ].classes == ["es", "fr"]
    unseen = [
        make_document(None, generate_prose(seed, 15, lang), lang)
        for seed in range(100, 110)
        for lang in LANGUAGE_FAMILIES
    ]
    for row in identify_languages(make_docs_df(spark, unseen), model).collect():
        assert (row.lang_pred, row.family) == (
            row.lang,
            LANGUAGE_FAMILIES[row.lang],
        ) and 0.5 < row.score <= 1


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [
        None,
        "",
        "12 + 34 ½ 😀",
        generate_prose(1, 2000) + " " + generate_prose(2, 90_000, "fr"),
    ]
    predictions = identify_languages(texts_to_df(spark, texts), model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    assert collect_sorted_rows(predictions) == [
        (0, "und", False),
        (1, "und", False),
        (2, "und", False),
        (3, "fr", True),
    ]


def test_model_is_independent_of_ids_row_order_and_duplicates(spark, model):
    reordered_rows = [(None, *row[1:]) for row in LABELLED_DOCS[::-1] * 2] + [
        make_document(1, None),
        make_document(2, generate_prose(999), None),
    ]
    retrained_model = fit_language_model(
        make_docs_df(spark, reordered_rows).repartition(3), examples_per_class=15
    )
    assert np.array_equal(retrained_model.families.weights, model.families.weights)


def test_accepts_zero_or_one_label_and_rejects_too_many(spark):
    assert fit_language_model(
        make_docs_df(spark, [make_document(1, "word", None)])
    ).predict(b"word") == ("und", None, 0.0)
    assert fit_language_model(
        make_docs_df(spark, [make_document(1, "word", "xx")])
    ).predict(b"other") == ("xx", "xx", 1.0)
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_model(make_docs_df(spark, LABELLED_DOCS), max_languages=3)


def test_held_out_labels_and_sources_do_not_leak_into_predictions(spark):
    docs = make_docs_df(spark, LABELLED_DOCS)
    relabelled_docs = with_columns(
        docs, lang=f"IF({HOLDOUT_CONDITION}, 'xx', lang)", source="lang"
    )
    expected, actual = (
        collect_sorted_rows(with_languages(df).select("doc_id", "lang_pred", "score"))
        for df in (docs, relabelled_docs)
    )
    assert expected == actual


def test_held_out_accuracy_on_sample(spark, sample):
    true_labels = {doc_id: lang for doc_id, _, lang, *_ in stored_rows(sample)}
    held_out = language_predictions(spark, sample).filter("held_out").collect()
    assert 0.2 < len(held_out) / len(true_labels) < 0.3
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        / len(held_out)
        > 0.98
    )
