"""Test text statistics against a Python reference, and the label model against known rules and held-out labels."""

import random
import re
from collections import Counter

import pytest

from larkhouse.llm.label_model import LabelingRule, fit_label_model
from larkhouse.llm.quality import judge_quality
from larkhouse.llm.queries import quality_verdicts
from larkhouse.sources.literals import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_document,
    make_docs_df,
    texts_to_df,
    generate_prose,
    random_texts,
    stored_rows,
    split_words,
)
from tests.support import collect_sorted_rows

STATS_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_statistics_match_reference(spark):
    texts = random_texts(
        ["a ", "a ", "a ", "b\n", "\n", "\r\n", "é😀\t", "#<\x0b", " "], 300, 60
    )
    texts += ["a " * 8, "a " * 9, "a " * 50_000, LONG_TEXT + " " + LONG_TEXT[:999]]
    rows = [
        *EDGE_CASE_ROWS,
        *(make_document(100 + i, text) for i, text in enumerate(texts)),
    ]
    scored_df = judge_quality(make_docs_df(spark, rows))
    assert collect_sorted_rows(scored_df.select(*STATS_COLUMNS)) == collect_sorted_rows(
        counted(*row) for row in rows
    )
    assert scored_df.filter(
        "kept IS NULL OR base_failed AND kept OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_estimates_accuracies_without_labels(spark):
    rng = random.Random(1)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.7, "e": 0.5}

    def sample_votes(label):
        return [
            None if rng.random() < 0.3 else label == (rng.random() < accuracy)
            for accuracy in accuracies.values()
        ]

    schema = ", ".join(f"{name} boolean" for name in accuracies)
    votes_df = create_local_df(
        spark, [sample_votes(rng.random() < 0.7) for _ in range(20_000)], schema
    )
    rules = [LabelingRule(name, name, f"NOT {name}") for name in accuracies]
    model = fit_label_model(votes_df, rules)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    with pytest.warns(RuntimeWarning, match="did not converge"):
        fit_label_model(votes_df, rules, max_passes=1)


def test_rejection_requires_multiple_outlier_statistics(spark):
    clean_texts = [
        generate_prose(seed, 60 + seed, language)
        for seed in range(25)
        for language in ("en", "de", "fr", "es")
    ]
    repeated_lines_text = generate_prose(1, 90) + "\nOh\n" * 9
    # Deliberately corrupted texts.
    corrupted_texts = [generate_prose(seed).replace(" ", "$$$ ") for seed in range(10)]
    results = collect_sorted_rows(
        judge_quality(
            texts_to_df(spark, [*clean_texts, repeated_lines_text, *corrupted_texts])
        ).select("doc_id", "kept")
    )
    assert [is_kept for _, is_kept in results] == [True] * 101 + [False] * 10
    assert judge_quality(texts_to_df(spark, clean_texts)).filter("NOT kept").isEmpty()


def test_sample_predictions_match_held_out_labels(spark, sample):
    scored_df = quality_verdicts(spark, sample)
    assert collect_sorted_rows(scored_df.select(*STATS_COLUMNS)) == collect_sorted_rows(
        counted(*row) for row in stored_rows(sample)
    )
    predictions = dict(
        collect_sorted_rows(
            scored_df.filter("NOT base_failed").select("doc_id", "kept")
        )
    )
    correct = [
        predictions[doc_id] == bool(label)
        for doc_id, label, _ in stored_rows(sample, "labels")
        if doc_id in predictions
    ]
    assert sum(correct) / len(correct) > 0.98
