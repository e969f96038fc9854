import re
from collections import Counter

import numpy as np
import pytest

from roadlake.llm.isolation import IsolationForest
from roadlake.llm.quality import DEFAULT_ANOMALY_THRESHOLD, calibrate_threshold
from roadlake.llm.queries import quality_verdicts
from roadlake.sources.inputs import create_small_df
from tests.llm.corpus import (
    in_order,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def generate_junk_text(seed):
    """Generate one of three kinds of synthetic junk text that pass the rule-based filters."""
    words = split_words(generate_text(f"junk {seed}", 120))
    return [" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()][seed % 3]


def test_statistics_match_reference_and_only_rules_apply_without_labels(spark, stored):
    repeated_phrase = " ".join("abcdefghijklmno")
    boundary_texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        f"{repeated_phrase} {generate_text(2, 70)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(2, 69)} {repeated_phrase}",
        "a\n\n \na\na\r\n \nb <c>\na",
        "1 2 3 4 5 6 7",
        "8 1 2 3 4 5 6 7 8",
    ]
    rows = make_document_rows(boundary_texts) + make_edge_case_rows()
    result = quality_verdicts(spark, stored(rows)).collect()
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text, *_ in rows]
    assert in_order(row[:7] for row in result) == in_order(expected)
    assert [row[-1] for row in expected[:4]] == [True, False, False, True]
    assert all(row.kept != row.base_failed for row in result)


def test_isolation_forest_rejects_unlabelled_junk_and_keeps_unlabelled_prose(
    spark, stored
):
    texts = [
        generate_text(n, 60 + n) if n % 5 else generate_junk_text(n) for n in range(600)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(300)] + [
        (None, 0),
        (301, None),
        (0, 1),
        (1, 1),
    ]
    verdicts = quality_verdicts(
        spark, stored(make_document_rows(texts) + make_edge_case_rows(), labels)
    ).collect()
    held_out = [row for row in verdicts if row.doc_id in range(300, 600)]
    assert len(verdicts) == len(texts) + len(make_edge_case_rows())
    assert sum(row.kept == (row.doc_id % 5 > 0) for row in held_out) >= 297
    assert [row.kept for row in verdicts if row.doc_id == 907] == [True]


def test_anomaly_scores_increase_with_distance_from_inliers():
    forest = IsolationForest(np.random.default_rng(0).normal(size=(1000, 2)))
    scores = forest.scores(np.array([[0.0, 0.0], [2.0, 0.0], [5.0, 0.0], [50.0, 0.0]]))
    assert scores[0] < 0.5 < scores[2] and list(scores) == sorted(scores)


@pytest.mark.parametrize(
    ("scored", "low", "high"),
    [
        ([(0.4, True), (0.6, True), (0.8, False)], 0.69, 0.71),
        ([(0.6, False), (0.7, True), (0.7, True), (0.9, False)], 0.79, 0.81),
        ([(0.1, False), (0.2, False), (0.3, True)], 0.5, 1.0),
        ([(0.9, True)], DEFAULT_ANOMALY_THRESHOLD, DEFAULT_ANOMALY_THRESHOLD),
    ],
)
def test_calibrated_threshold_minimizes_misclassifications(spark, scored, low, high):
    assert (
        low
        <= calibrate_threshold(
            create_small_df(spark, scored, "anomaly double, good boolean")
        )
        <= high
    )
