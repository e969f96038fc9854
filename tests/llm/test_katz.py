import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from roadlake.llm.katz import KatzModel
from roadlake.llm.katz_scoring import score_documents
from roadlake.llm.katz_training import train_katz
from roadlake.llm.ngrams import Discounts
from roadlake.llm.queries import katz_scores
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

BOUNDARY = " "


def tokenize(text):
    return [*split_words(lower_ascii(text)), BOUNDARY]


class ReferenceKatzModel:
    """In-memory Katz model that computes backoff weights directly from their definition."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][token] += 1
        counts = defaultdict(list)
        for context, token_counts in self.after.items():
            counts[len(context)] += token_counts.values()
        self.discounts = {
            n: Discounts(np.bincount(c, minlength=7)) for n, c in counts.items()
        }
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.after.items()
        }
        singletons = counts[0].count(1)
        doubletons = counts[0].count(2)
        self.unseen_words = singletons * (singletons - 1) // (2 * (doubletons + 1)) + 1
        self.weight = cache(self.weight)

    def steps(self, text):
        tokens = [BOUNDARY, *tokenize(text)]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i]

    def weight(self, context):
        leftover_mass = 1 - math.fsum(
            self.probability(context, token) for token in self.after[context]
        )
        if not context:
            return leftover_mass / self.unseen_words
        return leftover_mass / (
            1 - math.fsum(self.probability(context[1:], t) for t in self.after[context])
        )

    def probability(self, context, token):
        if count := self.after[context][token]:
            return self.discounts[len(context)].left(count) / self.totals[context]
        return self.weight(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(*ngram)) for ngram in self.steps(text)
        )


def test_total_discount_equals_singleton_mass():
    frequencies = np.array([0, 10_000, 3000, 1400, 800, 520, 370])
    discounts = Discounts(frequencies).taken(np.arange(6))
    assert frequencies[:6] @ discounts == pytest.approx(10_000)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.222) / (1 - 0.222))


def test_counts_stay_positive_and_discounted_with_irregular_frequencies():
    counts = np.arange(1, 10)
    for frequencies in ([0] * 7, [0, 1, 50, 0, 3, 0, 9], [0, 90, 50, 0, 3, 0, 1]):
        discounted_counts = Discounts(np.array(frequencies)).left(counts)
        assert all(discounted_counts > 0) and all(discounted_counts < counts)


def test_katz_scores_match_reference_on_edge_cases(spark, stored):
    rows = (
        make_document_rows(generate_text(n, 60).title() for n in range(40))
        + make_edge_case_rows()
    )
    held_out_ids = {
        n for n, *_ in rows if n is not None and zlib.crc32(str(n).encode()) % 5 == 1
    }
    model = ReferenceKatzModel(
        [text for doc_id, text, *_ in rows if doc_id not in held_out_ids], order=2
    )
    counts, total = model.after[()], model.totals[()]

    def build_expected_row(doc_id, text, *_):
        token_counts = [counts[token] for token in tokenize(text)]
        baseline_score = math.fsum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        num_known = sum(count > 0 for count in token_counts)
        return (
            doc_id,
            doc_id in held_out_ids,
            len(token_counts),
            num_known,
            total,
            baseline_score,
            model.score(text),
        )

    assert_same_rows(
        katz_scores(spark, stored(rows)).collect(),
        [build_expected_row(*row) for row in rows],
    )


@pytest.mark.parametrize(
    ("order", "max_fan_out"), [(1, 100), (4, 5)], ids=["direct", "relayed"]
)
def test_saved_models_of_other_orders_match_reference_with_many_duplicates(
    spark, tmp_path, order, max_fan_out
):
    training_texts = [generate_text(n % 50, 80) for n in range(70)] + [
        "",
        "th",
        "th er",
    ]
    rows = make_document_rows(
        [
            *training_texts[::7],
            "th er",
            None,
            *(generate_text(-n, 30) for n in range(20)),
        ]
    )
    rows += [rows[0]] * 40
    training_df = documents(spark, make_document_rows(training_texts))
    train_katz(training_df, order, block_bytes=5000, max_fan_out=max_fan_out).save(
        str(tmp_path)
    )
    model = KatzModel.load(spark, str(tmp_path))
    scores_df = score_documents(
        documents(spark, rows), model, passes=1, block_bytes=5000
    )
    reference = ReferenceKatzModel(training_texts, order)
    expected = [(doc_id, reference.score(text)) for doc_id, text, *_ in rows]
    assert model.summary.sharding.shards > 5
    assert_same_rows(scores_df.select("doc_id", "score").collect(), expected)
    for context, _ in reference.steps(f"{training_texts[0][:40]} unheard th"):
        known_mass = math.fsum(
            reference.probability(context, token) for token in list(reference.after[()])
        )
        assert known_mass + reference.unseen_words * reference.probability(
            context, "?"
        ) == pytest.approx(1)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_katz(documents(spark, []))
    scores_df = score_documents(
        documents(spark, make_document_rows(["a b"])), model, passes=1
    )
    assert scores_df.collect() == [(0, 3, 0, 0.0, 0.0)]
