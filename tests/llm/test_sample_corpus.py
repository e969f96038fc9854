"""Validate the jobs on the sample corpus against reference implementations or held-out labels."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from roadlake.llm import queries
from roadlake.llm.quality import score_quality
from roadlake.sources.inputs import read_input
from tests.llm.corpus import in_order, needs_tokenizers, split_words
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import reference_pieces, get_tokenizer_path
from tests.llm.test_quality import reference_statistics
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_secret_scan import reference_scan_result
from tests.llm.test_simhash import reference_fingerprint, reference_groups

pytestmark = pytest.mark.exhaustive


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    docs_df = read_input(spark, sample_dir, "documents")
    return docs_df.select("doc_id", "text", "lang", "source").collect()


def test_quality_filtering(spark, sample_dir, rows):
    docs_df, labels_df = (
        read_input(spark, sample_dir, table) for table in ("documents", "labels")
    )
    result = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [(row.doc_id, *reference_statistics(row.text)) for row in rows]
    assert in_order(row[:7] for row in result) == in_order(expected)

    scored_df = score_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    held_out_df = scored_df.select("key.doc_id", "kept").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    assert (
        np.mean([row.kept == row.quality for row in held_out_df.dropna().collect()])
        > 0.96
    )


@needs_tokenizers
def test_sequence_packing(spark, sample_dir, rows):
    result = queries.packed_pieces(spark, sample_dir).collect()
    assert in_order(row[:5] for row in result) == in_order(
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")), total)
        for doc_id, start, token_ids, total in reference_pieces(
            rows, get_tokenizer_path(), 4096
        )
    )
    assert sum(row.length for row in result) > 0.99 * 4096 * len(
        {row.sequence_id for row in result}
    )


def test_passage_deduplication(spark, sample_dir, rows):
    assert in_order(queries.repeated_passages(spark, sample_dir).collect()) == in_order(
        (*counts, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for *counts, deduplicated_text in reference_remove_repeats(rows, 50)
    )


def test_language_model(spark, sample_dir, rows):
    scores = {
        row.doc_id: row for row in queries.katz_scores(spark, sample_dir).collect()
    }
    reference_model = ReferenceKatzModel(
        [row.text for row in rows if not scores[row.doc_id].held_out], order=2
    )
    assert all(
        scores[row.doc_id].score == pytest.approx(reference_model.score(row.text))
        for row in rows
    )
    assert (
        sum(row.score - row.base_score for row in scores.values() if row.held_out) > 0
    )


def test_secret_scanning(spark, sample_dir, rows):
    result = queries.secret_spans(spark, sample_dir).collect()
    assert in_order(result) == in_order(reference_scan_result(*row) for row in rows)


def test_source_mixing(spark, sample_dir, rows):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += len(split_words(row.text))
    result = queries.source_mix(spark, sample_dir).collect()
    for row in result:
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(
        reference_targets(source_sizes), abs=max(row.size for row in result) / 2
    )


def test_language_identification(spark, sample_dir, rows):
    true_langs = {row.doc_id: row.lang for row in rows if row.text and row.lang}
    predictions = (
        queries.language_predictions(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        np.mean(
            [
                r.lang_pred == true_langs[r.doc_id]
                for r in predictions
                if r.doc_id in true_langs
            ]
        )
        > 0.97
    )


def test_near_duplicates(spark, sample_dir, rows):
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in rows}
    components = reference_groups(fingerprints.values(), 2)
    assert in_order(
        queries.simhash_components(spark, sample_dir).collect()
    ) == in_order(
        (
            doc_id,
            f"{value:016x}",
            min(n for n, other in fingerprints.items() if other in components[value]),
        )
        for doc_id, value in fingerprints.items()
    )
