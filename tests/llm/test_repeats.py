import hashlib
import random

import pyarrow as pa
import pytest

from roadlake.llm.anchors import winnow
from roadlake.llm.queries import repeated_passages
from roadlake.llm.repeats import RepeatSettings, remove_repeats
from roadlake.llm.words import WordBatch
from tests.llm.corpus import (
    documents,
    in_order,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_remove_repeats(rows, window_size):
    def sliding_windows(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        for window in sliding_windows(split_words(text)) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text, *_ in rows:
        words, removed_positions = split_words(text), set()
        for i, window in enumerate(sliding_windows(words)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(i, i + window_size))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


def test_removes_duplicate_passages_from_all_but_first_document(spark, stored):
    texts = [
        f"{generate_text(n, 80)} <{n}> {generate_text(f'passage {length}', length)} </{n}> {generate_text(-n, 30)}"
        for n, length in enumerate([49, 49, 50, 50, 50, 200, 200], 1)
    ]
    duplicate_rows = [
        (950 + n, text, "en", "web")
        for n, (_, text, *_) in enumerate(make_edge_case_rows())
    ]
    rows = make_document_rows(texts) + make_edge_case_rows() + duplicate_rows
    expected = [
        (*counts, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for *counts, deduplicated_text in reference_remove_repeats(rows, 50)
    ]
    assert [row[2] for row in expected[:7]] == [0, 0, 0, 50, 50, 0, 200]
    assert in_order(repeated_passages(spark, stored(rows)).collect()) == in_order(
        expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        RepeatSettings(12, 3),
        RepeatSettings(12, 3, slice_size=5),
        RepeatSettings(11, 11, 2),
    ],
    ids=["whole anchors", "sliced anchors", "no extension"],
)
def test_anchor_extension_is_exact_with_many_partial_matches(spark, settings):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(200)]
    rows = [(rng.randrange(150), text, "en", "web") for text in texts]
    result = remove_repeats(documents(spark, rows), settings).collect()
    assert in_order(result) == in_order(reference_remove_repeats(rows, settings.window))


def test_winnowing_covers_all_windows_with_few_anchors():
    anchors = winnow(
        WordBatch(pa.array([generate_text(1, 10_000)])), window=50, anchor_words=16
    )
    assert (anchors.lasts - anchors.firsts + 1).sum() == 10_000 - 49
    assert all(anchors.lasts <= anchors.positions) and all(
        anchors.positions <= anchors.firsts + 34
    )
    assert len(anchors.hashes) < 10_000 / 15
