import zlib

import pytest

from roadlake.llm.language import identify_languages, train_dictionaries
from roadlake.llm.queries import language_predictions
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    in_order,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

LANGUAGES = sorted(SYLLABLES)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_languages_without_label_leakage(spark, stored):
    rows = [
        (
            n,
            generate_text(n, 15 + n, lang),
            "misleading" if is_held_out(n) else lang,
            "web",
        )
        for n, lang in enumerate(LANGUAGES * 80)
    ]
    result = language_predictions(spark, stored(rows + make_edge_case_rows())).collect()
    assert in_order(row[:2] for row in result) == in_order(
        (doc_id, is_held_out(doc_id)) for doc_id, *_ in rows + make_edge_case_rows()
    )
    held_out_rows = [
        row for row in result if row.held_out and row.doc_id in range(len(rows))
    ]
    assert (
        all(row.lang_pred == LANGUAGES[row.doc_id % 3] for row in held_out_rows)
        and len(held_out_rows) > 50
    )
    assert {row.doc_id for row in result if row.lang_pred == "und"} == {
        901,
        902,
        903,
        906,
        None,
    }
    assert all(0 <= row.score <= 1 for row in result)


def test_rejects_low_margin_predictions_and_scores_full_text(spark):
    dictionaries = {
        lang: generate_text("sample", 3000, lang).encode() for lang in LANGUAGES
    }
    mixed_text = f"{generate_text(1, 2000, 'en')} {generate_text(1, 5000, 'fr')}"
    docs_df = documents(
        spark,
        make_document_rows(
            ["Привет, как дела", generate_text(1, 50).upper(), mixed_text]
        ),
    )
    unknown_lang_row, uppercase_row, mixed_row = sorted(
        identify_languages(docs_df, dictionaries).collect()
    )
    assert unknown_lang_row[1:] == ("de", 0.0, "und")
    assert (uppercase_row.language, mixed_row.language) == ("en", "fr")


def test_single_dictionary_scores_one_and_no_dictionary_is_undetermined(spark):
    docs_df = documents(spark, make_document_rows(["words"]))
    assert identify_languages(docs_df, {"en": b"a"}).collect() == [(0, "en", 1.0, "en")]
    assert identify_languages(docs_df, {}).collect() == [(0, "und", 0.0, "und")]


def test_dictionaries_are_bounded_and_ignore_ids_order_and_duplicates(spark):
    texts = [generate_text(n, 200) for n in range(100)]
    unique_df, duplicated_df = (
        documents(spark, make_document_rows(t)) for t in (texts, texts[::-1] * 20)
    )
    dictionaries = train_dictionaries(unique_df, excerpts=10, excerpt_chars=100)
    assert dictionaries == train_dictionaries(
        duplicated_df, excerpts=10, excerpt_chars=100
    )
    assert 900 < len(dictionaries["en"]) < 1010
    with pytest.raises(ValueError, match="max_languages"):
        train_dictionaries(unique_df, max_languages=0)
