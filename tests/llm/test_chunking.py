import numpy as np
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from roadlake.llm import chunking
from roadlake.llm.chunking import (
    fingerprint_to_hex,
    iter_chunk_ends,
    compare_versions,
    containment,
    fingerprint,
)
from roadlake.sources.inputs import create_small_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_chunk_ends(data):
    rolling_hash = size = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + int(chunking.GEAR_TABLE[byte])) % 2**16
        size = size + 1
        threshold = 2**16 // 48 // 4 if size < 48 else 2**16 // 48 * 4
        if (size >= 16 and rolling_hash < threshold) or size == 255 or end == len(data):
            yield end
            rolling_hash = size = 0


def compute_containments(spark, pairs):
    containment_col = containment(fingerprint(col("part")), fingerprint(col("whole")))
    pairs_df = create_small_df(spark, pairs, "part string, whole string")
    return [value for (value,) in pairs_df.select(containment_col).collect()]


@given(st.binary(max_size=2000))
@example(generate_text(1, 2000).encode())
@example(b"a" * 1000)
def test_chunk_boundaries_match_reference_gear_hash(data):
    assert list(iter_chunk_ends(data)) == list(reference_chunk_ends(data))


def test_chunk_sizes_stay_near_target_size():
    sizes = np.diff([0, *iter_chunk_ends(generate_text(1, 30_000).encode())])
    assert 45 < sizes.mean() < 65 and sizes.std() < 20


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_text(1, 900)
    other_text = generate_text(2, 900)
    pairs = [
        (text, f"x{text}"),
        (text, other_text + text),
        (other_text + text, text),
        (text, other_text),
    ]
    shifted, contained, half_contained, unrelated = compute_containments(spark, pairs)
    assert (
        shifted > 0.95
        and contained > 0.95
        and 0.45 < half_contained < 0.55
        and unrelated == 0
    )


def test_empty_texts_are_contained_only_in_each_other(spark):
    pairs = [(None, ""), ("", "a"), ("a", None), ("a", "a"), ("a", "b")]
    assert compute_containments(spark, pairs) == [1, 0, 0, 1, 0]
    assert compute_containments(spark, []) == []


def test_every_row_is_compared_with_each_of_its_versions(spark):
    versions = {"same": col("text"), "half.cut": expr("left(text, length(text) div 2)")}
    docs_df = documents(spark, make_edge_case_rows()).withColumns(versions)
    result = compare_versions(docs_df, list(versions)).collect()
    assert len(result) == len(make_edge_case_rows())
    assert all(
        row.near_same == 1 and row.fingerprint == row.same_fingerprint for row in result
    )
    assert [round(row["near_half.cut"], 2) for row in result if row.doc_id == 907] == [
        0.5
    ]


def test_fingerprints_match_if_and_only_if_texts_match(spark):
    docs_df = documents(spark, make_edge_case_rows() + make_edge_case_rows()[::-1])
    result = docs_df.select(
        "text", fingerprint_to_hex(fingerprint(col("text")))
    ).collect()
    pairs = {(text or "", hex_fingerprint) for text, hex_fingerprint in result}
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({hex_fingerprint for _, hex_fingerprint in pairs})
    )
    assert dict(pairs)[""] == ""
