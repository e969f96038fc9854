import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from roadlake.llm.packing import (
    FirstFitBins,
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
)
from roadlake.llm.queries import TOKENIZER_FILE, packed_pieces
from roadlake.llm.tokens import tokenize
from roadlake.sources.inputs import create_small_df
from tests.llm.corpus import (
    documents,
    in_order,
    needs_tokenizers,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), capacity):
            yield doc_id, start, tuple(ids[start : start + capacity]), len(ids)


@given(st.lists(st.integers(1, 10), min_size=1, max_size=60))
def test_tournament_tree_matches_naive_first_fit(lengths):
    bins = FirstFitBins(len(lengths), 10)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 10
        )
        assert bins.put(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError, match="capacity 10"):
        FirstFitBins(3, 10).put(11)


@needs_tokenizers
def test_packs_every_token_once_into_contiguous_nearly_full_sequences(spark, stored):
    rows = (
        make_document_rows(generate_text(n, n * 37 % 900) for n in range(300))
        + make_edge_case_rows()
    )
    result = packed_pieces(spark, stored(rows)).collect()
    assert in_order(row[:5] for row in result) == in_order(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), total)
        for doc_id, start, ids, total in reference_pieces(
            rows, get_tokenizer_path(), 4096
        )
    )
    sequence_lengths = defaultdict(int)
    for chunk in sorted(result, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.98 * 4096 * len(sequence_lengths)


@needs_tokenizers
def test_assembled_sequences_unpack_to_original_chunks(spark):
    rows = make_edge_case_rows()
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    chunks_df = split_into_chunks(
        tokenize(documents(spark, rows), tokenizer_path, end_id=2), 300
    )
    unpacked = Counter()
    for row in assemble_sequences(
        pack_chunks(chunks_df, 300, group_size=50), 300, 7
    ).collect():
        *chunks, padding = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)
        )
        unpacked.update(
            (doc_id, tuple(ids)) for doc_id, ids in zip(row.doc_ids, chunks)
        )
        num_tokens = sum(row.lengths)
        assert list(padding) == [7] * (
            0 if num_tokens.bit_count() == 1 else 300 - num_tokens
        )
    assert unpacked == Counter(
        (doc_id, ids)
        for doc_id, _, ids, _ in reference_pieces(rows, tokenizer_path, 300)
    )


@needs_tokenizers
def test_word_by_word_matches_default_on_random_text_or_rejects_tokenizer(spark):
    fragments = [
        *"aZ.,!?'#*1 \n\xa0éİΣ\u030c|",
        "'s",
        "Road",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 20)) for n in range(3000)]
    docs_df = documents(spark, make_document_rows(texts))
    tokenizer_path = get_tokenizer_path()
    assert (
        tokenize(docs_df, tokenizer_path, 2, word_by_word=True).collect()
        == tokenize(docs_df, tokenizer_path, 2).collect()
    )
    with pytest.raises(ValueError, match="word by word"):
        tokenize(docs_df, get_tokenizer_path("byte_bpe_50k.json"), 2, word_by_word=True)


def test_longer_chunks_are_packed_first(spark):
    packed_df = pack_chunks(
        create_small_df(spark, [(2,), (5,), (4,), (7,), (1,)], "length long"), 10
    )
    assert sorted(packed_df.collect()) == [
        (1, 0, 9),
        (2, 0, 7),
        (4, 1, 5),
        (5, 1, 0),
        (7, 0, 0),
    ]


def test_duplicate_chunks_are_balanced_across_groups_regardless_of_partitioning(spark):
    def pack_duplicates(num_partitions):
        duplicates_df = spark.range(10_000, numPartitions=num_partitions).select(
            lit(3).alias("length")
        )
        return sorted(pack_chunks(duplicates_df, 10, group_size=1000).collect())

    baseline = pack_duplicates(1)
    assert len(set(baseline)) == 10_000 and baseline == pack_duplicates(5)
    assert max(Counter(row.sequence_id % 10 for row in baseline).values()) < 1200
