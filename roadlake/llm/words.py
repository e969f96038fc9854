"""Split text into words on ASCII whitespace (space, and tab through carriage return)."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from roadlake.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    run_offsets,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 2 * 2**20


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each has about ``target_bytes`` of ``text``.

    Task memory use then depends on the longest document rather than on the partition size.
    """
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, stop in pairwise(run_offsets(byte_offsets // target_bytes)):
            yield batch.slice(start, stop - start)


class WordBatch:
    """The flattened words of a batch of texts, dictionary-encoded with a per-batch vocabulary."""

    def __init__(self, texts: pa.Array) -> None:
        split_texts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(split_texts.flatten()).to_numpy() > 0
        encoded = split_texts.flatten().filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy()
        self.bounds: np.ndarray = lengths_to_offsets(is_word)[
            split_texts.offsets.to_numpy()
        ]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes.view(np.int64)[self.ids]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all ``length``-word windows that fit within one text."""
        ends = self.bounds[1:][parent_indices(self.bounds)]
        return np.flatnonzero(np.arange(len(self.ids)) + length <= ends)

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode sequences of word ids into space-separated strings."""
        word_lists = to_list_array(self.vocabulary.take(ids), offsets)
        return pc.binary_join(word_lists, pa.scalar(" ", self.vocabulary.type))
